"""A quality classifier based on two Zstandard dictionaries: text compresses best with the one trained on similar text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from orderflow.llm.corpus import map_text_batches
from orderflow.llm.training import (
    PlattCalibration,
    IsotonicCalibration,
    sample_by_table,
)

# Compress in chunks; otherwise back-references within a long text would outweigh the dictionary's effect.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class CompressionModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: PlattCalibration | IsotonicCalibration

    def advantages(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, normalized by each text's length."""
        bytes_saved = _compressed_sizes(texts, self.bad_dictionary) - _compressed_sizes(
            texts, self.good_dictionary
        )
        return bytes_saved / np.maximum([len(text) for text in texts], 1)

    def scores(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return [self.calibration(self.advantages(texts))]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    dictionary_bytes: int = 110 << 10,
) -> CompressionModel:
    """Train one dictionary on good texts (``label_col`` is 1) and one on bad texts (0), then calibrate on a holdout set.

    Uses at most ``max_rows`` distinct texts, up to ``max_bytes`` in total. Null labels and ids are ignored, and a
    text with both labels counts toward both classes. With no labeled data, every score is 0.5.
    """
    sample = sample_by_table(docs, labels, label_col, max_rows, max_bytes)
    train, holdout = sample.split(_CALIBRATION_STRIDE)
    good_dict, bad_dict = (
        _train_dictionary(train.texts[train.labels == label], dictionary_bytes)
        for label in (1, 0)
    )
    model = CompressionModel(good_dict, bad_dict, PlattCalibration(0.0, 0.0))
    if not len(holdout):
        return model
    return replace(
        model,
        calibration=IsotonicCalibration.fit(model.advantages(holdout.texts), holdout),
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``quality_score``: the probability, from 0 to 1, that the full text would be labeled good.

    Null or empty text gets the score for a tie between the two dictionaries. Each row is scored independently,
    using only its text. See the package docstring for column name conflicts and empty input.
    """
    return map_text_batches(docs, model.scores, "quality_score double")


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: Iterable[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw texts if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n" + b"".join(chunks)[:size]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array(
        [
            sum(len(compressor.compress(chunk)) for chunk in _split_chunks(text))
            for text in texts
        ],
        np.float64,
    )
