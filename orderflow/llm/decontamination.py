"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item and a long document have very low Jaccard similarity even if one contains the other, so plain MinHash
misses the pair. Following Zhu et al., "LSH Ensemble" (2016), sets are partitioned by size. For items with at least
b shingles (b a power of two), documents are sketched in windows of b shingles. For each hash function, an item's
minimum-hash shingle occurs in the document with probability equal to their containment, and is then also the minimum
of its window with probability at least 1/2. The required number of hash functions is thus independent of document length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    pmod,
    xxhash64,
)

from orderflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    splitmix64,
)
from orderflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    key_columns,
    settle,
    text_bytes,
    map_text_batches,
)
from orderflow.llm.words import TokenizedTexts, tokenize_texts
from orderflow.operators.joins import union_all

_MAX_WINDOW_SIZE = 64


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Add a ``contaminated`` flag, the match count ``n_items``, and the maximum ``containment`` (0 if no match).

    ``search_options`` are passed to ``find_benchmark_items``. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. See the package docstring for null ids, duplicate rows, extra columns and empty tables.
    """
    matches = find_benchmark_items(docs, benchmark, **search_options)
    match_stats = settle(
        matches.groupBy(*DOC_KEY_COLUMNS).agg(
            count("*").alias("n"), F.max("containment").alias("best")
        ),
        "leaks",
    )
    output_columns = {
        "contaminated": col("found.n").isNotNull(),
        "n_items": coalesce("found.n", lit(0)),
        "containment": coalesce("found.best", lit(0.0)),
    }
    return join_doc_results(docs, match_stats, output_columns)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and ``item_id`` whose ``containment`` is at least ``threshold``.

    Containment is the exact fraction of the item's distinct shingles that occur anywhere in the document. Words are
    lowercased runs of letters and digits. Null items and items shorter than a shingle never match. A true match is
    missed with probability at most ``false_negative_rate``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is indexed in blocks of about ``block_bytes``, and
    the corpus is scanned once per block and never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    n_hashes = math.ceil(math.log(false_negative_rate) / math.log(1 - threshold / 2))
    items = benchmark.select(col("item_id").cast("long"), text_bytes().alias("text"))
    items = settle(items.distinct(), "items")
    n_blocks = (
        items.agg(F.sum(length("text") + 8 * n_hashes)).first()[0] or 0
    ) // block_bytes + 1
    block_results = []
    for block_idx in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        item_ids = block["item_id"].to_pylist()
        texts = block["text"].to_pylist()
        index = _ItemIndex.of(item_ids, texts, shingle_words, threshold, n_hashes)
        output_schema = "items array<struct<item_id: long, containment: double>>"
        search_results = map_text_batches(
            docs.select(*key_columns(), "text"), index.search, output_schema
        )
        matches = (
            search_results.where(F.size("items") > 0)
            .select(*DOC_KEY_COLUMNS, "items")
            .distinct()
        )
        block_results.append(
            settle(matches.select(*DOC_KEY_COLUMNS, inline("items")), "found-items")
        )
    return union_all(block_results)


@dataclass(frozen=True)
class _SizeClass:
    """Inverted index of similarly sized items: signature ``i`` maps to ``items[bounds[i] : bounds[i + 1]]``."""

    signatures: pd.Index
    bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, signatures: np.ndarray) -> _SizeClass:
        unique_signatures, counts = np.unique(signatures, return_counts=True)
        return cls(
            pd.Index(unique_signatures),
            lengths_to_offsets(counts),
            items[np.argsort(signatures.ravel()) % len(items)],
        )

    def items_with(self, signature_idx: int) -> list[int]:
        return self.items[
            self.bounds[signature_idx] : self.bounds[signature_idx + 1]
        ].tolist()


@dataclass(frozen=True)
class _ItemIndex:
    """MinHash index of one benchmark block, with one size class per window size."""

    item_ids: list[int | None]
    item_words: list[str]
    classes: dict[int, _SizeClass]
    multipliers: np.ndarray
    shingle_words: int
    threshold: float

    @classmethod
    def of(
        cls,
        item_ids: list,
        texts: list[bytes],
        shingle_words: int,
        threshold: float,
        n_hashes: int,
    ) -> _ItemIndex:
        tokenized = tokenize_texts(texts)
        item_words = [
            " ".join(tokenized.words_of(item_idx).spelled())
            for item_idx in range(len(texts))
        ]
        multipliers = splitmix64(np.arange(n_hashes)) | 1
        hashes, counts = _shingle_hashes(tokenized, shingle_words)
        item_indices = np.flatnonzero(counts)
        start_offsets = lengths_to_offsets(counts)[item_indices]
        signatures = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, start_offsets)
                for multiplier in multipliers
            ]
        )
        sizes = [
            len(_shingles(item_words[item_idx].split(), shingle_words))
            for item_idx in item_indices
        ]
        window_sizes = np.array(
            [min(1 << (size.bit_length() - 1), _MAX_WINDOW_SIZE) for size in sizes],
            np.int64,
        )
        classes = {
            window_size: _SizeClass.of(
                item_indices[window_sizes == window_size],
                signatures[:, window_sizes == window_size],
            )
            for window_size in np.unique(window_sizes).tolist()
        }
        return cls(item_ids, item_words, classes, multipliers, shingle_words, threshold)

    def search(self, texts: Sequence[bytes]) -> list[list[list[tuple]]]:
        tokenized = tokenize_texts(texts)
        matches: list[list[tuple]] = [[] for _ in texts]
        for text_idx, item_indices in self._candidates(tokenized).items():
            doc_shingles = _shingles(
                tokenized.words_of(text_idx).spelled(), self.shingle_words
            )
            for item_idx in sorted(item_indices):
                item_shingles = _shingles(
                    self.item_words[item_idx].split(), self.shingle_words
                )
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self.threshold:
                    matches[text_idx].append((self.item_ids[item_idx], containment))
        return [matches]

    def _candidates(self, tokenized: TokenizedTexts) -> dict[int, set[int]]:
        """Map each text index to the items that share a MinHash value with one of its windows."""
        hashes, counts = _shingle_hashes(tokenized, self.shingle_words)
        # Pad each text to whole columns with its last shingle. Each pairwise min halves a column and doubles the window size.
        height = max(self.classes, default=1)
        n_columns = -(-counts // height)
        text_indices = lengths_to_row_indices(n_columns)
        positions = (
            concat_ranges(lengths_to_offsets(counts)[:-1], n_columns * height)
            .reshape(-1, height)
            .T
        )
        columns = np.ascontiguousarray(
            hashes[
                np.minimum(positions, lengths_to_offsets(counts)[text_indices + 1] - 1)
            ]
        )
        candidates = defaultdict(set)
        for multiplier in self.multipliers:
            min_hashes = columns * multiplier
            for window_size, size_class in self.classes.items():
                while len(min_hashes) * window_size > height:
                    min_hashes = np.minimum(min_hashes[::2], min_hashes[1::2])
                signature_indices = size_class.signatures.get_indexer(
                    min_hashes.ravel()
                )
                hits = np.flatnonzero(signature_indices >= 0)
                hit_text_indices = text_indices[hits % len(text_indices)]
                for text_idx, signature_idx in set(
                    zip(hit_text_indices.tolist(), signature_indices[hits].tolist())
                ):
                    candidates[text_idx].update(size_class.items_with(signature_idx))
        return candidates


def _shingle_hashes(
    tokenized: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    counts = np.maximum(tokenized.n_words - shingle_words + 1, 0)
    start_offsets = concat_ranges(tokenized.bounds[:-1], counts)
    hashes = np.zeros(len(start_offsets), np.uint64)
    for offset, multiplier in enumerate(splitmix64(-1 - np.arange(shingle_words)) | 1):
        hashes += tokenized.words.hashes[offset:][start_offsets] * multiplier
    return splitmix64(hashes), counts


def _shingles(words: list[str], shingle_words: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(shingle_words))))
