"""Toxicity scoring with a bidirectional RNN over overlapping text windows.

Labels are document-level and do not locate the toxic span, so a document's score is the maximum over its windows.
Training alternates between selecting each document's most likely toxic word and fitting on windows around it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from orderflow.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    sigmoid,
    batch_slices_by_size,
)
from orderflow.llm.corpus import map_text_batches
from orderflow.llm.recurrent import Adam, Parameters, ForwardPass, init_parameters
from orderflow.llm.training import PlattCalibration, Sample, sample_by_table
from orderflow.llm.words import Words, tokenize_texts

WINDOW_WORDS = 24
WINDOW_STRIDE = 16

_BATCH_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 1024
_WORD_FEATURES = 4
_CHARACTER_FEATURES = 4
_HIDDEN_SIZE = 8
_TRIGRAM_BITS = 13
_MAX_VOCABULARY = 20_000
_MIN_DOC_FREQUENCY = 20
_CALIBRATION_STRIDE = 5
_NOISY_OR_EM_STEPS = 15
# Probability of a toxic label that nothing in the window explains. Prevents the model from memorizing such texts.
_NOISY_OR_LEAK = 0.2
_MIN_ATTRIBUTION = 0.1
_ATTRIBUTION_SCALE = 4.0
_WINDOWS_PER_KIND = 32
_NETWORK_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.0005
_NON_TOXIC_CALIBRATION = PlattCalibration(0.0, -np.inf)


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as indices into their ``distinct`` words. Index ``len(distinct)`` is the padding token."""

    distinct: Words
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> _EncodedTexts:
        tokenized = tokenize_texts(texts)
        distinct, codes = tokenized.words.distinct()
        return cls(
            distinct, np.append(codes, len(distinct)).astype(np.int32), tokenized.bounds
        )

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def all_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and starts of windows covering all words. Each text's last window aligns to its end."""
        last_starts = np.maximum(self.n_words - WINDOW_WORDS, 0)
        n_windows = np.where(self.n_words > 0, -(-last_starts // WINDOW_STRIDE) + 1, 0)
        text_idx = lengths_to_row_indices(n_windows)
        return text_idx, np.minimum(
            concat_ranges(0, n_windows) * WINDOW_STRIDE, last_starts[text_idx]
        )

    def read(self, text_idx: np.ndarray, starts: np.ndarray) -> np.ndarray:
        positions = self.bounds[text_idx] + starts + np.arange(WINDOW_WORDS)[:, None]
        return self.codes[
            np.where(
                (positions >= self.bounds[text_idx])
                & (positions < self.bounds[text_idx + 1]),
                positions,
                -1,
            )
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """An RNN with embeddings for ``words`` and character ``trigrams``. Out-of-vocabulary words share the last row."""

    vocabulary: pd.Index
    parameters: Parameters
    calibration: PlattCalibration

    def rows_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        trigram_rows = (words.character_grams(3) >> (64 - _TRIGRAM_BITS)).view(np.int64)
        return self.vocabulary.get_indexer(words.hashes), trigram_rows

    def embed(self, words: Words) -> np.ndarray:
        """Concatenate each word's embedding with its mean trigram embedding, and append a zero row for padding."""
        word_rows, trigram_rows = self.rows_of(words)
        trigram_means = (
            words.sum_by_word(self.parameters["trigrams"].take(trigram_rows, axis=0))
            / words.lengths[:, None]
        )
        embeddings = np.hstack(
            [self.parameters["words"].take(word_rows, axis=0), trigram_means],
            dtype=np.float32,
        )
        return np.pad(embeddings, ((0, 1), (0, 0)))

    def worst_windows(self, encoded: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window logit and the position of that window's highest-attention word."""
        embeddings, (text_idx, starts) = (
            self.embed(encoded.distinct),
            encoded.all_windows(),
        )
        logits = np.empty(len(text_idx), np.float32)
        peak_positions = starts.copy()
        for batch_start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            forward = ForwardPass(
                self.parameters,
                embeddings.take(
                    encoded.read(text_idx[batch], starts[batch]), axis=0
                ).swapaxes(1, 2),
            )
            logits[batch] = forward.logits
            peak_positions[batch] += forward.attention.argmax(axis=0)
        return _max_and_position_per_text(
            len(encoded.n_words),
            text_idx,
            logits,
            np.minimum(peak_positions, encoded.n_words[text_idx] - 1),
        )

    def scores(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        encoded = _EncodedTexts.of(texts)
        logits, peak_positions = self.worst_windows(encoded)
        is_empty = encoded.n_words == 0
        return [
            np.where(is_empty, 0.0, self.calibration(logits)),
            np.ma.masked_array(peak_positions, is_empty),
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 12 << 20,
    n_phases: int = 2,
    n_steps: int = 100,
) -> ToxicityModel:
    """Train on documents labelled toxic (1) or non-toxic (0) in ``label_col``, for ``n_phases`` of ``n_steps`` each.

    Samples at most ``max_rows`` distinct texts and ``max_bytes`` in total, holding out a fifth for calibration. Null
    labels and ids are ignored. If the training texts that contain words do not cover both classes, every score is 0.
    """
    return _fit(
        sample_by_table(docs, labels, label_col, max_rows, max_bytes), n_phases, n_steps
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score``, the probability that any part of the text is toxic, and ``worst_word_no``.

    ``worst_word_no`` is a zero-based index of alphanumeric words. Null texts and texts without words score 0 with a
    null index. Rows are scored independently; see the package docs for column name collisions and empty tables.
    """
    return map_text_batches(
        docs, model.scores, "toxicity_score double, worst_word_no long", _BATCH_BYTES
    )


def _fit(sample: Sample, n_phases: int, n_steps: int) -> ToxicityModel:
    train, holdout = sample.split(_CALIBRATION_STRIDE)
    chunks = _encode_chunks(train)
    rng = np.random.default_rng(0)
    model = _init_model(chunks, rng)
    if (
        len(
            {
                label
                for encoded, labels in chunks
                for label in labels[encoded.n_words > 0]
            }
        )
        < 2
    ):
        return model
    _train(model, chunks, n_phases, n_steps, rng)
    holdout_chunks = [encoded for encoded, _ in _encode_chunks(holdout)]
    logits = np.concatenate(
        [model.worst_windows(encoded)[0] for encoded in holdout_chunks]
    )
    has_words = np.concatenate([encoded.n_words > 0 for encoded in holdout_chunks])
    calibration = (
        PlattCalibration.fit(logits[has_words], holdout.take(has_words))
        if has_words.any()
        else PlattCalibration(1.0, 0.0)
    )
    return replace(model, calibration=calibration)


# A batch of encoded texts and their boolean toxicity labels.
_Chunk = tuple[_EncodedTexts, np.ndarray]


def _encode_chunks(sample: Sample) -> list[_Chunk]:
    slices = list(
        batch_slices_by_size([len(text) for text in sample.texts], _BATCH_BYTES)
    ) or [slice(0)]
    return [
        (_EncodedTexts.of(sample.texts[rows]), sample.labels[rows] == 1)
        for rows in slices
    ]


def _max_and_position_per_text(
    n_texts: int, text_idx: np.ndarray, values: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum value and its position, or zeros for a text without values."""
    max_idx = pd.Series(values).groupby(text_idx).idxmax()
    max_values = np.zeros(n_texts, values.dtype)
    peak_positions = np.zeros(n_texts, np.int64)
    max_values[max_idx.index], peak_positions[max_idx.index] = (
        values[max_idx],
        positions[max_idx],
    )
    return max_values, peak_positions


def _init_model(chunks: list[_Chunk], rng: np.random.Generator) -> ToxicityModel:
    """Initialize a random network, warm-starting its word embeddings from per-word toxicity attributions.

    Attributions come from a noisy-OR model fitted by expectation maximization: each toxic label is apportioned among
    the text's words, and words with low attribution are zeroed out. Without this warm start, training would spend
    most of its time searching hundreds of words per text for the few that matter.
    """
    occurrences, n_texts = [], 0
    for encoded, is_toxic in chunks:
        n_codes = len(encoded.distinct) + 1
        text_idx, codes = np.divmod(
            pd.unique(
                lengths_to_row_indices(encoded.n_words) * n_codes + encoded.codes[:-1]
            ),
            n_codes,
        )
        occurrences.append(
            (
                encoded.distinct.hashes[codes],
                (n_texts + text_idx).astype(np.int32),
                is_toxic[text_idx],
            )
        )
        n_texts += len(is_toxic)
    hashes, text_idx, is_toxic = map(np.concatenate, zip(*occurrences))
    word_ids, hashes = pd.factorize(hashes)
    doc_freq = np.bincount(word_ids, minlength=len(hashes))
    word_ids = word_ids[is_toxic]
    text_idx = text_idx[is_toxic]
    word_toxicity = (np.bincount(word_ids, minlength=len(hashes)) / (doc_freq + 2)) ** 8
    for _ in range(_NOISY_OR_EM_STEPS):
        text_toxicity = -np.expm1(
            np.bincount(text_idx, np.log1p(-word_toxicity[word_ids])) - 0.01
        )
        attribution = np.bincount(
            word_ids, word_toxicity[word_ids] / text_toxicity[text_idx], len(hashes)
        )
        word_toxicity = np.maximum(attribution - _MIN_ATTRIBUTION, 0) / (doc_freq + 1)

    vocab_ids = np.lexsort((-doc_freq, -word_toxicity))[:_MAX_VOCABULARY]
    vocab_ids = vocab_ids[
        (word_toxicity[vocab_ids] > 0) | (doc_freq[vocab_ids] >= _MIN_DOC_FREQUENCY)
    ]
    parameters = init_parameters(
        _WORD_FEATURES + _CHARACTER_FEATURES, _HIDDEN_SIZE, rng
    )
    parameters["words"] = np.zeros((len(vocab_ids) + 1, _WORD_FEATURES), np.float32)
    parameters["words"][:-1, 0] = _ATTRIBUTION_SCALE * word_toxicity[vocab_ids]
    parameters["trigrams"] = np.zeros(
        (1 << _TRIGRAM_BITS, _CHARACTER_FEATURES), np.float32
    )
    return ToxicityModel(
        pd.Index(hashes[vocab_ids]), parameters, _NON_TOXIC_CALIBRATION
    )


def _initial_candidate_positions(
    model: ToxicityModel, encoded: _EncodedTexts
) -> np.ndarray:
    word_toxicity = model.embed(encoded.distinct)[encoded.codes[:-1], 0]
    return _max_and_position_per_text(
        len(encoded.n_words),
        lengths_to_row_indices(encoded.n_words),
        word_toxicity,
        concat_ranges(0, encoded.n_words),
    )[1]


def _train(
    model: ToxicityModel,
    chunks: list[_Chunk],
    n_phases: int,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train on windows around the candidate words of both classes, and around random words of non-toxic texts."""
    learning_rates = dict.fromkeys(
        model.parameters, _NETWORK_LEARNING_RATE
    ) | dict.fromkeys(("words", "trigrams"), _EMBEDDING_LEARNING_RATE)
    optimizer = Adam(learning_rates)
    chunk_sizes = np.array([np.count_nonzero(encoded.n_words) for encoded, _ in chunks])
    for phase in range(n_phases):
        candidate_positions = [
            (
                model.worst_windows(encoded)[1]
                if phase
                else _initial_candidate_positions(model, encoded)
            )
            for encoded, _ in chunks
        ]
        for chunk_idx in rng.choice(
            len(chunks), n_steps, p=chunk_sizes / chunk_sizes.sum()
        ):
            encoded, is_toxic = chunks[chunk_idx]
            pools = [
                np.flatnonzero(mask & (encoded.n_words > 0))
                for mask in (is_toxic, ~is_toxic, ~is_toxic)
            ]
            text_idx = np.concatenate(
                [rng.choice(pool, _WINDOWS_PER_KIND) for pool in pools if len(pool)]
            )
            use_random = ~is_toxic[text_idx] & (rng.random(len(text_idx)) < 0.5)
            positions = np.where(
                use_random,
                rng.integers(encoded.n_words[text_idx]),
                candidate_positions[chunk_idx][text_idx],
            )
            codes = encoded.read(
                text_idx, positions - rng.integers(WINDOW_WORDS, size=len(text_idx))
            )
            optimizer.descend(
                model.parameters,
                _compute_gradients(model, encoded.distinct, codes, is_toxic[text_idx]),
            )


def _compute_gradients(
    model: ToxicityModel, distinct_words: Words, codes: np.ndarray, is_toxic: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    words = distinct_words.take(unique_codes[unique_codes < len(distinct_words)])
    embeddings = model.embed(words)
    forward = ForwardPass(
        model.parameters, embeddings[inverse].swapaxes(1, 2), training=True
    )
    probs = sigmoid(forward.logits)
    gradients, input_grads = forward.gradients(
        (probs - is_toxic * probs / (probs + _NOISY_OR_LEAK * (1 - probs)))
        / len(is_toxic)
    )

    embedding_grads = _sum_rows(
        inverse.ravel(),
        input_grads.swapaxes(1, 2).reshape(inverse.size, -1),
        len(embeddings),
    )[:-1]
    trigram_grads = (
        embedding_grads[:, _WORD_FEATURES:] / words.lengths[:, None]
    ).repeat(words.lengths, axis=0)
    word_rows, trigram_rows = model.rows_of(words)
    n_rows = len(model.parameters["words"])
    gradients["words"] = _sum_rows(
        word_rows % n_rows, embedding_grads[:, :_WORD_FEATURES], n_rows
    )
    gradients["trigrams"] = _sum_rows(trigram_rows, trigram_grads, 1 << _TRIGRAM_BITS)
    return gradients


def _sum_rows(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(rows, column, n_rows) for column in values.T]
    ).astype(np.float32)
