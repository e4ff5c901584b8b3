"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    splitmix64,
)
from orderflow.llm.corpus import map_text_batches
from orderflow.llm.training import sample_by_column
from orderflow.llm.words import LETTERS, TokenizedTexts, Words, tokenize_texts

UNDETERMINED = "und"

_OUTPUT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<start: long, end: long, lang: string>>"
_BATCH_BYTES = 4 << 20
_MAX_AFFIX_LENGTH = 3
_NGRAM_SIZES = (1, 2, 3)
_MAX_FEATURES = 1 << 18
_MAX_WEIGHTS = 1 << 24
_MIN_LEXICON_COUNT = 3
_LEXICON_BANDS = 4
_MIN_LOG_POTENTIAL = -30.0

_SEQUENCES_PER_STEP = 48
_SEQUENCE_WORDS = 40
_SWITCH_PROBABILITY = 0.04
_LEARNING_RATE = 0.15


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginal label probabilities per word and expected transition counts summed over all sequences.

    ``scores`` holds the log potentials of all words, concatenated by sequence. Words are packed by position,
    longest sequence first, so each time step is vectorized across all sequences.
    """
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(n_active)
    positions = concat_ranges(0, lengths)
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    potentials = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL)
    )
    transition_potentials = np.exp(transitions - transitions.max())

    forward = np.empty_like(potentials)
    forward[packed_indices] = potentials
    backward = forward.copy()
    ones = np.ones_like(transition_potentials)
    steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), n_active[1:].tolist())
    )
    for prev_offset, next_offset, n in steps:
        belief = forward[next_offset : next_offset + n]
        belief *= forward[prev_offset : prev_offset + n].dot(transition_potentials)
        belief /= belief.dot(ones)
    for prev_offset, next_offset, n in reversed(steps):
        belief = backward[prev_offset : prev_offset + n]
        belief *= backward[next_offset : next_offset + n].dot(transition_potentials.T)
        belief /= belief.dot(ones)
    forward = forward.take(packed_indices, axis=0)
    backward = backward.take(packed_indices, axis=0)

    marginals = forward / potentials * backward
    pair_weights = (positions[1:, None] > 0) / (
        forward[:-1].dot(transition_potentials) * backward[1:]
    ).dot(ones)
    return marginals / marginals.dot(ones), transition_potentials * (
        forward[:-1] * pair_weights
    ).T.dot(backward[1:])


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: per-language weights for hashed word features, and transition weights between languages.

    The lexicon assigns each frequent word a class based on its dominant language and that language's share of its
    usage. The last entry of ``lexicon_classes`` is the out-of-vocabulary class.
    """

    languages: list[str]
    lexicon: pd.Index
    lexicon_classes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return row indices into ``weights`` for word features (affixes, lexicon class) and character n-grams."""
        classes = self.lexicon_classes[self.lexicon.get_indexer(words.hashes)]
        word_features = [*words.affixes(_MAX_AFFIX_LENGTH), splitmix64(classes)]
        char_features = [words.character_grams(size) for size in _NGRAM_SIZES]
        return [self._rows(hashes) for hashes in word_features], [
            self._rows(hashes) for hashes in char_features
        ]

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * len(self.weights) >> 32).view(np.int64)

    def word_scores(self, words: Words) -> np.ndarray:
        feature_groups = self.features(words)
        word_scores, char_scores = (
            sum(self.weights.take(rows, axis=0) for rows in group)
            for group in feature_groups
        )
        return word_scores + words.sum_by_word(char_scores)

    def identify(self, texts: Sequence[bytes]) -> list:
        tokenized = tokenize_texts(texts, LETTERS)
        if not self.languages or not len(tokenized.words):
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        unique_words, codes = tokenized.words.distinct()
        marginals, _ = forward_backward(
            self.word_scores(unique_words).take(codes, axis=0),
            tokenized.n_words,
            self.transitions,
        )
        text_indices = lengths_to_row_indices(tokenized.n_words)
        language_shares = np.array(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        )
        language_shares /= np.maximum(tokenized.n_words, 1)
        language_names = pa.array([*self.languages, UNDETERMINED])
        predicted = language_names.take(
            np.where(
                tokenized.n_words > 0,
                language_shares.argmax(axis=0),
                len(self.languages),
            )
        )
        return [
            predicted,
            np.minimum(language_shares.max(axis=0), 1.0),
            _build_language_spans(
                tokenized, text_indices, marginals.argmax(axis=1), language_names
            ),
        ]


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    max_rows: int = 4000,
    max_bytes: int = 4 << 20,
    n_steps: int = 200,
) -> LanguageModel:
    """Train on up to ``max_rows`` distinct texts totalling at most ``max_bytes``, roughly balanced across languages.

    ``label_column`` holds the language of each whole text; null labels and texts without letters are ignored.
    Synthetic code-switched sequences are spliced from these texts, and their likelihood is maximized with AdaGrad.
    """
    sample = sample_by_column(docs, label_column, max_rows, max_bytes)
    tokenized = tokenize_texts(sample.texts, LETTERS)
    has_words = tokenized.n_words > 0
    languages, text_labels = np.unique(sample.labels[has_words], return_inverse=True)
    labels = np.repeat(text_labels, tokenized.n_words[has_words])
    n_languages = len(languages)
    weights = np.zeros(
        (min(_MAX_FEATURES, _MAX_WEIGHTS // max(n_languages, 1)), n_languages),
        np.float32,
    )
    transitions = np.zeros((n_languages, n_languages), np.float32)
    model = LanguageModel(
        languages.tolist(),
        *_build_lexicon(tokenized.words, labels),
        weights,
        transitions,
    )
    if n_languages > 1:
        _train(model, tokenized.words, labels, n_steps)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word and add ``lang_pred``, ``lang_score`` and ``lang_spans``.

    The prediction is the language with the largest expected share of words (ties broken by code point order), and
    the score is that share. Spans are single-language runs, given as end-exclusive code point offsets. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Each row is
    labelled from its text alone. See the package docstring for column name collisions and empty tables.
    """
    batch_bytes = _BATCH_BYTES // (len(model.languages) // 8 + 1)
    return map_text_batches(docs, model.identify, _OUTPUT_SCHEMA, batch_bytes)


def _build_language_spans(
    tokenized: TokenizedTexts,
    text_indices: np.ndarray,
    labels: np.ndarray,
    language_names: pa.Array,
) -> pa.Array:
    first_indices = np.flatnonzero(
        np.diff(text_indices * len(language_names) + labels, prepend=-1)
    )
    last_indices = np.append(first_indices[1:], len(labels)) - 1
    text_offsets = tokenized.origins[text_indices[first_indices]]
    starts = tokenized.words.starts[first_indices]
    ends = tokenized.words.starts[last_indices] + tokenized.words.lengths[last_indices]
    columns = [
        starts - text_offsets,
        ends - text_offsets,
        language_names.take(labels[first_indices]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, tokenized.bounds).astype(np.int32), spans
    )


def _build_lexicon(words: Words, labels: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    word_counts = (
        pd.DataFrame({"word": words.hashes, "label": labels})
        .value_counts(sort=False)
        .reset_index()
    )
    frequencies = word_counts["count"] / np.bincount(labels)[word_counts["label"]]
    word_counts["lead"] = frequencies / frequencies.groupby(
        word_counts["word"]
    ).transform("sum")
    entries = word_counts.sort_values("lead", kind="stable").drop_duplicates(
        "word", keep="last"
    )
    entries = entries[entries["count"] >= _MIN_LEXICON_COUNT]
    classes = entries["label"] * _LEXICON_BANDS + np.ceil(
        entries["lead"] * _LEXICON_BANDS
    )
    return pd.Index(entries["word"]), np.append(classes, 0).astype(np.int64)


def _sample_code_switched_sequences(
    indices_by_language: np.ndarray,
    language_offsets: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample word indices for sequences that occasionally switch to a random position in a random language."""
    is_switch = rng.random(_SEQUENCES_PER_STEP * _SEQUENCE_WORDS) < _SWITCH_PROBABILITY
    is_switch[::_SEQUENCE_WORDS] = True
    lengths = np.diff(np.flatnonzero(is_switch), append=len(is_switch))
    languages = rng.integers(len(language_offsets) - 1, size=len(lengths))
    sizes = np.diff(language_offsets)[languages]
    positions = concat_ranges(rng.integers(sizes), lengths) % sizes.repeat(lengths)
    return indices_by_language[language_offsets[languages].repeat(lengths) + positions]


def _train(
    model: LanguageModel, words: Words, labels: np.ndarray, n_steps: int
) -> None:
    rng = np.random.default_rng(0)
    indices_by_language = np.argsort(labels, kind="stable")
    language_offsets = lengths_to_offsets(np.bincount(labels))
    lengths = np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)
    successor_indices = np.flatnonzero(concat_ranges(0, lengths))
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(n_steps):
        batch_indices = _sample_code_switched_sequences(
            indices_by_language, language_offsets, rng
        )
        batch = words.take(batch_indices)
        targets = np.eye(len(model.languages), dtype=np.float32)[labels[batch_indices]]
        marginals, expected_transitions = forward_backward(
            model.word_scores(batch), lengths, model.transitions
        )

        word_features, char_features = model.features(batch)
        error = targets - marginals
        feature_errors = [error] * len(word_features) + [
            error.repeat(batch.lengths, axis=0)
        ] * len(char_features)
        codes, rows = pd.factorize(np.concatenate(word_features + char_features))
        gradient = np.column_stack(
            [np.bincount(codes, column) for column in np.concatenate(feature_errors).T]
        )
        _adagrad_update(model.weights, weight_accumulator, rows, gradient)
        observed_transitions = (
            targets[successor_indices - 1].T @ targets[successor_indices]
        )
        _adagrad_update(
            model.transitions,
            transition_accumulator,
            slice(None),
            observed_transitions - expected_transitions,
        )


def _adagrad_update(
    params: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    accumulator[rows] += gradient**2
    params[rows] += _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
