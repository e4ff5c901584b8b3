"""Vectorized word tokenization for batches of texts, ignoring case and punctuation."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from orderflow.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

# Unicode general categories, by their first letter.
LETTERS = "L"
LETTERS_MARKS_AND_NUMBERS = "LMN"

_HASH_BASE = 0x9E3779B97F4A7C15
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Words:
    """Words stored as spans of ``characters``, an array of lowercase code points with separators set to zero."""

    characters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray | slice) -> Words:
        return Words(
            self.characters,
            self.starts[indices],
            self.lengths[indices],
            self.hashes[indices],
        )

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Return the distinct words and each original word's index into them."""
        codes, hashes = pd.factorize(self.hashes)
        unique_idx = np.empty(len(hashes), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        return self.take(unique_idx), codes

    def character_grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` (1 to 3) around each character of each word, including word boundaries."""
        ngram_starts = concat_ranges(self.starts - size // 2, self.lengths)
        packed = np.full(len(ngram_starts), size, np.uint64)
        for offset in range(size):
            packed = (packed << _CODE_POINT_BITS) | self.characters[
                ngram_starts + offset
            ]
        return splitmix64(packed)

    def affixes(self, max_length: int) -> list[np.ndarray]:
        """Hash each word's prefixes and suffixes up to ``max_length``, using the whole word where it is shorter."""
        affix_hashes = []
        for direction, edge in ((1, self.starts), (-1, self.starts + self.lengths - 1)):
            hashes = splitmix64(np.full(len(self), direction))
            for offset in range(max_length):
                hashes = splitmix64(
                    hashes
                    + self.characters[
                        edge + direction * np.minimum(offset, self.lengths)
                    ]
                )
                affix_hashes.append(hashes)
        return affix_hashes

    def sum_by_word(self, char_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(char_values, lengths_to_offsets(self.lengths)[:-1])

    def spelled(self) -> list[str]:
        """Decode the words to strings. They must be contiguous in the source text."""
        if not len(self):
            return []
        span = self.characters[self.starts[0] : self.starts[-1] + self.lengths[-1]]
        return span.tobytes().decode("utf-32-le").replace("\0", " ").split()


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Text ``i`` spans words ``bounds[i]:bounds[i + 1]`` and starts at character ``origins[i]``."""

    words: Words
    bounds: np.ndarray
    origins: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def words_of(self, text_idx: int) -> Words:
        return self.words.take(slice(self.bounds[text_idx], self.bounds[text_idx + 1]))


def tokenize_texts(
    texts: Sequence[bytes], categories: str = LETTERS_MARKS_AND_NUMBERS
) -> TokenizedTexts:
    """Split UTF-8 texts into maximal runs of characters in the given Unicode ``categories``."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
    characters = _normalize_code_points(code_points, categories)
    is_word_char = characters != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in decoded]) + 1
    words = Words(characters, starts, ends - starts, _word_hashes(characters, starts))
    return TokenizedTexts(
        words, np.searchsorted(starts, text_offsets), text_offsets[:-1]
    )


def _normalize_code_points(code_points: np.ndarray, categories: str) -> np.ndarray:
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), "<u4")
    for character in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(character)[0] in categories:
            lookup_table[ord(character)] = ord(character.lower()[0])
    return lookup_table[code_points]


def _word_hashes(characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes mod 2^64: weight the batch once, then rescale each word's sum to cancel its offset."""
    powers = np.full(len(characters), _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    inverse_powers = powers[len(characters) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(characters), 1 << 64)
    )
    powers *= characters
    return splitmix64(np.add.reduceat(powers, starts) * inverse_powers)
