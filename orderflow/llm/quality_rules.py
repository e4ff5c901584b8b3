"""Heuristic quality rules, run as a short-circuit cascade ordered by profiling a sample of the corpus."""

from __future__ import annotations

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, inline

from orderflow.llm.corpus import map_text_batches

_WINDOW_WORDS = 5
# Symbols typical of markup and menus, list item prefixes, and suffixes that indicate truncated text.
_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))


class TextStats:
    """Statistics for one UTF-8 text, computed lazily so that skipped rules add no cost."""

    def __init__(self, data: bytes):
        self.data = data

    def count(self, ascii_characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, ascii_characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.data.decode(errors="replace")) - self.count(
            string.whitespace.encode()
        )

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated word 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts = Counter(ngrams)
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return _WINDOW_WORDS + sum(
            min(curr - prev, _WINDOW_WORDS) for prev, curr in zip(starts, starts[1:])
        )


# A rule returns True if the text should be rejected.
Rule = Callable[[TextStats], bool]


def _is_mostly_uppercase(text: TextStats) -> bool:
    return text.count(string.ascii_uppercase.encode()) > 0.5 * text.word_chars


def _is_mostly_digits_or_punctuation(text: TextStats) -> bool:
    return (
        text.count((string.digits + string.punctuation).encode())
        > 0.6 * text.word_chars
    )


def _has_excessive_word_repeats(text: TextStats) -> bool:
    return sum(map(operator.eq, text.words, text.words[1:])) > 0.3 * text.n_words


def _is_bullet_list(text: TextStats) -> bool:
    return sum(line.lstrip().startswith(_BULLETS) for line in text.lines) > max(
        0.9 * len(text.lines), 2
    )


def _has_excessive_ellipsis_lines(text: TextStats) -> bool:
    return sum(line.rstrip().endswith(_ELLIPSES) for line in text.lines) > max(
        0.3 * len(text.lines), 2
    )


# Based on Rae et al., "Scaling Language Models" (2021), appendix A, excluding the English-specific rules.
DEFAULT_RULES: Mapping[str, Rule] = {
    "too_few_words": lambda text: text.n_words < 10,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words > 20 * text.n_words,
    "odd_word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 20 * text.n_words,
    "many_symbols": lambda text: text.n_symbols > 0.25 * text.n_words,
    "repeated_lines": lambda text: text.n_dup_lines > 0.6 * len(text.lines),
    "shouting": _is_mostly_uppercase,
    "few_letters": _is_mostly_digits_or_punctuation,
    "stutter": _has_excessive_word_repeats,
    "bullet_list": _is_bullet_list,
    "teaser_list": _has_excessive_ellipsis_lines,
}


class RuleProfile(NamedTuple):
    """A rule's rejection rate and its CPU time per document when run in isolation."""

    name: str
    rejection_rate: float
    nanoseconds: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept`` (true if the text passes every rule) and ``rejected_by`` (the rule that rejected it, if any).

    Rules run in the order returned by ``profile_rules`` and stop at the first rejection. That order depends on
    timings, so ``rejected_by`` may vary between runs when a text fails several rules; ``kept`` is deterministic.
    ``measures`` lists the ``TextStats`` counts to add as columns for every document. Null and empty texts have no
    words, so the default rules reject them. Each row is evaluated independently, using only its text. See the
    package docstring for the handling of column name collisions and empty tables.
    """
    cascade = {
        profile.name: rules[profile.name]
        for profile in profile_rules(docs, rules, sample_rows)
    }
    schema = ", ".join(
        [
            *(f"{measure} long" for measure in measures),
            "kept boolean",
            "rejected_by string",
        ]
    )
    return map_text_batches(
        docs, partial(_run_cascade, cascade=cascade, measures=measures), schema
    )


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and sort by rejection rate per unit cost, descending.

    This order minimizes the expected cost for independent rules. Rates are smoothed so that rules with no
    rejections are ordered cheapest first. If the sample is empty, the input order is preserved.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    schema = "trials array<struct<name: string, rejected: boolean, nanoseconds: long>>"
    trials = map_text_batches(
        sample, partial(_evaluate_all_rules, rules=rules), schema
    ).select(inline("trials"))
    stats = trials.groupBy("name").agg(
        (count_if("rejected") + 0.5) / (F.count("*") + 1), avg("nanoseconds") + 1
    )
    profiles = [RuleProfile(*row) for row in stats.collect()] or [
        RuleProfile(name, 0.5, 1.0) for name in rules
    ]
    return sorted(
        profiles, key=lambda profile: -profile.rejection_rate / profile.nanoseconds
    )


def _evaluate_all_rules(
    texts: Sequence[bytes], rules: Mapping[str, Rule]
) -> list[list]:
    def time_rule(name: str, data: bytes) -> tuple[str, bool, int]:
        start_ns = time.thread_time_ns()
        return (
            name,
            bool(rules[name](TextStats(data))),
            time.thread_time_ns() - start_ns,
        )

    return [[[time_rule(name, data) for name in rules] for data in texts]]


def _run_cascade(
    texts: Sequence[bytes], cascade: Mapping[str, Rule], measures: Sequence[str]
) -> list[tuple]:
    rows = []
    for text in map(TextStats, texts):
        rejected_by = next((name for name, rule in cascade.items() if rule(text)), None)
        rows.append(
            (
                *(getattr(text, measure) for measure in measures),
                rejected_by is None,
                rejected_by,
            )
        )
    return list(zip(*rows))
