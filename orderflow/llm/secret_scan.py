"""Detect credentials using pattern matching and constant propagation into sensitive variable names."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from orderflow.llm.assignments import parse_bindings
from orderflow.llm.corpus import map_text_batches

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

# Patterns for credential assignments, cloud access key ids, and long hexadecimal strings.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIN_SECRET_LENGTH = 6

# Sensitivity scores for the words in a variable name. The first matching pattern applies.
_NAME_SENSITIVITY_RULES = (
    (re.compile(r"\b(public|example|dummy|max|min)\b"), 0.0),
    (
        re.compile(r"\b(name|file|path|dir|url|type|count|length|size|label|hint|id)$"),
        0.0,
    ),
    (
        re.compile(
            r"pass(word|wd|phrase)|secret\b|\b(api|access|private|signing|encryption|master) ?key\b"
        ),
        1.0,
    ),
    (re.compile(r"token\b|\b(pwd|pass|credentials?|authorization|bearer)\b"), 0.9),
    (re.compile(r"\b(auth|key|salt|cookie|session|signature)\b"), 0.55),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"(.)\1{3,}|<.*>|%\w*%?|change.?me|redacted|example|placeholder|undefined|your[ _-].*",
    re.I,
)
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.]")))
_NON_LETTER_CLASSES = 0b1100
_STRONG_LENGTH = 20

_OUTPUT_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, target: string, score: double>>"


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``secrets``: spans as end-exclusive code point offsets, sorted by start and then by ``KINDS`` order.

    Each pattern kind yields leftmost, non-overlapping matches with a ``score`` of 1. A ``literal`` is a value or
    value fragment that is not covered by a pattern match and is assigned to a sensitive ``target`` name, directly
    or through other constants. Its score is the name's sensitivity times the full value's plausibility as a secret,
    and must be at least ``min_score``. Null and empty texts have no spans. Each row is scanned independently. See
    the package docstring for the handling of column name collisions and empty tables.
    """

    def scan_batch(texts: Sequence[bytes]) -> list[list]:
        return [
            [find_secrets(text.decode(errors="replace"), min_score) for text in texts]
        ]

    return map_text_batches(docs, scan_batch, _OUTPUT_SCHEMA)


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret span in the text with ``mask``, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        unmasked = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        chunk = when(
            span["start"] >= acc["end"], concat(unmasked, lit(mask))
        ).otherwise("")
        return struct(
            concat(acc["done"], chunk).alias("done"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = struct(lit("").alias("done"), lit(0).cast("long").alias("end"))
    return aggregate(
        secrets,
        initial,
        mask_span,
        lambda acc: concat(acc["done"], substr(text, acc["end"] + 1)),
    )


def find_secrets(
    text: str, min_score: float
) -> list[tuple[str, int, int, str | None, float]]:
    """Return the secrets in one text as (kind, start, end, target, score) tuples."""
    has_operator = "=" in text or ":" in text or ">" in text
    assignments = _ASSIGN.finditer(text) if has_operator else []
    spans = [
        ("assign", *match.span(), match[1], 1.0)
        for match in assignments
        if len(match[2]) >= _MIN_SECRET_LENGTH
    ]
    spans += [("access", *match.span(), None, 1.0) for match in _ACCESS.finditer(text)]
    spans += [("hex", *match.span(), None, 1.0) for match in _HEX.finditer(text)]
    spans += _find_sensitive_literals(text, min_score) if has_operator else []
    secrets, max_end = [], 0
    for kind, start, end, target, score in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]), -span[2])
    ):
        if kind in PATTERN_KINDS or end > max_end:
            secrets.append((kind, start, end, target, score))
            max_end = max(max_end, end)
    return secrets


def _score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _NAME_SENSITIVITY_RULES
            if pattern.search(words)
        ),
        0.0,
    )


def _find_sensitive_literals(
    text: str, min_score: float
) -> Iterator[tuple[str, int, int, str, float]]:
    """Yield sensitive literals, propagating value features in one forward pass and scores in one backward pass."""
    bindings = parse_bindings(text)
    features = []
    scored_targets = []
    for binding in bindings:
        parts = [
            text[start:end]
            for start, end in binding.literals
            if not _PLACEHOLDER.fullmatch(text, start, end)
        ]
        literal_text = "".join(parts)
        length = len(literal_text)
        is_quoted = binding.is_quoted
        class_mask = sum(
            1 << bit
            for bit, pattern in enumerate(_CHARACTER_CLASSES)
            if pattern.search(literal_text)
        )
        for ref_length, ref_class_mask, ref_is_quoted in map(
            features.__getitem__, binding.uses
        ):
            length = length + ref_length
            class_mask = class_mask | ref_class_mask
            is_quoted = is_quoted or ref_is_quoted
        features.append((min(length, _STRONG_LENGTH), class_mask, is_quoted))
        plausibility = _score_secret_plausibility(*features[-1]) / (
            1 + literal_text.count(" ") // 2
        )
        scored_targets.append(
            (_score_name_sensitivity(binding.name) * plausibility, binding.name)
        )
    for index, binding in reversed(list(enumerate(bindings))):
        score, target = scored_targets[index]
        for ref_index in binding.uses:
            scored_targets[ref_index] = max(
                scored_targets[ref_index], scored_targets[index]
            )
        if score >= min_score:
            yield from (
                ("literal", start, end, target, score)
                for start, end in binding.literals
            )


def _score_secret_plausibility(length: int, class_mask: int, is_quoted: bool) -> float:
    """Score from 0 to 1 by length and character diversity. Unquoted letters are treated as prose or an identifier."""
    if length < _MIN_SECRET_LENGTH or not (
        is_quoted or class_mask & _NON_LETTER_CLASSES
    ):
        return 0.0
    return 0.4 + 0.3 * length / _STRONG_LENGTH + 0.1 * min(class_mask.bit_count(), 3)
