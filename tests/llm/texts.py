"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df
from tests.compare import collect_records

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"


class TextGenerator(random.Random):
    """Generate synthetic text from the given syllables, with Zipf-like word frequencies."""

    def __init__(self, seed: int, syllables: str = "ba ko mi tu ren sol da fi"):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(syllables.split(), k=self.randint(1, 4)))
            for _ in range(1500)
        ]
        self.frequencies = [1 / rank for rank in range(3, len(self.vocabulary) + 3)]

    def words(self, n_words: int) -> list[str]:
        return self.choices(self.vocabulary, self.frequencies, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with up to ``n_edits`` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.randrange(len(words) + 1)
            words[pos : pos + self.randint(0, 1)] = self.words(self.randint(0, 1))
        return " ".join(words)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs, in reverse order across up to three partitions."""
    return make_df(spark, list(enumerate(texts))[::-1], DOCUMENTS).coalesce(3)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(collect_records(df), key=lambda row: row["doc_id"])
    ]
