"""Build a training mix from raw documents: filter, deduplicate lines and documents, decontaminate and mix.

Each stage takes the SparkSession, the previous stage's output and the data directory. All but the last return their
input columns. Stages read only ``doc_id``, ``text`` and ``source``, all of which are nullable, so other columns are
preserved regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderflow.llm.corpus import settle
from orderflow.llm.decontamination import mark_contaminated
from orderflow.llm.line_dedup import dedupe_lines
from orderflow.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from orderflow.llm.quality_rules import apply_rules
from orderflow.llm.queries import SOURCE_WEIGHTS, read_table
from orderflow.llm.simhash import drop_near_duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Documents with null or empty text are dropped."""
    return _run_preserving_columns(docs, lambda df: apply_rules(df).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``. No rows are dropped."""
    return _run_preserving_columns(docs, dedupe_lines).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Documents left with empty text form one group."""
    return _run_preserving_columns(docs, drop_near_duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _run_preserving_columns(
        docs, lambda df: mark_contaminated(df, benchmark).filter("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight into one row per copy, numbered by ``copy_no``. Documents with no words are dropped."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _run_preserving_columns(
        docs.drop("copy_no"),
        lambda df: explode_copies(mix_sources(df, weights)),
        "copy_no",
    )


def _run_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *new_cols: str
) -> DataFrame:
    """Apply ``transform`` with pass-through columns temporarily renamed so its output cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "source") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        transform(docs.toDF(*aliases))
        .select(*aliases, *new_cols)
        .toDF(*docs.columns, *new_cols)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
