"""Queries that run each corpus operator with its production settings, given a Spark session and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic). Every query returns one row per row of ``documents``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from orderflow.llm.compression_quality import fit_quality_model, score_quality
from orderflow.llm.corpus import text_bytes
from orderflow.llm.decontamination import mark_contaminated
from orderflow.llm.language import fit_language_model, identify_languages
from orderflow.llm.line_dedup import dedupe_lines
from orderflow.llm.mixing import assign_cyclic_weights, mix_sources
from orderflow.llm.quality_rules import apply_rules
from orderflow.llm.secret_scan import PATTERN_KINDS, scan_secrets
from orderflow.llm.simhash import group_near_duplicates
from orderflow.llm.suffix_dedup import remove_repeats
from orderflow.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
DECISION_SCORE = 0.3
BENCHMARK_CONTAMINATION_SQL = (
    files(__package__).joinpath("benchmark_contamination.sql").read_text()
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    flagged = mark_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "containment")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document for a corpus-sized mix with source weights cycling 5, 2, 1."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
        "source",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(0, 5)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~is_holdout)))
    n_spans = size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id",
        _held_out_flag(is_holdout),
        "lang_pred",
        col("lang_score").alias("score"),
        n_spans,
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    grouped = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a model trained on 80% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(score_quality(docs, model), "quality_score", is_holdout)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails on length or repeated phrases, and its overall result."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_rules(read_table(spark, sf_dir, "documents"), measures=measures)
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic with a model trained on 75% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(
        score_toxicity(docs, model), "toxicity_score", is_holdout
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that share 80% of their words with an earlier line."""
    return dedupe_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes in each text removed as duplicate substrings of at least 100 bytes, and hash the remainder."""
    deduped = remove_repeats(read_table(spark, sf_dir, "documents"))
    n_bytes = length(text_bytes()).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("deduped.kept")).alias("n_removed"),
        size("deduped.spans").cast("long").alias("n_spans"),
        sha2("deduped.kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each text's secrets as ``kind:start:end``, with counts and a hash of the pattern-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership. A null id yields null, so the document is neither trained on nor reported as held out."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _held_out_flag(is_holdout: Column) -> Column:
    return coalesce(is_holdout, lit(False)).alias("held_out")


def _select_predictions(
    scored: DataFrame, score_col: str, is_holdout: Column
) -> DataFrame:
    predicted = (col(score_col) >= DECISION_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _held_out_flag(is_holdout),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    )
