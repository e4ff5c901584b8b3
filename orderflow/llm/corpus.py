"""Shared helpers for corpus operators: document keys, batched text UDFs and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.functions.columns import quoted
from orderflow.llm.arrays import batch_slices_by_size
from orderflow.sources.scratch import materialize

# The key that identifies and orders documents. The text hash distinguishes rows with a duplicate or null id.
DOC_KEY_COLUMNS = ("doc_id", "text_key")

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number strictly between 0 and 1 that is deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence],
    output_ddl: str,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``. ``batch_fn`` maps a list of texts to the values of each column.

    Texts are passed whole, in batches of about ``batch_bytes`` to bound memory use. Only the text leaves the JVM.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_schema))]
        for batch in batch_slices_by_size(
            pc.binary_length(texts).to_numpy(), batch_bytes
        ):
            columns = zip(
                batch_fn(texts[batch].to_pylist()), arrow_schema.types, strict=True
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(*column) for column in columns], fields=list(arrow_schema)
                )
            )
        return pa.concat_arrays(chunks)

    # Wrap the UDF in a generator so that it is evaluated only once, even if a later filter uses its results.
    results = inline(array(arrow_udf(apply, spark_schema)(text_bytes())))
    return docs.drop(*spark_schema.names).select("*", results)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    outputs: Mapping[str, Column],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Add or replace columns of ``docs`` by left joining ``results``, which has at most one row per document.

    The join keys are ``DOC_KEY_COLUMNS`` and ``also_on``. ``outputs`` may reference ``docs`` as ``docs.<column>``
    and ``results`` as ``found.<column>``, which is null for unmatched documents.
    """
    # Compute the hash before the join, so that texts are shuffled only if the output needs them.
    text_key_col = "text_key" + "_" * max(map(len, docs.columns))
    join_keys = [
        ("doc_id", "doc_id"),
        (text_key_col, "text_key"),
        *zip(also_on, also_on),
    ]
    join_conditions = [
        col(f"docs.{left_col}").eqNullSafe(col(f"found.{right_col}"))
        for left_col, right_col in join_keys
    ]
    joined = (
        docs.withColumn(text_key_col, xxhash64("text"))
        .alias("docs")
        .join(results.alias("found"), join_conditions, "left")
    )
    return _with_outputs(joined, docs, outputs)


def join_distinct_doc_results(
    docs: DataFrame, results: DataFrame, outputs: Mapping[str, Column]
) -> DataFrame:
    """Like ``join_doc_results``, but deduplicate documents and keep only those present in ``results``.

    Duplicates are dropped map-side, and the join reuses the deduplication shuffle, so each text is shuffled only once.
    """
    # A struct key is null-safe. Both sides need exactly the same type, or the join casts one and adds a shuffle.
    join_key = "key" + "_" * max(map(len, docs.columns))
    key_type = "struct<doc_id: long, text_key: long>"
    deduplicated = docs.withColumn(
        join_key, struct(*key_columns()).cast(key_type)
    ).dropDuplicates([join_key])
    joined = deduplicated.alias("docs").join(
        results.withColumn(join_key, struct(*DOC_KEY_COLUMNS).cast(key_type)).alias(
            "found"
        ),
        join_key,
    )
    return _with_outputs(joined, docs, outputs)


def _with_outputs(
    joined: DataFrame, docs: DataFrame, outputs: Mapping[str, Column]
) -> DataFrame:
    columns = {name.lower(): col(f"docs.{quoted(name)}") for name in docs.columns}
    return joined.select(
        *(
            columns | {name: column.alias(name) for name, column in outputs.items()}
        ).values()
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows in shared scratch space and have Spark clean up their shuffle files immediately.

    Otherwise the files remain until garbage collection, and disk usage accumulates across the steps of a job.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
