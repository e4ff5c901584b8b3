"""Joins that handle skewed keys and very large inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_SALTS = 1024
_MAX_KEY_RANGES = 32
_MIN_BYTES_PER_HEAVY_TASK = 128 << 10
_ROWS_PER_JOIN_TASK = 750_000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a table, it is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(table_df: DataFrame) -> int:
    """Choose a partition count for compute-heavy work on a stored table, which AQE would size by bytes alone."""
    return min(
        shuffle_partitions(table_df),
        estimated_bytes(table_df) // _MIN_BYTES_PER_HEAVY_TASK + 1,
    )


def _hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Return hashes of the keys that would each fill at least half a shuffle partition, estimated from a sample.

    The result size is bounded by twice the number of partitions.
    """
    counts_df = (
        df.select(xxhash64(key).alias("hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    n_sampled = counts_df.agg(F.sum("count")).scalar()
    threshold = greatest(
        n_sampled / (2 * shuffle_partitions(df)), lit(_MIN_SAMPLED_ROWS)
    )
    return [row.hash for row in counts_df.filter(col("count") >= threshold).collect()]


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension that is unique on ``key``; ``how`` is ``left`` or ``inner``.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled: fact rows
    with hot keys, including the null key, are salted across partitions, and the few matching
    dimension rows are replicated for each salt. The salt is a hash of the fact row, so it is
    deterministic across task retries. Identical rows share a salt, so keep a unique key in ``fact_df``.

    Hot key detection requires an extra scan of the join key. If ``fact_df`` is expensive to compute,
    pass a table with a similar key distribution as ``keys_like``.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), key, how)
    hot_hashes = _hot_key_hashes(fact_df if keys_like is None else keys_like, key)
    if not hot_hashes:
        return fact_df.join(dim_df, key, how)
    n_salts = when(
        xxhash64(key).isin(hot_hashes), min(4 * shuffle_partitions(fact_df), _MAX_SALTS)
    ).otherwise(1)
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(*fact_df.columns), n_salts))
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def sized_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle hash join, scaling the task count with ``n_rows`` (both sides combined) to bound task memory.

    Each side is shuffled once and neither is sorted. ``right`` is the build side and must not have hot keys.
    Downstream aggregations on these keys, or a superset of them, reuse the partitioning.
    """
    n_tasks = max(
        n_rows // _ROWS_PER_JOIN_TASK + 1,
        left.sparkSession.sparkContext.defaultParallelism,
    )
    build_df = right.repartition(n_tasks, *keys).hint("shuffle_hash")
    return left.repartition(n_tasks, *keys).join(build_df, list(keys), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    renamed_df = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    return left.join(renamed_df, conditions, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate that covers every ``key`` value with a few ranges, or exact values at low cardinality.

    Unlike a join, it is pushed down to the Parquet scan, which can skip most of a table sorted by that column.
    """
    key_col = col(key)
    partitions = (
        df.select(key)
        .distinct()
        .repartitionByRange(_MAX_KEY_RANGES, key)
        .groupBy(spark_partition_id())
    )
    ranges_df = partitions.agg(
        F.min(key_col).alias("low"),
        F.max(key_col).alias("high"),
        bool_or(key_col.isNull()).alias("null"),
    )
    # Collect through Arrow so that timestamps are independent of the system time zone.
    ranges = ranges_df.toArrow().to_pylist()
    conditions = [
        key_col.between(bounds["low"], bounds["high"])
        for bounds in ranges
        if bounds["low"] is not None
    ]
    return reduce(
        or_,
        conditions,
        key_col.isNull() if any(bounds["null"] for bounds in ranges) else lit(False),
    )
