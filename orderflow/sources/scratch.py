"""Cache, checkpoint or materialize intermediate results. All three tolerate executor loss.

Files are written to the shared storage configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import quoted


class CountedFrame(NamedTuple):
    """A DataFrame and its exact row count, which bounds the size of any broadcast built from it."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame) -> CountedFrame:
        return cls(rows, rows.count())


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="orderflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage."""
    return f"{_shared_root(spark)}/orderflow/{label}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for plans that reuse it or grow iteratively."""
    _shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This is slower to write than ``checkpoint``, but allows downstream column pruning and gives the
    planner an accurate size for choosing between a broadcast and a shuffle.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the values of SQL aggregates observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )
    return materialize(observed, label), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[CountedFrame]:
    """Cache a DataFrame for the duration of the block, so multiple writes read the source only once."""
    rows.persist()
    try:
        yield CountedFrame.of(rows)
    finally:
        rows.unpersist()
