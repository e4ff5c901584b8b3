"""Output locations for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderflow.sources.scratch import scratch_folder
from orderflow.sources.store import TableStore


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    return target or scratch_folder(spark, "output")


def open_output_store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, resolve_output_folder(spark, target))
