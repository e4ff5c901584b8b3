"""Raw topic sinks: a full archive partitioned by day, and a lightweight delivery log."""

from __future__ import annotations

import secrets
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.columns import coalesce_zero
from orderflow.functions.utc import utc_day
from orderflow.operators.joins import null_safe_semi_join
from orderflow.operators.parse import distinct_messages
from orderflow.schema import DATE, ENVELOPE, INT, POSITION, POSITION_FIELDS, struct_of
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import cached
from orderflow.streaming.job import Trigger, durable_writer

ARCHIVED = struct_of(ENVELOPE, day=DATE)
DELIVERY = struct_of(POSITION_FIELDS, n_bytes=INT)


def _payload_bytes() -> Column:
    return coalesce_zero(octet_length("payload"))


def _offset_range() -> list[Column]:
    return [
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]


def archive_messages(
    messages: DataFrame, target: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Archive each raw message exactly once under ``target/messages/day=<UTC day sent>``.

    The archive can itself be read as a topic, so a backfill or ingest job can rebuild the tables from it.
    """
    append = partial(_append_new, folder=f"{target}/messages")
    return (
        durable_writer(messages.withColumn("day", utc_day("msg_time")), target, trigger)
        .foreachBatch(append)
        .start()
    )


def _append_new(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Append only messages that are not yet archived, making redeliveries and batch replays idempotent.

    Duplicates share the original's timestamp, so only the day partitions in the batch are scanned.
    This avoids unbounded streaming state and deduplicates arbitrarily late redeliveries.
    """
    spark = batch.sparkSession
    archive = Folder(spark, folder)
    with cached(batch):
        days = [
            f"day={day}"
            for (day,) in batch.select(col("day").cast("string")).distinct().collect()
        ]
        existing = spark.read.schema(ENVELOPE).parquet(
            *(f"{folder}/{day}" for day in days if archive.exists(day))
        )
        already_archived = null_safe_semi_join(existing, batch, POSITION)
        new_messages = distinct_messages(batch).join(
            already_archived, list(POSITION), "left_anti"
        )
        writer = new_messages.write.mode("append").partitionBy("day")
        # With the default attempt ID, Hadoop would also commit completed task output left by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        ).parquet(folder)


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Read the archived messages with their ``day`` column. Filtering on it enables partition pruning."""
    paths = [f"{target}/messages"] if Folder(spark, target).exists("messages") else []
    return spark.read.schema(ARCHIVED).parquet(*paths)


def archive_inventory(archive: DataFrame) -> DataFrame:
    """Return the message count, offset range, total bytes and distinct payload count per day and partition.

    Payloads are compared by SHA-256 digest, so only 32 bytes per payload are shuffled.
    """
    hashed = archive.withColumns(
        {"n_bytes": _payload_bytes(), "digest": unhex(sha2("payload", 256))}
    )
    return hashed.groupBy("day", "msg_partition").agg(
        count("*").alias("n_messages"),
        *_offset_range(),
        F.sum("n_bytes").alias("n_bytes"),
        count_distinct("digest").alias("n_payloads"),
    )


def log_deliveries(
    messages: DataFrame, target: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Start a stateless query that logs the partition, offset and payload size of every delivered message."""
    deliveries = messages.select(*POSITION, _payload_bytes().alias("n_bytes"))
    return (
        durable_writer(deliveries, target, trigger)
        .format("parquet")
        .start(f"{target}/deliveries")
    )


def deliveries_by_partition(spark: SparkSession, target: str) -> DataFrame:
    """Deduplicate the output of ``log_deliveries`` and summarize it per topic partition."""
    messages = spark.read.schema(DELIVERY).parquet(f"{target}/deliveries").distinct()
    return messages.groupBy("msg_partition").agg(
        *_offset_range(),
        count("*").alias("n_messages"),
        count_if(col("n_bytes") == 0).alias("n_empty"),
        F.sum("n_bytes").alias("n_bytes"),
    )
