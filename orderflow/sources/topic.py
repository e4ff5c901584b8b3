"""Read and write the order topic, backed by Kafka or by a folder of files with the envelope schema.

``source`` and ``target`` are Spark format names: ``kafka`` or a file format such as ``parquet``.
``options`` are passed to Spark unchanged. Kafka requires the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderflow.operators.joins import estimated_bytes
from orderflow.schema import ENVELOPE, POSITION
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import materialize, scratch_folder

KAFKA = "kafka"
DEFAULT_TOPIC = "orders"

Start = Literal["earliest", "latest"] | datetime | Mapping[int, int]

_START_FILE = "start.json"
_REPLAY_POINTER = "replay.txt"

# Spark does not split files below this size, but this much compressed JSON is still slow to parse.
_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_PARSE_TASK = 256 << 10
# Limits the batch size, since each parsed batch is cached in memory.
_BATCH_BYTES_PER_CORE = 32 << 20


def read_messages(spark: SparkSession, path: str, source: str = "parquet") -> DataFrame:
    """Read message files as a batch. Input too small for Spark to split is repartitioned for parallelism."""
    messages = (
        spark.read.format(source).schema(ENVELOPE).load(path).select(*ENVELOPE.names)
    )
    n_bytes = estimated_bytes(messages)
    if (
        _BYTES_PER_PARSE_TASK
        <= n_bytes
        < spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES // 2
    ):
        return messages.repartition(_parse_task_count(spark, n_bytes), *POSITION)
    return messages


def _parse_task_count(spark: SparkSession, n_bytes: int) -> int:
    return min(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_PARSE_TASK + 1
    )


def last_offsets(messages: DataFrame) -> DataFrame:
    """Return the maximum offset of each partition as ``last_offset``."""
    return messages.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("last_offset")
    )


def kafka_read_options(options: Mapping[str, str], start: Start) -> dict[str, str]:
    """Build the Kafka source options. Explicit ``options`` take precedence over the defaults."""
    defaults = (
        {}
        if {"assign", "subscribePattern"} & set(options)
        else {"subscribe": DEFAULT_TOPIC}
    )
    if isinstance(start, datetime):
        defaults["startingTimestamp"] = str(int(start.timestamp() * 1000))
        defaults["startingOffsetsByTimestampStrategy"] = "latest"
    elif isinstance(start, Mapping):
        defaults["startingOffsets"] = json.dumps(
            {options.get("subscribe", DEFAULT_TOPIC): dict(start)}
        )
    else:
        defaults["startingOffsets"] = start
    return {**defaults, **options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the envelope schema."""
    return records.select("partition", "offset", "timestamp", "value").toDF(
        *ENVELOPE.names
    )


def read_order_stream(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str],
    start: Start = "earliest",
    state_folder: str | None = None,
) -> DataFrame:
    """Subscribe to the topic and return its messages as a stream with the envelope schema.

    ``start`` is ``earliest``, ``latest``, a starting offset per partition, or a timestamp.
    With a timestamp, a file source returns what a consumer subscribing from the latest offsets at that
    time would have received, and Kafka starts at each partition's first message at or after that time.

    Kafka stores the starting offsets in the query checkpoint. For a file source, pass a persistent
    ``state_folder``, or a restart from ``latest`` would skip messages that arrived during the downtime.
    """
    if isinstance(start, str) and start not in ("earliest", "latest"):
        raise ValueError(
            f"start must be earliest, latest, a moment or offsets, not {start!r}"
        )
    if source == KAFKA:
        return from_kafka_records(
            spark.readStream.format(KAFKA)
            .options(**kafka_read_options(options, start))
            .load()
        )
    stream = spark.readStream.format(source).schema(ENVELOPE).options(**options).load()
    if start == "earliest":
        return stream.select(*ENVELOPE.names)
    state = Folder(spark, state_folder or scratch_folder(spark, "subscription"))
    if not state.exists(_START_FILE):
        existing = spark.read.format(source).schema(ENVELOPE).options(**options).load()
        offsets = [
            {"msg_partition": partition, "first": offset}
            for partition, offset in _resolve_start_offsets(existing, start).items()
        ]
        state.publish_text(_START_FILE, json.dumps(offsets))
    start_offsets = spark.read.schema("msg_partition int, first long").json(
        f"{state.path}/{_START_FILE}"
    )
    is_in_range = col("first").isNull() | (col("msg_offset") >= col("first"))
    return (
        stream.join(start_offsets, "msg_partition", "left")
        .filter(is_in_range)
        .select(*ENVELOPE.names)
    )


def _resolve_start_offsets(existing: DataFrame, start: Start) -> dict[int, int]:
    """Resolve ``start`` to a mapping of topic partition to starting offset."""
    if isinstance(start, Mapping):
        return dict(start)
    skipped = (
        existing.filter(col("msg_time") < start)
        if isinstance(start, datetime)
        else existing
    )
    return {
        row.msg_partition: row.last_offset + 1
        for row in last_offsets(skipped).collect()
    }


def replay_options(
    spark: SparkSession,
    path: str,
    state_folder: str,
    n_batches: int = 3,
    max_batch_bytes: int | None = None,
) -> dict[str, str]:
    """Build ``parquet`` source options that replay recorded messages in about ``n_batches`` micro-batches.

    Large inputs use more batches of ``max_batch_bytes`` each, which by default scales with the core count.
    A file cannot be split across batches. Input with enough files is read in place; otherwise it is
    repartitioned, unchanged, into more files in ``state_folder``, which are reused on restart.
    """
    messages = spark.read.schema(ENVELOPE).parquet(path)
    if len(messages.inputFiles()) < n_batches:
        state = Folder(spark, state_folder)
        if not state.exists(_REPLAY_POINTER):
            n_files = n_batches * _parse_task_count(
                spark, estimated_bytes(messages) // n_batches
            )
            replay_folder = f"replay-{uuid.uuid4().hex[:8]}"
            messages.repartition(n_files).write.parquet(f"{state.path}/{replay_folder}")
            state.publish_text(_REPLAY_POINTER, replay_folder)
        path = f"{state.path}/{state.read_text(_REPLAY_POINTER)}"
        messages = spark.read.schema(ENVELOPE).parquet(path)
    max_batch_bytes = (
        max_batch_bytes or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    if estimated_bytes(messages) > n_batches * max_batch_bytes:
        return {"path": path, "maxBytesPerTrigger": str(max_batch_bytes)}
    return {
        "path": path,
        "maxFilesPerTrigger": str(math.ceil(len(messages.inputFiles()) / n_batches)),
    }


def publish_orders(encoded: DataFrame, target: str, options: Mapping[str, str]) -> None:
    """Append encoded orders (``key``, ``value``) to the topic from all tasks in parallel.

    A file sink has no broker to assign offsets. Each task writes one topic partition and continues
    from its last offset, so a file sink supports only one producer at a time.
    """
    if target == KAFKA:
        encoded.write.format(KAFKA).options(**{"topic": DEFAULT_TOPIC, **options}).mode(
            "append"
        ).save()
        return
    spark = encoded.sparkSession
    # The lower 33 bits of this id are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    messages = encoded.select(
        spark_partition_id().alias("msg_partition"),
        row_index.alias("msg_offset"),
        current_timestamp().alias("msg_time"),
        col("value").alias("payload"),
        col("key").alias("msg_key"),
    )
    if Folder(spark, options["path"]).exists():
        existing = spark.read.format(target).schema(ENVELOPE).options(**options).load()
        with_last_offset = messages.join(
            materialize(last_offsets(existing), "offsets"), "msg_partition", "left"
        )
        offset = col("msg_offset") + coalesce(col("last_offset") + 1, lit(0))
        messages = with_last_offset.withColumn("msg_offset", offset).drop("last_offset")
    messages.write.format(target).options(**options).mode("append").save()
