"""Row versions, which order rows by arrival.

A version is stored with every keyed row, and the highest version wins. This makes upserts
independent of read order, batch boundaries and replays. A null version, as on rows that predate
ingestion, sorts below all others. The three version types below are not comparable, so each
table must use only one of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, unix_micros

from orderflow.schema import VERSION_TYPE


def _build_version(*parts: Column | int) -> Column:
    return struct(
        *(
            lit(part).cast(field.dataType).alias(field.name)
            for part, field in zip(parts, VERSION_TYPE)
        )
    )


def message_version(item_pos: Column | int = 0) -> Column:
    """Build the version for rows from topic messages: message time, partition, offset, then item position."""
    return _build_version(
        unix_micros("msg_time"), col("msg_partition"), col("msg_offset"), item_pos
    )


def line_version() -> Column:
    """Build the version for rows from micro-batches of flat lines: batch id, arrival number, then item position."""
    return _build_version(col("batch_id"), 0, col("arrival_no"), col("item_pos"))


def commit_version(commit_no: int) -> Column:
    """Build the version for derived rows, which a later commit always supersedes."""
    return _build_version(commit_no, 0, 0, 0)
