"""Audits of the message history: late or missing messages, and data lost in upserts.

All audits except offset gap detection consider only messages that pass ingestion validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from orderflow.functions.columns import coalesce_zero
from orderflow.functions.money import to_cents, ratio, sum_cents, to_amount
from orderflow.functions.utc import HOUR, SECOND, micros_between, utc_day
from orderflow.functions.versions import message_version
from orderflow.operators.flatten import explode_items, flatten_items
from orderflow.operators.joins import union_all
from orderflow.operators.ordered import (
    OrderedGroups,
    cumulative_counts,
    exact_percentiles,
)
from orderflow.operators.parse import accepted_orders, distinct_messages
from orderflow.operators.upsert import latest_by_key, versioned_lines
from orderflow.schema import POSITION, VERSION
from orderflow.sources.scratch import materialize


def overwritten_line_loss(messages: DataFrame) -> DataFrame:
    """Report the lines and revenue lost per category when an order lists the same product more than once.

    The upsert keeps only the last line for each product. Only the latest message of each order is considered.
    """
    accepted = accepted_orders(messages, ["category", "line_total"])
    versions = accepted.select("order_id", "items", message_version().alias(VERSION))
    lines = flatten_items(explode_items(latest_by_key(versions, ["order_id"])))
    line_amounts = lines.select(
        "order_id",
        "product_id",
        "item_pos",
        "category",
        coalesce_zero(to_cents("line_total")).alias("cents"),
    )
    # This window covers lines from a single message, which are already in the same partition.
    flagged_lines = line_amounts.withColumn(
        "is_lost",
        expr("item_pos < max(item_pos) OVER (PARTITION BY order_id, product_id)"),
    )
    sent_cents = sum_cents("cents")
    lost_cents = sum_cents(when(col("is_lost"), col("cents")).otherwise(0))
    return flagged_lines.groupBy("category").agg(
        count("*").alias("n_lines"),
        count_if("is_lost").alias("n_overwritten"),
        to_amount(sent_cents).alias("sent_revenue"),
        to_amount(lost_cents).alias("lost_revenue"),
        ratio(lost_cents, sent_cents).alias("lost_share"),
    )


def find_stale_order_items(messages: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Return item rows that remain in the table but are missing from their order's latest message.

    ``origin`` is ``message`` for rows from an earlier message and ``stored`` for pre-existing rows.
    """
    key_cols = ["order_id", "product_id"]
    value_cols = ["quantity", "line_total"]
    lines = versioned_lines(accepted_orders(messages, value_cols)).select(
        *key_cols, *value_cols, VERSION
    )
    sent_items = materialize(latest_by_key(lines, key_cols), "sent-items")
    msg_version = col(VERSION).dropFields("item_pos")
    latest_messages = sent_items.groupBy("order_id").agg(
        F.max(msg_version).alias("last_message")
    )
    existing_items = stored_items.select(*key_cols, *value_cols)
    candidate_items = union_all([sent_items, existing_items]).join(
        latest_messages, "order_id"
    )
    is_stored = col(VERSION).isNull()
    stale_items = latest_by_key(candidate_items, key_cols).filter(
        is_stored | (msg_version < col("last_message"))
    )
    return stale_items.select(
        *key_cols,
        when(is_stored, "stored").otherwise("message").alias("origin"),
        *value_cols,
    )


def find_reused_order_ids(messages: DataFrame) -> DataFrame:
    """Return order ids that were sent for multiple customers, causing one order to overwrite another."""
    customer_id = col("customer.customer_id").alias("customer_id")
    total = col("total_amount").alias("total")
    order_messages = accepted_orders(messages, ["total_amount"]).select(
        "msg_time", *POSITION, "order_id", customer_id, total
    )
    message_struct = struct("msg_time", *POSITION, "customer_id", "total")
    orders = (
        distinct_messages(order_messages)
        .groupBy("order_id")
        .agg(
            count_distinct("customer_id").alias("n_customers"),
            count("*").alias("n_messages"),
            F.min(message_struct).alias("first"),
            F.max(message_struct).alias("last"),
        )
    )
    first_last_cols = [
        col(prefix)[name].alias(f"{prefix}_{name}")
        for prefix in ("first", "last")
        for name in ("customer_id", "total")
    ]
    return orders.filter(col("n_customers") > 1).select(
        "order_id", "n_customers", "n_messages", *first_last_cols
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the timestamps of the adjacent messages."""
    offsets = messages.select(*POSITION, "msg_time").distinct()
    offset_pairs = (
        OrderedGroups.of(offsets, ["msg_partition"], ["msg_offset"])
        .with_previous("msg_offset", "msg_time")
        .rows()
    )
    prev_offset = col("previous.msg_offset")
    current_offset = col("msg_offset")
    return offset_pairs.filter(current_offset > prev_offset + 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - 1 - prev_offset).alias("n_missing"),
        col("previous.msg_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def arrival_lag_by_day(messages: DataFrame) -> DataFrame:
    """Summarize the lag from order creation to message time, with exact percentiles, by the message's UTC day."""
    lag = col("lag")
    message_lags = accepted_orders(messages, ["created_at"]).select(
        *POSITION,
        utc_day("msg_time").alias("day"),
        micros_between("created_at", "msg_time").alias("lag"),
    )
    lag_counts = (
        distinct_messages(message_lags)
        .filter(lag.isNotNull())
        .groupBy("day", "lag")
        .count()
    )
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    lag_stats_micros = (
        cumulative_counts(lag_counts, ["day"], "lag")
        .groupBy("day")
        .agg(
            F.sum("count").alias("n_messages"),
            F.sum(when(lag < 0, col("count")).otherwise(0)).alias("n_negative"),
            F.sum(when(lag > HOUR, col("count")).otherwise(0)).alias("n_over_hour"),
            *exact_percentiles("lag", percentiles),
        )
    )
    return lag_stats_micros.withColumns(
        {name: col(name) / SECOND for name in percentiles}
    )
