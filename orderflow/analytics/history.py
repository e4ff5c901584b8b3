"""Reconstruct the change history that upserts overwrite, using micro-batches of flattened order lines.

Lines are ordered by ``batch_id``, ``arrival_no`` and ``item_pos``, and stored rows sort before all
lines. Value comparisons are exact and null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from orderflow.functions.money import to_cents, ratio, sum_cents, to_amount
from orderflow.operators.joins import (
    union_all,
    null_safe_semi_join,
    null_safe_anti_join,
)
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.upsert import latest_by_key, project, with_line_version
from orderflow.schema import CUSTOMERS, ORDERS, VERSION, Table


def batch_log(
    batch_lines: DataFrame, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count distinct keys, inserts, updates and lines with a null key column, per batch and table."""
    return union_all(
        [
            _table_upsert_stats(batch_lines, df, table)
            for table, df in stored_tables.items()
        ]
    )


def _table_upsert_stats(
    batch_lines: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    keys = list(table.keys)
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    null_key_lines = (
        batch_lines.filter(has_null_key)
        .select("batch_id", "arrival_no", "item_pos")
        .distinct()
    )
    # After ``distinct``, each key has at most one row per batch, so window partitions stay small.
    incoming = batch_lines.filter(~has_null_key).select(*keys, "batch_id").distinct()
    flagged = incoming.withColumn(
        "is_first", col("batch_id") == F.min("batch_id").over(Window.partitionBy(*keys))
    )
    stored_keys = null_safe_semi_join(stored, batch_lines, keys).select(
        *keys, lit(True).alias("is_stored")
    )
    joined = flagged.join(stored_keys, keys, "left")
    is_new = col("is_first") & col("is_stored").isNull()
    entries = union_all(
        [
            joined.select("batch_id", is_new.alias("is_new")),
            null_key_lines.select("batch_id"),
        ]
    )
    return entries.groupBy("batch_id").agg(
        lit(table.name).alias("table_name"),
        count("is_new").alias("n_rows"),
        count_if("is_new").alias("n_inserted"),
        count_if(~col("is_new")).alias("n_updated"),
        count_if(col("is_new").isNull()).alias("n_null_key"),
    )


def _detect_changes(
    stored: DataFrame, batch_lines: DataFrame, table: Table
) -> DataFrame:
    """Return the first record for each key and every later record that differs from the ``previous`` one."""
    value_cols = [name for name in table.columns if name not in table.keys]
    lines = project(with_line_version(batch_lines), table).distinct()
    records = OrderedGroups.of(
        union_all([lines, stored.select(*table.columns)]), table.keys, [VERSION]
    )
    return (
        records.with_previous(*value_cols)
        .rows()
        .filter(~col("previous").eqNullSafe(struct(*value_cols)))
    )


def customer_history(stored_customers: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Return every version of each customer, with its validity range in arrival numbers.

    This is a type 2 slowly changing dimension (SCD2). Its current versions match the upserted table.
    """
    matched = null_safe_semi_join(stored_customers, batch_lines, CUSTOMERS.keys)
    unmatched = null_safe_anti_join(stored_customers, batch_lines, CUSTOMERS.keys)
    changes = _detect_changes(matched, batch_lines, CUSTOMERS).drop("previous")
    with_valid_from = changes.withColumn("from_arrival_no", col(VERSION)["sequence_no"])
    versions = OrderedGroups.of(with_valid_from, CUSTOMERS.keys, [VERSION])
    numbered = (
        versions.with_running_sum("version_no", lit(1))
        .with_next("from_arrival_no")
        .rows()
    )
    return union_all([numbered, unmatched.withColumn("version_no", lit(1))]).select(
        *CUSTOMERS.columns,
        "version_no",
        "from_arrival_no",
        col("next.from_arrival_no").alias("to_arrival_no"),
        col("next").isNull().alias("is_current"),
    )


def order_status_transitions(
    stored_orders: DataFrame, batch_lines: DataFrame
) -> DataFrame:
    """Count each order status transition and compute its share of all transitions from the same status."""
    matched = null_safe_semi_join(stored_orders, batch_lines, ORDERS.keys)
    changes = _detect_changes(
        matched, batch_lines, ORDERS.narrowed("order_statuses", "status")
    )
    transitions = (
        changes.filter(col("previous").isNotNull())
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("order_id").alias("n_orders"),
        )
    )
    n_from_status = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return transitions.withColumn("share", ratio("n_transitions", n_from_status))


def order_change_feed(stored_orders: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Return the net change per batch and order: an ``insert``, or an ``update`` with its changed columns."""
    value_cols = ORDERS.columns[1:]
    lines = with_line_version(batch_lines).filter(col("order_id").isNotNull())
    incoming = lines.select(
        "order_id", "batch_id", struct(*value_cols).alias("new"), VERSION
    )
    # After deduplication, each order has at most one row per batch, so window partitions stay small.
    previous = lag("new").over(Window.partitionBy("order_id").orderBy("batch_id"))
    versions = latest_by_key(incoming, ["order_id", "batch_id"]).withColumn(
        "earlier", previous
    )
    matched = null_safe_semi_join(stored_orders, batch_lines, ORDERS.keys)
    joined = versions.join(
        matched.select("order_id", struct(*value_cols).alias("stored")),
        "order_id",
        "left",
    )
    old = coalesce("earlier", "stored")
    new = col("new")
    changed_cols = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in value_cols)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "batch_id",
        "order_id",
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        when(old.isNotNull(), changed_cols).alias("changed_columns"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
        old["total_amount"].alias("old_total"),
        new["total_amount"].alias("new_total"),
    )


def country_attribution_shift(batch_lines: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the customer's country at order time and their current country.

    The country map uses the current country, so rows where the two differ have been reattributed there.
    """
    lines = with_line_version(batch_lines).filter(col("customer_id").isNotNull())
    order_customer_pairs = (
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(
            min_by("customer_country", VERSION).alias("country_then"),
            max_by("total_amount", VERSION).alias("total_amount"),
            F.max(VERSION).alias(VERSION),
        )
    )
    orders = latest_by_key(order_customer_pairs, ["order_id"])
    per_customer = orders.groupBy("customer_id", "country_then").agg(
        count("*").alias("n_orders"), sum_cents(to_cents("total_amount")).alias("cents")
    )
    current_countries = lines.groupBy("customer_id").agg(
        max_by("customer_country", VERSION).alias("country_now")
    )
    return (
        per_customer.join(current_countries, "customer_id")
        .groupBy("country_then", "country_now")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            to_amount(F.sum("cents")).alias("revenue"),
        )
    )
