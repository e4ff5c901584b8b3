"""Data quality checks on the stored tables for issues that keyed upserts neither prevent nor report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from orderflow.functions.columns import coalesce_zero
from orderflow.functions.money import (
    to_cents,
    has_line_total_mismatch,
    sum_cents,
    to_amount,
)
from orderflow.functions.utc import SECOND, micros_between
from orderflow.operators.joins import lookup, union_all
from orderflow.operators.ordered import OrderedGroups


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders whose total does not match the sum of their items to the cent.

    ``finding`` is ``no_items``, ``missing_amount``, ``items_short`` (usually a repeated product
    deduplicated to one line) or ``items_over`` (usually a stale row for a line removed from the order).
    """
    lines = order_items.select("order_id", to_cents("line_total").alias("cents"))
    item_totals = lines.groupBy("order_id").agg(
        count("*").alias("n_items"),
        count("cents").alias("n_amounts"),
        sum_cents("cents").alias("items_cents"),
    )
    total = col("total_cents")
    difference = total - col("items_cents")
    finding = (
        when(col("n_items").isNull(), "no_items")
        .when(total.isNull() | (col("n_amounts") < col("n_items")), "missing_amount")
        .when(difference > 0, "items_short")
        .when(difference < 0, "items_over")
    )
    joined = orders.select(
        "order_id", to_cents("total_amount").alias("total_cents")
    ).join(item_totals, "order_id", "left")
    return joined.select(
        "order_id",
        finding.alias("finding"),
        coalesce_zero("n_items").alias("n_items"),
        to_amount(total).alias("total_amount"),
        to_amount("items_cents").alias("items_total"),
        to_amount(difference).alias("difference"),
    ).filter(col("finding").isNotNull())


def _find_unmatched_keys(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    orphan_label: str,
    unused_label: str | None,
) -> DataFrame:
    """Report child-only keys as ``orphan_label`` and parent-only keys as ``unused_label``, if one is given."""
    child_counts = (
        children.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_rows"))
    )
    joined = child_counts.join(
        parents.select(key, lit(True).alias("is_known")),
        key,
        "full" if unused_label else "left",
    )
    is_orphan = col("is_known").isNull()
    return joined.filter(is_orphan | col("n_rows").isNull()).select(
        when(is_orphan, orphan_label).otherwise(unused_label).alias("finding"),
        col(key).alias("ref_id"),
        "n_rows",
    )


def find_dangling_references(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per referential integrity violation type and ID, with the number of affected rows."""
    without_customer = orders.filter(col("customer_id").isNull())
    findings = [
        _find_unmatched_keys(
            orders,
            customers,
            "customer_id",
            "unknown_customer",
            "customer_without_orders",
        ),
        _find_unmatched_keys(
            order_items, orders, "order_id", "unknown_order", "order_without_items"
        ),
        _find_unmatched_keys(
            order_items, catalog, "product_id", "unknown_product", None
        ),
        without_customer.select(
            lit("order_without_customer").alias("finding"),
            col("order_id").alias("ref_id"),
        ),
    ]
    return union_all(findings).fillna(1, ["n_rows"])


def find_catalog_mismatches(order_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count order items that differ from the catalog or have an incorrect line total, per product sold.

    Comparisons against nulls or products missing from the catalog do not count as mismatches.
    """
    catalog_entry = struct(
        "product_name", "category", to_cents("unit_price").alias("cents")
    ).alias("listed")
    price = to_cents("unit_price")
    lines = lookup(
        order_items, catalog.select("product_id", catalog_entry), "product_id"
    )
    return lines.groupBy("product_id").agg(
        bool_or(col("listed").isNotNull()).alias("in_catalog"),
        count("*").alias("n_lines"),
        count_if(col("product_name") != col("listed.product_name")).alias(
            "n_other_name"
        ),
        count_if(col("category") != col("listed.category")).alias("n_other_category"),
        count_if(price < col("listed.cents")).alias("n_below_list"),
        count_if(price > col("listed.cents")).alias("n_above_list"),
        count_if(has_line_total_mismatch()).alias("n_wrong_total"),
    )


def _basket_fingerprint() -> list[Column]:
    """Return aggregate expressions for a 128-bit fingerprint of an order's products and quantities.

    Unlike ``collect_list``, they are reduced map-side before the shuffle and have a fixed size for any basket.
    """
    return [
        bit_xor(xxhash64(lit(seed), "product_id", "quantity")).alias(f"basket_{seed}")
        for seed in (0, 1)
    ]


def find_duplicate_orders(
    orders: DataFrame, order_items: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after the customer's previous order with the same basket."""
    fingerprints = order_items.groupBy("order_id").agg(*_basket_fingerprint())
    candidates = (
        orders.select("order_id", "customer_id", "created_at")
        .dropna()
        .join(fingerprints, "order_id")
    )
    groups = OrderedGroups.of(
        candidates, ["basket_0", "basket_1", "customer_id"], ["created_at", "order_id"]
    )
    gap = micros_between("previous.created_at", "created_at")
    duplicates = (
        groups.with_previous("order_id", "created_at")
        .rows()
        .filter(gap <= within_seconds * SECOND)
    )
    return duplicates.select(
        "order_id",
        "customer_id",
        col("previous.order_id").alias("previous_order_id"),
        (gap / SECOND).alias("gap_seconds"),
    )
