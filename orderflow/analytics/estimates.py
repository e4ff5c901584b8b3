"""Single-pass approximate aggregations and sampling that shuffle only small summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from orderflow.analytics.customers import filter_valid_orders
from orderflow.functions.columns import is_finite
from orderflow.functions.utc import utc_day, utc_month
from orderflow.operators.joins import null_safe_join, lookup
from orderflow.operators.ordered import OrderedGroups, top_per_group

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def _customer_sketch() -> Column:
    """Aggregate customer IDs into an HLL sketch. IDs are hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch")


def approx_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows of ``window_days`` days for each UTC day with orders."""
    daily = (
        filter_valid_orders(orders)
        .groupBy(utc_day("created_at").alias("day"))
        .agg(count("*").alias("n_orders"), _customer_sketch())
        .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
    )
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("sketch")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    n_orders = F.sum(when(day_offset == 0, col("n_orders"))).alias("n_orders")
    rolling_counts = daily.groupBy(date_add("day", day_offset).alias("day")).agg(
        n_orders, *estimates
    )
    return rolling_counts.filter(col("n_orders").isNotNull())


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per UTC month and channel.

    Each estimate is an observed total with a rank error of at most the order count divided by ``accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("total_amount", list(quantiles.values()), accuracy)
    return (
        orders.filter(col("created_at").isNotNull() & is_finite("total_amount"))
        .groupBy(utc_month("created_at").alias("month"), "channel")
        .agg(
            count("*").alias("n_orders"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_category_overlap(
    orders: DataFrame, order_items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate the size of the buyer union and intersection for each pair of catalog categories with buyers.

    Customers are aggregated into one sketch per category, so only the sketches are self-joined.
    """
    categories = catalog.select("product_id", "category").dropna()
    lines = lookup(
        order_items.select("order_id", "product_id"), categories, "product_id", "inner"
    )
    purchases = lines.join(
        orders.select("order_id", "customer_id").dropna(), "order_id"
    )
    sketches = purchases.groupBy("category").agg(_customer_sketch())
    indexed = (
        OrderedGroups.of(sketches, [], ["category"])
        .with_running_sum("number", lit(1))
        .rows()
    )
    preceding_indices = explode(sequence(lit(1), col("number") - 1)).alias("number")
    exploded = indexed.filter("number > 1").select(
        "category", "sketch", preceding_indices
    )
    pairs = indexed.toDF("category_a", "a", "number").join(
        exploded.toDF("category_b", "b", "number"), "number"
    )
    n_a = hll_sketch_estimate("a")
    n_b = hll_sketch_estimate("b")
    n_either = greatest(hll_sketch_estimate(hll_union("a", "b")), n_a, n_b)
    n_both = greatest(n_a + n_b - n_either, lit(0))
    return pairs.select(
        "category_a", "category_b", n_either.alias("n_either"), n_both.alias("n_both")
    )


def sample_items_by_category(
    order_items: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` order items per category and add each row's sampling weight.

    The rows with the smallest seeded key hashes are selected, so the sample is independent of row order.
    """
    columns = ["order_id", "product_id", "category", "unit_price", "quantity"]
    eligible = order_items.filter(
        col("quantity").isNotNull() & is_finite("unit_price")
    ).select(*columns)
    hashed = eligible.withColumn("lot", xxhash64(lit(seed), "order_id", "product_id"))
    sampled = top_per_group(
        hashed,
        ["category"],
        [asc("lot"), asc("order_id"), asc("product_id")],
        sample_size,
    )
    with_counts = null_safe_join(
        sampled, eligible.groupBy("category").count(), ["category"]
    )
    return with_counts.select(
        *columns, greatest(col("count") / sample_size, lit(1.0)).alias("weight")
    )
