"""Outlier scores for prioritizing orders for fraud or error review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    rint,
    struct,
    when,
)

from orderflow.functions.money import to_cents, sum_amount, to_amount
from orderflow.functions.utc import HOUR, period_number
from orderflow.operators.joins import lookup
from orderflow.sources.scratch import materialize


def order_outlier_scores(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return each order's outlier ``score`` (0 is most typical) and its most anomalous feature as ``reason``.

    Uses the unsupervised histogram-based outlier score (Goldstein and Dengel, 2012). Each feature is
    binned and contributes the log ratio of its largest bin count to the count of the order's bin.
    Each categorical value has its own bin, as does null.
    """
    binned = materialize(_bin_order_features(customers, orders, order_items), "traits")
    # Wrap the join key in a struct to make the join null-safe.
    order_bins = binned.unpivot(
        ["order_id", "customer_id"], None, "trait", "value"
    ).select("order_id", "customer_id", struct("trait", "value").alias("bin"))
    histograms = order_bins.groupBy("bin", "bin.trait").count()
    max_counts = histograms.groupBy("trait").agg(F.max("count").alias("most"))
    bin_scores = histograms.join(max_counts, "trait").selectExpr(
        "bin", "ln(most / count) AS surprise"
    )
    top_feature = F.max(struct("surprise", "bin.trait"))
    return (
        lookup(order_bins, materialize(bin_scores, "surprises"), "bin")
        .groupBy("order_id", "customer_id")
        .agg(
            F.sum("surprise").alias("score"),
            when(top_feature["surprise"] > 0, top_feature["trait"]).alias("reason"),
        )
    )


def _signed_log(amount: Column | str) -> Column:
    """Apply asinh, a log-like transform that is defined at 0 and preserves sign."""
    return asinh(amount)


def _bin_order_features(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    lines = order_items.withColumn(
        "log_price", _signed_log(to_amount(to_cents("unit_price")))
    )
    avg_log_prices = lines.groupBy("product_id").agg(
        avg("log_price").alias("usual_price")
    )
    baskets = (
        lookup(
            lines.drop("product_name", "category"),
            materialize(avg_log_prices, "prices"),
            "product_id",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("n_items"),
            expr(
                "IF(min(quantity) <= 0, min(quantity), max(quantity)) AS extreme_quantity"
            ),
            expr("max(abs(log_price - usual_price)) AS price_deviation"),
            sum_amount("line_total").alias("items_total"),
        )
    )
    order_amounts = orders.withColumn(
        "log_amount", _signed_log(to_amount(to_cents("total_amount")))
    ).drop("status", "total_amount")
    customer_stats = order_amounts.groupBy("customer_id").agg(
        count("log_amount").alias("n_amounts"), F.sum("log_amount").alias("log_sum")
    )
    profiles = customer_stats.join(
        customers.select("customer_id", "age", lit(True).alias("is_known")),
        "customer_id",
        "left",
    )
    enriched = lookup(order_amounts, profiles, "customer_id").join(
        baskets, "order_id", "left"
    )

    # Deviation from the customer's leave-one-out mean, or 0 if there are too few orders for a baseline.
    amount_deviation = expr(
        "IF(n_amounts > 3, coalesce(log_amount - (log_sum - log_amount) / (n_amounts - 1), 0), 0)"
    )
    features = {
        "amount": 2 * col("log_amount"),
        "amount_for_customer": amount_deviation,
        "total_against_items": 4 * (col("log_amount") - _signed_log("items_total")),
        "basket_size": 2 * _signed_log("n_items"),
        "quantity": 2 * _signed_log("extreme_quantity"),
        "price": 4 * col("price_deviation"),
        "hour_of_day": pmod(period_number("created_at", HOUR), lit(24)),
        "customer_record": when(isnull("is_known"), 2)
        .when(~col("age").between(16, 110), 1)
        .otherwise(0),
    }
    bins = [
        rint(value).cast("long").cast("string").alias(name)
        for name, value in features.items()
    ]
    return enriched.select(
        "order_id", "customer_id", *bins, "currency", "channel", "payment_method"
    )
