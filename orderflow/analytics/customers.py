"""Customer analytics: RFM scores, retention, reorder intervals and identity resolution.

To avoid skew from hot keys such as a guest account, orders are either pre-aggregated by customer
before any join or window, or processed with ``OrderedGroups``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expr,
    lit,
    translate,
    trim,
    when,
)

from orderflow.functions.columns import int_div, is_cancelled, coalesce_zero
from orderflow.functions.money import to_cents, ratio, sum_cents, to_amount
from orderflow.functions.utc import HOUR, micros_between, midnight, utc_day, utc_month
from orderflow.operators.components import connected_components
from orderflow.operators.joins import lookup
from orderflow.operators.ordered import (
    OrderedGroups,
    cumulative_counts,
    exact_percentiles,
)
from orderflow.sources.scratch import checkpoint

# Placeholders that producers send when a customer has no email.
PLACEHOLDER_EMAILS = ("", "none@unknown.example")


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``customer_id`` and ``created_at``."""
    return orders.filter("customer_id IS NOT NULL AND created_at IS NOT NULL")


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``n_orders`` and spend in ``cents`` per customer from orders before ``as_of``."""
    return (
        filter_valid_orders(orders)
        .filter(col("created_at") < midnight(as_of))
        .groupBy("customer_id")
        .agg(
            date_diff(lit(as_of), utc_day(F.max("created_at"))).alias("recency_days"),
            count("*").alias("n_orders"),
            coalesce_zero(sum_cents(to_cents("total_amount"))).alias("cents"),
        )
    )


def customer_rfm_scores(orders: DataFrame, as_of: date, n_scores: int = 5) -> DataFrame:
    """Score customers from 1 to ``n_scores`` by the recency, frequency and spend of their non-cancelled orders.

    Scores are based on the fraction of customers who rank strictly lower, so ties get the same score.
    Only the lower bound of each score is collected from the exact distribution. Comparing customers
    against these few thresholds avoids ranking or joining the customer rows.
    """
    customers = checkpoint(compute_rfm_metrics(orders.filter(~is_cancelled()), as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_orders"),
        "m_score": col("cents"),
    }
    values = customers.unpivot(
        [], [metric.alias(name) for name, metric in metrics.items()], "measure", "merit"
    )
    distribution = cumulative_counts(
        values.groupBy("measure", "merit").count(), ["measure"], "merit"
    )
    score = 1 + int_div(n_scores * (col("n_up_to") - col("count")), col("n_total"))
    thresholds = (
        distribution.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidates = [
            when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return array_max(array(lit(1), *candidates)).alias(name)

    spend = to_amount("cents").alias("spend")
    return customers.select(
        "customer_id",
        "recency_days",
        "n_orders",
        spend,
        *map(build_score_column, metrics),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue per cohort, defined by UTC month of first order."""
    monthly = (
        filter_valid_orders(orders)
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .agg(sum_cents(to_cents("total_amount")).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    activity = monthly.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count("*").alias("n_active"), to_amount(F.sum("cents")).alias("revenue")
    )
    # Every member is active in the cohort's first month, so the maximum n_active is the cohort size.
    with_size = activity.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
    )
    retention = ratio("n_active", "cohort_size").alias("retention")
    return with_size.select(
        "cohort_month", "months_since", "cohort_size", "n_active", retention, "revenue"
    )


def new_and_returning_by_day(orders: DataFrame) -> DataFrame:
    """Count new, returning and cumulative customers for each UTC day with orders."""
    activity = (
        filter_valid_orders(orders)
        .select("customer_id", utc_day("created_at").alias("day"))
        .distinct()
    )
    flagged = activity.withColumn(
        "is_new", col("day") == F.min("day").over(Window.partitionBy("customer_id"))
    )
    n_returning = count_if(~col("is_new"))
    daily = flagged.groupBy("day").agg(
        count_if("is_new").alias("n_new"),
        n_returning.alias("n_returning"),
        ratio(n_returning, count("*")).alias("returning_rate"),
    )
    return (
        OrderedGroups.of(daily, [], ["day"])
        .with_running_sum("n_customers_to_date", col("n_new"))
        .rows()
    )


def reorder_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of hours between a customer's consecutive orders, by segment."""
    order_times = filter_valid_orders(orders).select(
        "customer_id", "created_at", "order_id"
    )
    by_customer = OrderedGroups.of(
        order_times, ["customer_id"], ["created_at", "order_id"]
    )
    reorders = (
        by_customer.with_previous("created_at")
        .with_next("created_at")
        .rows()
        .filter("previous IS NOT NULL")
    )
    # Counting each customer's last gap gives the distinct customer count without a second shuffle on customer_id.
    gap = micros_between("previous.created_at", "created_at")
    is_last = col("next").isNull()
    gaps = reorders.select(
        "customer_id", "order_id", gap.alias("gap"), is_last.alias("is_last")
    )
    counts = (
        lookup(
            gaps,
            customers.select("customer_id", "segment"),
            "customer_id",
            keys_like=order_times,
        )
        .groupBy("segment", "gap")
        .agg(count("*").alias("count"), count_if("is_last").alias("n_customers"))
    )
    percentiles = {"p50_hours": 50, "p90_hours": 90}
    stats_micros = (
        cumulative_counts(counts, ["segment"], "gap")
        .groupBy("segment")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.sum("count").alias("n_gaps"),
            ratio(
                F.sum(col("gap").cast("decimal(19,0)") * col("count")), F.sum("count")
            ).alias("mean_hours"),
            *exact_percentiles("gap", percentiles),
        )
    )
    return stats_micros.withColumns(
        {name: col(name) / HOUR for name in ("mean_hours", *percentiles)}
    )


def customer_identity_groups(
    customers: DataFrame,
    lines: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Group customer IDs transitively linked by shared emails, using the smallest ID as the group ID.

    Emails come from both the stored ``customers`` table and the flattened ``lines``.
    They are trimmed and ASCII-lowercased before matching. Each customer is linked only to the smallest
    ID with the same email, so a widely shared address adds just one edge per customer.
    """
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    all_emails = customers.select("customer_id", "email").unionByName(
        lines.select("customer_id", "email")
    )
    with_id = all_emails.filter(col("customer_id").isNotNull())
    valid = with_id.select("customer_id", normalized_email.alias("email")).filter(
        ~col("email").isin(*placeholders)
    )
    deduped = checkpoint(valid.distinct())
    shared = (
        deduped.groupBy("email")
        .agg(F.min("customer_id").alias("dst"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges = lookup(deduped, shared, "email", "inner").select(
        col("customer_id").alias("src"), "dst"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    with_size = lookup(
        components,
        components.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )
    all_customers = (
        with_id.select("customer_id").distinct().join(with_size, "customer_id", "left")
    )
    return all_customers.withColumn(
        "group_id", coalesce("group_id", "customer_id")
    ).fillna(1, ["group_size"])
