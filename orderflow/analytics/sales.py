"""Sales over time and by country, channel, category and audience.

Strings are compared exactly and nulls form their own group. Window functions run only over
aggregates (one row per day or category), never over individual orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    timestamp_micros,
    trunc,
    unix_date,
    when,
)

from orderflow.functions.columns import is_cancelled, coalesce_zero
from orderflow.functions.money import to_cents, ratio, sum_cents, to_amount
from orderflow.functions.utc import HOUR, period_number, utc_day, utc_month
from orderflow.operators.joins import lookup, sized_join
from orderflow.operators.ordered import top_per_group
from orderflow.sources.scratch import materialize_with_metrics

HOURS_PER_WEEK = 168
# Audience age bands, with inclusive bounds.
AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 75))


def _select_line_revenue(order_items: DataFrame, *columns: str) -> DataFrame:
    return order_items.select(
        "order_id", *columns, coalesce_zero(to_cents("line_total")).alias("cents")
    )


def daily_sales_trend(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per UTC day, filling gaps in the date range.

    Also includes trailing 7-day revenue, month-to-date revenue and the ratio of each day's revenue to
    the same weekday's a week earlier. The weekly metrics are computed by exploding each day's totals
    onto the following seven days.
    """
    cents = to_cents("total_amount")
    totals = (
        orders.filter(col("created_at").isNotNull())
        .groupBy(unix_date(utc_day("created_at")).alias("day_no"))
        .agg(
            count("*").alias("n_orders"),
            count(cents).alias("n_amounts"),
            sum_cents(cents).alias("cents"),
        )
    )
    daily, bounds = materialize_with_metrics(
        totals, "days", first="min(day_no)", end="max(day_no) + 1"
    )
    calendar = orders.sparkSession.range(
        bounds["first"] or 0, bounds["end"] or 0
    ).selectExpr("int(id) AS day_no")
    lag = col("age")
    exploded = daily.withColumn("age", explode(lit(list(range(8))))).withColumn(
        "day_no", col("day_no") + lag
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column))))

    series = (
        calendar.join(exploded, "day_no", "left")
        .groupBy(date_from_unix_date("day_no").alias("day"))
        .agg(
            *(
                sum_if(name, lag == 0).alias(name)
                for name in ("n_orders", "n_amounts", "cents")
            ),
            sum_if("cents", lag < 7).alias("week_cents"),
            sum_if("cents", lag == 7).alias("week_ago_cents"),
        )
    )
    mtd_window = Window.partitionBy(trunc("day", "month")).orderBy("day")
    return series.select(
        "day",
        "n_orders",
        to_amount("cents").alias("revenue"),
        ratio(to_amount("cents"), "n_amounts").alias("aov"),
        to_amount("week_cents").alias("revenue_7d"),
        to_amount(F.sum("cents").over(mtd_window)).alias("revenue_mtd"),
        ratio("cents", "week_ago_cents").alias("week_ratio"),
    )


def hourly_counts(orders: DataFrame) -> DataFrame:
    """Count orders per ``hour_no`` (hours since the epoch). Hours without orders are omitted."""
    dated = orders.filter(col("created_at").isNotNull())
    return dated.groupBy(period_number("created_at", HOUR).alias("hour_no")).agg(
        count("*").alias("n_orders")
    )


def hourly_volume_anomalies(
    orders: DataFrame, n_weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Find hours whose order count deviates from the mean for the same hour in the previous ``n_weeks`` weeks.

    The score is the deviation divided by the expected Poisson noise. Each hourly count is exploded
    onto the same hour of the following weeks, which also produces rows for hours with no
    orders.
    """
    counts = hourly_counts(orders)
    week_offset = col("weeks_on")
    n_orders = col("n_orders")
    with_baseline = (
        counts.withColumn("weeks_on", explode(sequence(lit(0), lit(n_weeks))))
        .groupBy((col("hour_no") + week_offset * HOURS_PER_WEEK).alias("hour_no"))
        .agg(
            F.sum(when(week_offset == 0, n_orders).otherwise(0)).alias("n_orders"),
            (F.sum(when(week_offset > 0, n_orders).otherwise(0)) / n_weeks).alias(
                "expected"
            ),
        )
    )
    min_hour, max_hour = (
        counts.agg(agg_fn("hour_no")).scalar() for agg_fn in (F.min, F.max)
    )
    score = (n_orders - col("expected")) / sqrt(col("expected") + 1)
    has_history = col("hour_no").between(min_hour + n_weeks * HOURS_PER_WEEK, max_hour)
    return with_baseline.filter(has_history & (F.abs(score) >= threshold)).select(
        timestamp_micros(col("hour_no") * HOUR).alias("hour"),
        "n_orders",
        "expected",
        score.alias("score"),
        when(score > 0, "peak").otherwise("drop").alias("direction"),
    )


def _add_rollup_rows(df: DataFrame, column: str, grouping_bit: int) -> DataFrame:
    """Return each row plus a rollup copy with ``column`` set to null and ``grouping_bit`` added to ``rolled_up``."""
    exploded = df.withColumn("flag", explode(lit([0, grouping_bit])))
    updates = {
        column: when(col("flag") == 0, col(column)),
        "rolled_up": col("rolled_up") + col("flag"),
    }
    return exploded.withColumns(updates).drop("flag")


def sales_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of orders, exact distinct customers, cancellations and revenue by country, channel and payment.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for channel and 1 for
    payment method. The built-in cube would shuffle every order eight times to count distinct customers.
    Instead, pre-aggregated rows are partitioned by customer, so channel and payment roll up without
    another shuffle. Each customer has one country, so the totals are additive across countries.
    """
    dims = ["rolled_up", "country", "channel", "payment_method"]
    pre_agg = orders.groupBy("customer_id", "channel", "payment_method").agg(
        count("*").alias("n_orders"),
        count_if(is_cancelled()).alias("n_cancelled"),
        sum_cents(to_cents("total_amount")).alias("cents"),
        lit(0).alias("rolled_up"),
    )
    joined = pre_agg.repartition("customer_id").join(
        customers.select("customer_id", "country"), "customer_id", "left"
    )
    totals = [F.sum(name).alias(name) for name in ("n_orders", "n_cancelled", "cents")]
    with_rollups = _add_rollup_rows(
        _add_rollup_rows(joined, "channel", 2), "payment_method", 1
    )
    per_customer = with_rollups.groupBy("customer_id", *dims).agg(*totals)
    per_country = per_customer.groupBy(*dims).agg(
        count("customer_id").alias("n_customers"), *totals
    )
    cube = (
        _add_rollup_rows(per_country, "country", 4)
        .groupBy(*dims)
        .agg(F.sum("n_customers").alias("n_customers"), *totals)
    )
    return cube.select(
        *dims,
        "n_orders",
        "n_customers",
        "n_cancelled",
        to_amount("cents").alias("revenue"),
    )


def net_category_revenue_by_month(
    orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute gross, cancelled and net revenue per UTC month and category, with its share of monthly net revenue.

    The distinct count needs memory for each order in a task, so the partition count scales with the row count.
    """
    dated = orders.filter(col("created_at").isNotNull()).select(
        "order_id",
        utc_month("created_at").alias("month"),
        is_cancelled().alias("is_cancelled"),
    )
    totals = (
        sized_join(
            _select_line_revenue(order_items, "category"),
            dated,
            ["order_id"],
            order_items.count() + orders.count(),
        )
        .groupBy("month", "category")
        .agg(
            count_distinct("order_id").alias("n_orders"),
            sum_cents("cents").alias("gross"),
            sum_cents(when(col("is_cancelled"), col("cents")).otherwise(0)).alias(
                "cancelled"
            ),
        )
    )
    net = col("gross") - col("cancelled")
    return totals.select(
        "month",
        "category",
        "n_orders",
        to_amount("gross").alias("gross_revenue"),
        to_amount("cancelled").alias("cancelled_revenue"),
        to_amount(net).alias("net_revenue"),
        ratio(net, F.sum(net).over(Window.partitionBy("month"))).alias("net_share"),
    )


def top_products_by_country(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    catalog: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue from non-cancelled orders for each customer country."""
    valid = orders.filter(~is_cancelled()).select("order_id", "customer_id")
    countries = lookup(
        valid, customers.select("customer_id", "country"), "customer_id"
    ).drop("customer_id")
    totals = (
        _select_line_revenue(order_items, "product_id", "quantity")
        .join(countries, "order_id")
        .groupBy("country", "product_id")
        .agg(
            sum_cents("cents").alias("cents"),
            coalesce_zero(F.sum("quantity")).alias("units"),
            count("*").alias("n_orders"),
        )
    )
    top_products = top_per_group(
        totals, ["country"], [desc("cents"), asc("product_id")], top_n
    )
    return top_products.join(catalog, "product_id", "left").select(
        "country",
        "place",
        "product_id",
        "product_name",
        to_amount("cents").alias("revenue"),
        "units",
        "n_orders",
    )


def age_band() -> Column:
    """Bucket ``age`` into a band such as ``30-44``, or ``unknown`` if none matches."""
    bands = [
        when(col("age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    ]
    return coalesce(*bands, lit("unknown"))


def category_mix_by_audience(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute each category's customer count, revenue and revenue share per segment, device and age band."""
    audience_cols = ["segment", "device", "age_band"]
    order_customers = orders.select("order_id", "customer_id")
    lines = _select_line_revenue(order_items, "category").join(
        order_customers, "order_id"
    )
    per_customer = lines.groupBy("customer_id", "category").agg(
        sum_cents("cents").alias("cents")
    )
    totals = (
        per_customer.join(customers.withColumn("age_band", age_band()), "customer_id")
        .groupBy(*audience_cols, "category")
        .agg(count("*").alias("n_customers"), F.sum("cents").alias("cents"))
    )
    share = ratio("cents", F.sum("cents").over(Window.partitionBy(*audience_cols)))
    return totals.withColumns({"revenue": to_amount("cents"), "share": share}).drop(
        "cents"
    )
