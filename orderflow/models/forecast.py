"""Hourly order volume forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    median,
    nullifzero,
    pmod,
    timestamp_micros,
)

from orderflow.analytics.sales import HOURS_PER_WEEK, hourly_counts
from orderflow.functions.columns import coalesce_zero
from orderflow.functions.money import ratio
from orderflow.functions.utc import HOUR, midnight
from orderflow.sources.scratch import materialize


def hourly_order_forecast(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``forecast`` for each of the 168 hours from ``cutoff``, fitted on all earlier orders.

    The forecast is the product of the weekly trend level, the weekday factor and the hour's share of
    daily orders. Levels and factors are medians, which makes them robust to sales spikes and outages.
    ``n_orders`` and ``last_week`` are the actual counts for that hour and a week earlier, for evaluation.
    """
    cutoff_hour = int(midnight(cutoff).timestamp()) // 3600
    in_range = orders.filter(col("created_at") < midnight(cutoff + timedelta(weeks=1)))
    # From here on there is at most one row per hour, and ``offset`` is in hours relative to the cutoff.
    offset = col("offset")
    counts = materialize(
        hourly_counts(in_range).select(
            (col("hour_no") - cutoff_hour).alias("offset"), "n_orders"
        ),
        "hours",
    )
    history = counts.filter(offset < 0)
    days = _with_weekday_factors(_daily_totals(history))
    weekday_factors = days.select("weekday", "factor").distinct()
    by_hour = history.groupBy(pmod(offset, lit(24)).alias("hour_of_day")).agg(
        F.sum("n_orders").alias("n")
    )
    hourly_shares = by_hour.select(
        "hour_of_day",
        ratio("n", history.agg(F.sum("n_orders")).scalar()).alias("share"),
    )
    horizon = orders.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    hours = (
        horizon.selectExpr(
            "id AS offset", "id DIV 24 AS weekday", "id % 24 AS hour_of_day"
        )
        .join(counts, "offset", "left")
        .join(
            history.select(offset + HOURS_PER_WEEK, "n_orders").toDF(
                "offset", "last_week"
            ),
            "offset",
            "left",
        )
        .join(weekday_factors, "weekday", "left")
        .join(hourly_shares, "hour_of_day", "left")
        .fillna({"n_orders": 0, "last_week": 0, "factor": 1.0})
    )
    forecast = coalesce_zero(
        _forecast_next_level(days).scalar() * col("factor") * col("share")
    )
    hour = timestamp_micros((offset + cutoff_hour) * HOUR)
    return hours.select(
        hour.alias("hour"),
        "n_orders",
        "last_week",
        F.round(forecast, 6).alias("forecast"),
    )


def _daily_totals(history: DataFrame) -> DataFrame:
    """Count orders as ``n`` for every ``day`` of non-empty weeks, from the first order on. The last day is -1."""
    observed = history.selectExpr("floor(offset / 24) AS day", "n_orders")
    weeks = observed.selectExpr("day - pmod(day, 7) AS first_day").distinct()
    calendar = weeks.selectExpr(
        "explode(sequence(first_day, first_day + 6)) AS day", "0 AS n_orders"
    )
    zero_filled = calendar.filter(
        col("day") >= observed.agg(F.min("day")).scalar()
    ).unionByName(observed)
    return zero_filled.groupBy("day").agg(F.sum("n_orders").alias("n"))


def _with_weekday_factors(days: DataFrame) -> DataFrame:
    indexed = days.selectExpr("n", "floor(day / 7) AS week", "pmod(day, 7) AS weekday")
    normalized = indexed.withColumn(
        "relative", ratio("n", avg("n").over(Window.partitionBy("week")))
    )
    return materialize(
        normalized.withColumn(
            "factor", median("relative").over(Window.partitionBy("weekday"))
        ),
        "days",
    )


def _forecast_next_level(days: DataFrame) -> DataFrame:
    """Forecast the level of week 0 by linear regression on weekly levels, or their mean if there are fewer than four.

    Mostly empty weeks are excluded: they indicate an outage or an outlier date that would bias the trend.
    """
    weeks = days.groupBy("week").agg(
        nullifzero(median(ratio("n", "factor"))).alias("level")
    )
    return weeks.selectExpr(
        "greatest(IF(count(level) >= 4, regr_intercept(level, week), avg(level)), 0)"
    )
