"""Models trained on the stored tables. Where ``day`` is a parameter, training uses only orders before that cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.models import chances, clusters, forecast, outliers, recommend
from orderflow.plans.calendar import FIRST_STREAMED_DAY, MONTH_HELD_OUT, WEEK_HELD_OUT
from orderflow.sources.shop import ShopData


def cancellation_risk(
    spark: SparkSession, folder: str, day: date = MONTH_HELD_OUT
) -> DataFrame:
    """Predict the cancellation risk of each new order."""
    shop = ShopData(spark, folder)
    return chances.cancellation_risk(shop.customers, shop.orders, shop.order_items, day)


def repeat_purchase_chance(
    spark: SparkSession, folder: str, day: date = MONTH_HELD_OUT
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 30 days."""
    return chances.repeat_purchase_probability(ShopData(spark, folder).orders, day)


def customer_clusters(
    spark: SparkSession, folder: str, day: date = FIRST_STREAMED_DAY
) -> DataFrame:
    """Cluster customers into four segments by recency, order count and spend."""
    return clusters.customer_clusters(ShopData(spark, folder).orders, day)


def product_recommendations(
    spark: SparkSession, folder: str, day: date = MONTH_HELD_OUT
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    shop = ShopData(spark, folder)
    return recommend.product_recommendations(shop.orders, shop.order_items, day)


def hourly_order_forecast(
    spark: SparkSession, folder: str, day: date = WEEK_HELD_OUT
) -> DataFrame:
    """Forecast hourly order counts for the next week."""
    return forecast.hourly_order_forecast(ShopData(spark, folder).orders, day)


def unusual_order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's outlier score and top contributing feature."""
    shop = ShopData(spark, folder)
    return outliers.order_outlier_scores(shop.customers, shop.orders, shop.order_items)
