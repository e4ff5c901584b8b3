"""Queries for individual dashboard metrics and charts over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.analytics import dashboard
from orderflow.plans.calendar import LAST_STORED_DAY
from orderflow.sources.shop import ShopData


def orders_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per UTC hour."""
    return dashboard.orders_per_hour(ShopData(spark, folder).orders)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue by product category."""
    return dashboard.revenue_by_category(ShopData(spark, folder).order_items)


def average_order_value(
    spark: SparkSession, folder: str, day: date = LAST_STORED_DAY
) -> DataFrame:
    """Compute the average order value for a UTC day."""
    return dashboard.average_order_value(ShopData(spark, folder).orders, day)


def returning_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the returning customer rate among customers with orders, by repeat orders and by segment label."""
    shop = ShopData(spark, folder)
    return dashboard.returning_customer_rate(shop.orders, shop.customers)


def orders_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by payment method."""
    return dashboard.orders_by_payment_method(ShopData(spark, folder).orders)


def orders_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by sales channel."""
    return dashboard.orders_by_channel(ShopData(spark, folder).orders)


def orders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by the customer's current country."""
    shop = ShopData(spark, folder)
    return dashboard.orders_by_country(shop.orders, shop.customers)


def price_vs_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return weighted scatter plot points of unit price against quantity."""
    return dashboard.price_vs_quantity(ShopData(spark, folder).order_items)
