"""Queries for each producer stage, from checkouts and stored tables to order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import assemble
from orderflow.sources.shop import ShopData


def attach_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each distinct checkout line with the catalog's product name, category and list price."""
    shop = ShopData(spark, folder)
    return assemble.attach_catalog(shop.checkout_lines, shop.catalog)


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct checkout line with product details, priced to the cent."""
    shop = ShopData(spark, folder)
    return assemble.price_lines(shop.checkout_lines, shop.catalog)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each order's priced lines and count the lines with a missing price."""
    return assemble.order_totals(price_lines(spark, folder))


def format_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each checkout's order and customer numbers to its published order id, customer id and email."""
    keyed_df = assemble.format_keys(ShopData(spark, folder).checkouts)
    return keyed_df.select(
        "order_no", "customer_no", "order_id", "customer_id", "email"
    )


def nest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build nested order documents from the stored tables."""
    shop = ShopData(spark, folder)
    return assemble.nest_orders(shop.orders, shop.customers, shop.order_items)


def encode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the stored orders as JSON messages for replay into another system."""
    encoded_df = assemble.encode_orders(nest_orders(spark, folder))
    return encoded_df.selectExpr(
        "CAST(key AS string) AS order_id", "CAST(value AS string) AS payload"
    )
