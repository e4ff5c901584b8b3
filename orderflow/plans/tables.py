"""Table writer jobs: build upserted tables and their history from micro-batches of flattened order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.analytics import history
from orderflow.operators.upsert import dedupe, project, upsert, with_line_version
from orderflow.plans.targets import resolve_output_folder
from orderflow.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, SHOP_TABLES, VERSION, Table
from orderflow.sources.scratch import write_table
from orderflow.sources.shop import ShopData


def _project_batch_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return project(with_line_version(ShopData(spark, folder).batch_lines), table).drop(
        VERSION
    )


def _dedupe_batch_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return dedupe(with_line_version(ShopData(spark, folder).batch_lines), table).drop(
        VERSION
    )


def _upsert_batch_lines(
    spark: SparkSession, folder: str, target: str | None, table: Table
) -> DataFrame:
    shop = ShopData(spark, folder)
    merged = upsert(shop.stored(table), with_line_version(shop.batch_lines), table)
    return write_table(merged, resolve_output_folder(spark, target))


def project_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Project each flattened line that has a customer id to a customer row."""
    return _project_batch_lines(spark, folder, CUSTOMERS)


def project_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Project each flattened line that has an order id to an order row."""
    return _project_batch_lines(spark, folder, ORDERS)


def project_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Project each flattened line that has an order id and a product id to an order item row."""
    return _project_batch_lines(spark, folder, ORDER_ITEMS)


def dedupe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the flattened lines to the latest record for each customer."""
    return _dedupe_batch_lines(spark, folder, CUSTOMERS)


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the flattened lines to the latest record for each order."""
    return _dedupe_batch_lines(spark, folder, ORDERS)


def dedupe_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the flattened lines to the latest record for each order and product."""
    return _dedupe_batch_lines(spark, folder, ORDER_ITEMS)


def upsert_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the flattened lines with the stored customers, write the result and read it back."""
    return _upsert_batch_lines(spark, folder, target, CUSTOMERS)


def upsert_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the flattened lines with the stored orders, write the result and read it back."""
    return _upsert_batch_lines(spark, folder, target, ORDERS)


def upsert_order_items(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the flattened lines with the stored order items, write the result and read it back."""
    return _upsert_batch_lines(spark, folder, target, ORDER_ITEMS)


def batch_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write and return the inserted and updated row counts per batch and table."""
    shop = ShopData(spark, folder)
    log_df = history.batch_log(
        shop.batch_lines, {table: shop.stored(table) for table in SHOP_TABLES}
    )
    return write_table(log_df, resolve_output_folder(spark, target))


def customer_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the full version history of each customer."""
    shop = ShopData(spark, folder)
    return write_table(
        history.customer_history(shop.customers, shop.batch_lines),
        resolve_output_folder(spark, target),
    )


def order_change_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the net changes to the orders table, partitioned by batch."""
    shop = ShopData(spark, folder)
    return write_table(
        history.order_change_feed(shop.orders, shop.batch_lines),
        resolve_output_folder(spark, target),
        "batch_id",
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transitions between each pair of order statuses."""
    shop = ShopData(spark, folder)
    return history.order_status_transitions(shop.orders, shop.batch_lines)


def country_attribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare orders and revenue by the customer's country at order time and by their current country."""
    return history.country_attribution_shift(ShopData(spark, folder).batch_lines)
