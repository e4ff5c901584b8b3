"""Streaming jobs that replay the recorded topic in micro-batches until all available data is processed."""

from __future__ import annotations

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.utc import midnight
from orderflow.plans.calendar import SUBSCRIPTION_DAY
from orderflow.plans.targets import resolve_output_folder, open_output_store
from orderflow.sources.shop import ShopData
from orderflow.streaming import archive
from orderflow.streaming.alerts import PriceAlerts
from orderflow.streaming.charts import CategoryRevenue, CountryOrders, HourlyOrders
from orderflow.streaming.hot_keys import HotKeys
from orderflow.streaming.job import UNTIL_CAUGHT_UP, StreamJob
from orderflow.streaming.payments import PaymentMatching
from orderflow.streaming.sessions import CustomerSessions
from orderflow.streaming.trending import TrendingProducts

Job = TypeVar("Job", bound=StreamJob)


def _replay_into_job(job: Job, folder: str) -> Job:
    return job.catch_up(
        ShopData(job.store.spark, folder).replay_messages(job.store.root)
    )


def read_order_stream(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    day: date = SUBSCRIPTION_DAY,
) -> DataFrame:
    """Summarize deliveries per partition for a consumer subscribing from the latest offsets at the start of ``day``."""
    log_dir = resolve_output_folder(spark, target)
    messages_df = ShopData(spark, folder).replay_messages(log_dir, start=midnight(day))
    archive.log_deliveries(messages_df, log_dir, UNTIL_CAUGHT_UP).awaitTermination()
    return archive.deliveries_by_partition(spark, log_dir)


def archive_order_stream(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive each raw message once, partitioned by day, and return the archive inventory."""
    root = resolve_output_folder(spark, target)
    archive.archive_messages(
        ShopData(spark, folder).replay_messages(root), root, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return archive.archive_inventory(archive.read_archive(spark, root))


def stream_orders_per_hour(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly order counts and revenue, accounting for late and updated orders."""
    return _replay_into_job(
        HourlyOrders(open_output_store(spark, target)), folder
    ).result()


def stream_revenue_by_category(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain revenue by category, deduplicating re-sent lines."""
    return _replay_into_job(
        CategoryRevenue(open_output_store(spark, target)), folder
    ).result()


def stream_orders_by_country(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain order counts by country, reattributing orders when a customer's country changes."""
    return _replay_into_job(
        CountryOrders(open_output_store(spark, target)), folder
    ).result()


def stream_customer_sessions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Group each customer's orders into shopping sessions."""
    return _replay_into_job(
        CustomerSessions(open_output_store(spark, target)), folder
    ).result()


def stream_payment_matching(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Match placed orders to their payment or cancellation, flagging unmatched orders as unsettled."""
    return _replay_into_job(
        PaymentMatching(open_output_store(spark, target)), folder
    ).result()


def stream_trending_products(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the five most ordered products in each 24-hour sliding window."""
    return _replay_into_job(
        TrendingProducts(open_output_store(spark, target)), folder
    ).result()


def stream_price_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Emit alerts for incoming lines with unknown products, anomalous prices or incorrect totals."""
    return _replay_into_job(
        PriceAlerts(open_output_store(spark, target), ShopData(spark, folder).catalog),
        folder,
    ).result()


def approx_hot_keys(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Find the customers and products that account for at least 1% of the topic's traffic."""
    return _replay_into_job(HotKeys(open_output_store(spark, target)), folder).result()
