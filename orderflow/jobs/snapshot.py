"""Publish the dashboard metrics from a consistent snapshot of the tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from orderflow.analytics.dashboard import all_metrics
from orderflow.schema import Table
from orderflow.sources.store import TableStore


def publish_dashboard(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    target: TableStore,
    day: date | None = None,
) -> dict[str, DataFrame]:
    """Write one table per metric in a single commit and return them by name, read back from storage.

    A DataFrame lists its files once, so all eight metrics see the same rows. If an ingest is running,
    read all three inputs from the same ``Snapshot``. ``day`` is the reporting day for the average
    order value and defaults to today in UTC.
    """
    metrics = all_metrics(customers, orders, order_items, day)
    with target.transaction() as transaction:
        write_results = transaction.replace_all(
            {Table(name, df.schema): df for name, df in metrics.items()}
        )
    return {table.name: result.rows for table, result in write_results.items()}
