"""Streaming aggregates for individual dashboard charts, updated directly from the topic.

Each job stores the latest version of each key, limited to the columns its chart needs. A re-sent
order retracts the contribution of its previous version, no matter how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderflow.functions.columns import is_cancelled
from orderflow.functions.utc import utc_hour
from orderflow.operators.parse import accepted_orders
from orderflow.operators.upsert import (
    dedupe,
    project,
    versioned_headers,
    versioned_lines,
)
from orderflow.schema import (
    CUSTOMERS,
    DOUBLE,
    LONG,
    ORDER_ITEMS,
    ORDERS,
    STRING,
    TIMESTAMP,
    VERSION,
    Table,
    struct_of,
)
from orderflow.sources.scratch import CountedFrame, cached
from orderflow.sources.store import Transaction
from orderflow.streaming.job import StreamJob
from orderflow.streaming.tallies import (
    AMOUNT_TALLY,
    activity_revisions,
    add_up,
    revisions,
    signed_amount,
    signed_count,
    tallied_amount,
)


class HourlyOrders(StreamJob):
    """Orders, cancellations and revenue per UTC hour of creation. An update can move an order to another hour."""

    STATE = ORDERS.narrowed("order_times", "created_at", "status", "total_amount")
    RESULT = Table(
        "hourly_orders",
        struct_of(
            AMOUNT_TALLY,
            hour=TIMESTAMP,
            n_orders=LONG,
            n_cancelled=LONG,
            revenue=DOUBLE,
        ),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return project(
            versioned_headers(accepted_orders(messages, self.STATE.columns)), self.STATE
        )

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        changes = transaction.append(self.STATE, dedupe(batch, self.STATE))
        deltas = (
            revisions(transaction, self.STATE, changes)
            .filter(col("created_at").isNotNull())
            .groupBy(utc_hour("created_at").alias("hour"))
            .agg(
                signed_count().alias("n_orders"),
                signed_count(is_cancelled()).alias("n_cancelled"),
                *signed_amount("total_amount"),
            )
        )
        totals = add_up(transaction.read(self.RESULT), deltas, ["hour"], "n_orders")
        transaction.replace(self.RESULT, totals.withColumn("revenue", tallied_amount()))

    def result(self) -> DataFrame:
        return self.store.read_table(self.RESULT).drop(*AMOUNT_TALLY.names)


class CategoryRevenue(StreamJob):
    """Line item count and revenue per category, using the latest version of each (order, product) pair."""

    STATE = ORDER_ITEMS.narrowed("item_values", "category", "line_total")
    RESULT = Table(
        "category_revenue",
        struct_of(AMOUNT_TALLY, category=STRING, n_items=LONG, revenue=DOUBLE),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return project(
            versioned_lines(accepted_orders(messages, self.STATE.columns)), self.STATE
        )

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        changes = transaction.append(self.STATE, dedupe(batch, self.STATE))
        deltas = (
            revisions(transaction, self.STATE, changes)
            .groupBy("category")
            .agg(signed_count().alias("n_items"), *signed_amount("line_total"))
        )
        totals = add_up(transaction.read(self.RESULT), deltas, ["category"], "n_items")
        transaction.replace(self.RESULT, totals.withColumn("revenue", tallied_amount()))

    def result(self) -> DataFrame:
        return self.store.read_table(self.RESULT).drop(*AMOUNT_TALLY.names)


class CountryOrders(StreamJob):
    """Orders and customers with orders per country. All orders are attributed to the customer's latest country."""

    OWNERS = ORDERS.narrowed("order_owners", "customer_id")
    COUNTRIES = CUSTOMERS.narrowed("customer_countries", "country")
    RESULT = Table(
        "country_orders", struct_of(country=STRING, n_orders=LONG, n_customers=LONG)
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        headers = versioned_headers(accepted_orders(messages, ["country"]))
        return headers.select("order_id", "customer_id", "customer_country", VERSION)

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        with cached(batch) as cached_batch:
            countries = CountedFrame(
                project(batch, self.COUNTRIES), cached_batch.n_rows
            )
            owners = transaction.append(self.OWNERS, dedupe(batch, self.OWNERS))
            with cached(revisions(transaction, self.OWNERS, owners)) as owner_revisions:
                customer_revisions = activity_revisions(
                    transaction, countries, owner_revisions
                )
        deltas = customer_revisions.groupBy("country").agg(
            F.sum(col("sign") * col("n_orders")).alias("n_orders"),
            signed_count().alias("n_customers"),
        )
        transaction.replace(
            self.RESULT,
            add_up(transaction.read(self.RESULT), deltas, ["country"], "n_orders"),
        )

    def result(self) -> DataFrame:
        return self.store.read_table(self.RESULT)
