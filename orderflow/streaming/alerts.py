"""Validate incoming order lines against the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderflow.functions.money import to_cents, has_line_total_mismatch, to_amount
from orderflow.operators.flatten import flatten_orders
from orderflow.operators.joins import lookup
from orderflow.operators.parse import accepted_orders
from orderflow.schema import DOUBLE, INT, POSITION_FIELDS, STRING, Table, struct_of
from orderflow.sources.scratch import cached
from orderflow.sources.store import TableStore, Transaction
from orderflow.streaming.job import StreamJob

# The offset comes first because its range separates a batch from earlier ones, which enables data skipping.
_LINE_KEY = ["msg_offset", "msg_partition", "item_pos"]

PRICE_ALERTS = Table(
    "price_alerts",
    struct_of(
        POSITION_FIELDS,
        item_pos=INT,
        order_id=STRING,
        product_id=STRING,
        alert=STRING,
        unit_price=DOUBLE,
        list_price=DOUBLE,
    ),
    found_by=tuple(_LINE_KEY),
)


def price_alerts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return lines that fail a check, with the first matching ``alert`` and unit and list prices rounded to cents."""
    products = catalog.select(
        "product_id",
        to_cents("unit_price").alias("list_cents"),
        lit(True).alias("in_catalog"),
    )
    unit_cents = to_cents("unit_price")
    list_cents = col("list_cents")
    alert = (
        when(col("in_catalog").isNull(), "unknown_product")
        .when(
            col("quantity").isNull()
            | unit_cents.isNull()
            | to_cents("line_total").isNull(),
            "missing_value",
        )
        .when(unit_cents > list_cents, "above_list")
        .when(unit_cents * 2 < list_cents, "below_half")
        .when(has_line_total_mismatch(), "wrong_total")
    )
    checked_lines = lookup(lines, products, "product_id").withColumns(
        {
            "alert": alert,
            "unit_price": to_amount(unit_cents),
            "list_price": to_amount(list_cents),
        }
    )
    return checked_lines.filter(col("alert").isNotNull()).select(*PRICE_ALERTS.columns)


class PriceAlerts(StreamJob):
    """Validates every line of every order version and writes each alert once, even if its message is redelivered."""

    def __init__(self, store: TableStore, catalog: DataFrame):
        super().__init__(store)
        self.catalog = catalog

    def prepare(self, messages: DataFrame) -> DataFrame:
        columns = ["quantity", "unit_price", "line_total"]
        return flatten_orders(accepted_orders(messages, columns)).select(
            *_LINE_KEY, "order_id", "product_id", *columns
        )

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        alerts = price_alerts(batch, self.catalog)
        with cached(alerts) as cached_alerts:
            existing = transaction.read_touched(PRICE_ALERTS, cached_alerts)
            transaction.append(
                PRICE_ALERTS,
                alerts.dropDuplicates(_LINE_KEY).join(existing, _LINE_KEY, "left_anti"),
            )

    def result(self) -> DataFrame:
        return self.store.read_table(PRICE_ALERTS)
