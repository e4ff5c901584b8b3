"""Readers for a shop dataset stored as a folder of named Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.schema import (
    CUSTOMERS,
    DOUBLE,
    HEADER,
    INT,
    ITEM,
    LONG,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLES,
    STRING,
    TIMESTAMP,
    Table,
    struct_of,
)
from orderflow.sources.store import Snapshot, TableStore
from orderflow.sources.topic import (
    Start,
    read_messages,
    read_order_stream,
    replay_options,
)

CATALOG = struct_of(
    product_id=STRING, product_name=STRING, category=STRING, unit_price=DOUBLE
)
SHOPPERS = struct_of(
    customer_no=LONG,
    full_name=STRING,
    country=STRING,
    device=STRING,
    segment=STRING,
    age=INT,
)
CHECKOUTS = struct_of(
    order_no=LONG,
    customer_no=LONG,
    created_at=TIMESTAMP,
    currency=STRING,
    status=STRING,
    channel=STRING,
    payment_method=STRING,
)
CHECKOUT_LINES = struct_of(order_no=LONG, line_no=INT, product_id=STRING, quantity=INT)
FLAT_CUSTOMER = struct_of(
    customer_id=STRING,
    full_name=STRING,
    email=STRING,
    customer_country=STRING,
    device=STRING,
    segment=STRING,
    age=INT,
)
BATCH_LINES = struct_of(
    struct_of(batch_id=LONG, arrival_no=LONG, item_pos=INT), HEADER, FLAT_CUSTOMER, ITEM
)


@dataclass(frozen=True)
class ShopData:
    """Reads ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema.

    The folder may also be the output of an ingest job. In that case the three stored tables are
    all read from the same snapshot of its latest commit.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def messages_path(self) -> str:
        return self.path("order_messages")

    @property
    def messages(self) -> DataFrame:
        """Messages recorded from the order topic."""
        return read_messages(self.spark, self.messages_path)

    def replay_messages(
        self, state_folder: str, start: Start = "earliest"
    ) -> DataFrame:
        """Replay the recorded messages as a multi-batch stream for the job that owns ``state_folder``."""
        options = replay_options(self.spark, self.messages_path, state_folder)
        return read_order_stream(self.spark, "parquet", options, start, state_folder)

    @property
    def batch_lines(self) -> DataFrame:
        """Micro-batches of flattened order lines, the input to a table writer."""
        return self._read("batch_lines", BATCH_LINES)

    @property
    def table_paths(self) -> dict[Table, str]:
        """Paths of the stored customers, orders and order items tables."""
        return {table: self.path(f"stored_{table.name}") for table in SHOP_TABLES}

    @cached_property
    def _ingested(self) -> Snapshot:
        return TableStore(self.spark, self.folder).snapshot()

    def stored(self, table: Table) -> DataFrame:
        if table.name in self._ingested.segments:
            return self._ingested.read(table)
        return self._read(f"stored_{table.name}", table.schema)

    @property
    def customers(self) -> DataFrame:
        return self.stored(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.stored(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.stored(ORDER_ITEMS)

    @property
    def catalog(self) -> DataFrame:
        return self._read("product_catalog", CATALOG)

    @property
    def shoppers(self) -> DataFrame:
        """The producer's customer records."""
        return self._read("shoppers", SHOPPERS)

    @property
    def checkouts(self) -> DataFrame:
        """The producer's unpublished order headers."""
        return self._read("checkouts", CHECKOUTS)

    @property
    def checkout_lines(self) -> DataFrame:
        """Checkout line items, before pricing."""
        return self._read("checkout_lines", CHECKOUT_LINES)
