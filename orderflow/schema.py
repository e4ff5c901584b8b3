"""Schemas for order messages and the tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
CENTS = DecimalType(38, 0)


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema of nullable fields: the fields of ``bases`` followed by ``fields``."""
    inherited = [field for base in bases for field in base.fields]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw topic message. Rows with the same position (partition and offset) are duplicates.
POSITION_FIELDS = struct_of(msg_partition=INT, msg_offset=LONG)
POSITION = tuple(POSITION_FIELDS.names)
MESSAGE_METADATA = struct_of(POSITION_FIELDS, msg_time=TIMESTAMP)
ENVELOPE = struct_of(MESSAGE_METADATA, payload=BINARY)

# The three parts of an order, with the field names that producers use.
HEADER = struct_of(
    order_id=STRING,
    created_at=TIMESTAMP,
    currency=STRING,
    status=STRING,
    channel=STRING,
    payment_method=STRING,
    total_amount=DOUBLE,
)
CUSTOMER = struct_of(
    customer_id=STRING,
    full_name=STRING,
    email=STRING,
    country=STRING,
    device=STRING,
    segment=STRING,
    age=INT,
)
ITEM = struct_of(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    line_total=DOUBLE,
)
DOCUMENT = struct_of(HEADER, customer=CUSTOMER, items=ArrayType(ITEM))

# Determines the latest row for each key; see ``orderflow.functions.versions``.
VERSION = "_version"
VERSION_TYPE = struct_of(moment=LONG, lane=INT, sequence_no=LONG, item_pos=INT)


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table: its name, schema and merge semantics.

    Without ``keys``, the table is append-only. With ``keys``, every row is versioned, and the latest
    row for a key replaces the others. If ``grouped`` is also set, a key can have multiple rows, and
    the rows of its latest version replace the earlier ones as a group.

    Files are sorted by the lookup columns: ``found_by`` if set, otherwise the keys.
    A read that must shuffle the whole table partitions it by ``dealt_by``, a subset of the key with
    no skew, so that joins and aggregations on those columns avoid a second shuffle.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    grouped: bool = False
    found_by: tuple[str, ...] = ()
    dealt_by: tuple[str, ...] = ()

    @property
    def lookup_keys(self) -> tuple[str, ...]:
        return self.found_by or self.keys

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema, which includes the version column for keyed tables."""
        return (
            struct_of(self.schema, **{VERSION: VERSION_TYPE})
            if self.keys
            else self.schema
        )

    def narrowed(self, name: str, *columns: str) -> Table:
        """Return a new table definition with the same keys and only the given non-key columns."""
        return Table(
            name,
            StructType([self.schema[column] for column in (*self.keys, *columns)]),
            self.keys,
        )


CUSTOMERS = Table("customers", CUSTOMER, keys=("customer_id",))
ORDERS = Table(
    "orders",
    struct_of(HEADER[:1], CUSTOMER[:1], HEADER[1:]),
    keys=("order_id",),
    dealt_by=("order_id",),
)
ORDER_ITEMS = Table(
    "order_items",
    struct_of(HEADER[:1], ITEM),
    keys=("order_id", "product_id"),
    dealt_by=("order_id",),
)
SHOP_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)

QUARANTINE = Table(
    "quarantine", struct_of(ENVELOPE, reason=STRING, order_id=STRING), keys=POSITION
)

# Order status and customer segment values used in report logic.
PLACED = "placed"
PAID = "paid"
CANCELLED = "cancelled"
RETURNING_SEGMENT = "returning"
