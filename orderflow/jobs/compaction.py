"""Log compaction: reduce a message history to the messages needed to rebuild the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    first,
    inline,
    lit,
    struct,
    transform,
)

from orderflow.operators.parse import accepted_orders, distinct_messages
from orderflow.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, POSITION, Table


def _compaction_key(table: Table, key: Column, subkey: Column | None = None) -> Column:
    return struct(
        lit(table.name).alias("table"),
        key.alias("key"),
        lit(subkey).cast("string").alias("subkey"),
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each customer, order and order item, with payloads unchanged.

    Keeping only the latest message per order is not enough: an earlier one can contain an item that was
    later removed, or the latest record of a customer whose order id was reused. ``holds_customer``,
    ``holds_order`` and ``n_items_held`` indicate why a message is retained.
    """
    order_id = col("order_id")
    compaction_keys = concat(
        array(
            _compaction_key(CUSTOMERS, col("customer.customer_id")),
            _compaction_key(ORDERS, order_id),
        ),
        transform(
            "items",
            lambda item: _compaction_key(ORDER_ITEMS, order_id, item["product_id"]),
        ),
    )
    latest_per_key = (
        accepted_orders(messages, fields=[])
        .select(
            inline(compaction_keys),
            struct("msg_time", *POSITION, "order_id").alias("message"),
        )
        .groupBy("table", "key", "subkey")
        .agg(F.max("message").alias("message"))
        .select("table", "message.*")
    )
    table = col("table")
    retained = latest_per_key.groupBy(*POSITION).agg(
        first("order_id").alias("order_id"),
        bool_or(table == CUSTOMERS.name).alias("holds_customer"),
        bool_or(table == ORDERS.name).alias("holds_order"),
        count_if(table == ORDER_ITEMS.name).alias("n_items_held"),
    )
    return distinct_messages(messages).join(retained, list(POSITION))
