"""Producer job that publishes checkouts as order messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

from orderflow.operators.assemble import encode_orders, nest_checkouts, price_lines
from orderflow.operators.parse import decode_payload, parse_json
from orderflow.sources.topic import publish_orders


def publish_checkouts(
    checkouts: DataFrame,
    checkout_lines: DataFrame,
    shoppers: DataFrame,
    catalog: DataFrame,
    sink_format: str,
    options: Mapping[str, str],
) -> None:
    """Price each checkout from the catalog and publish it as one JSON order, keyed by its order id."""
    documents = nest_checkouts(
        checkouts, price_lines(checkout_lines, catalog), shoppers
    )
    publish_orders(encode_orders(documents), sink_format, options)


def parse_published_orders(messages: DataFrame) -> DataFrame:
    """Parse published messages into selected raw order fields and the full JSON payload."""
    return parse_json(decode_payload(messages)).select(
        "order.order_id",
        "order.created_at",
        "order.customer.customer_id",
        "order.customer.full_name",
        "order.customer.email",
        array_size("order.items").cast("long").alias("n_items"),
        "order.total_amount",
        col("text").alias("payload"),
    )
