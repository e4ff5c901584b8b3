"""Queries for each consumer stage, from raw payloads to flattened order lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from orderflow.jobs.compaction import compact_messages
from orderflow.jobs.triage import message_outcomes, triage_messages
from orderflow.operators import flatten, parse
from orderflow.plans.targets import resolve_output_folder, open_output_store
from orderflow.schema import CUSTOMER, DOCUMENT, HEADER, ITEM, POSITION
from orderflow.sources.scratch import write_table
from orderflow.sources.shop import FLAT_CUSTOMER, ShopData


def _read_documents(
    spark: SparkSession,
    folder: str,
    *columns,
    fields: Collection[str] = parse.ALL_FIELDS,
) -> DataFrame:
    """Parse the requested ``fields``, select ``columns`` and deduplicate messages by topic position."""
    documents_df = parse.parse_orders(ShopData(spark, folder).messages, fields)
    return parse.distinct_messages(documents_df.select(*POSITION, *columns))


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each distinct message to text, or null if its payload is not valid UTF-8."""
    return parse.distinct_messages(
        parse.decode_payload(ShopData(spark, folder).messages).drop("payload")
    )


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct message into typed header and customer columns, with an item count."""
    n_items = array_size("items").cast("long").alias("n_items")
    fields = [*HEADER.names, *CUSTOMER.names]
    return _read_documents(
        spark, folder, "is_object", *HEADER.names, "customer.*", n_items, fields=fields
    )


def expand_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return a typed document, with nested customer and items, for each distinct message that is a JSON object."""
    return (
        _read_documents(spark, folder, "is_object", *DOCUMENT.names)
        .filter("is_object")
        .drop("is_object")
    )


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct message's raw creation time alongside the parsed timestamp."""
    decoded_df = parse.decode_payload(ShopData(spark, folder).messages)
    expanded_df = parse.expand_order(parse.parse_json(decoded_df, ["created_at"]))
    timestamps_df = expanded_df.select(
        *POSITION, col("created_at").alias("sent_as"), "created_at"
    )
    return parse.parse_created_at(parse.distinct_messages(timestamps_df))


def split_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write valid orders as documents, quarantine the rest and return each message's outcome."""
    return message_outcomes(
        triage_messages(
            ShopData(spark, folder).messages, open_output_store(spark, target)
        )
    )


def flatten_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each document's customer struct into top-level columns, leaving items nested."""
    return flatten.flatten_customer(expand_order(spark, folder))


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each distinct message into one row per item struct, with its order id and item position."""
    return flatten.explode_items(
        _read_documents(spark, folder, "order_id", "items", fields=ITEM.names)
    )


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each distinct message's items into columns, excluding the header and customer."""
    return flatten.flatten_items(explode_items(spark, folder))


def flatten_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per item in each distinct message."""
    lines_df = flatten.flatten_orders(
        _read_documents(spark, folder, *HEADER.names, "customer", "items")
    )
    return lines_df.select(
        *POSITION, "item_pos", *HEADER.names, *FLAT_CUSTOMER.names, *ITEM.names
    )


def compact_order_topic(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a compacted topic of the messages needed to rebuild the tables; return their retention reasons."""
    retained_df = write_table(
        compact_messages(ShopData(spark, folder).messages),
        resolve_output_folder(spark, target),
    )
    return retained_df.drop("msg_time", "payload")
