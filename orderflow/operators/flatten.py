"""Flatten nested order documents into one denormalized row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode


def flatten_customer(documents: DataFrame) -> DataFrame:
    """Expand the ``customer`` struct into its seven fields, renaming ``country`` to ``customer_country``."""
    return (
        documents.select("*", "customer.*")
        .drop("customer")
        .withColumnRenamed("country", "customer_country")
    )


def explode_items(documents: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item``, with its zero-based position as ``item_pos``."""
    return documents.select("*", posexplode("items").alias("item_pos", "item")).drop(
        "items"
    )


def flatten_items(exploded: DataFrame) -> DataFrame:
    """Expand the ``item`` struct into its six fields."""
    return exploded.select("*", "item.*").drop("item")


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Return one row per item, with the order and customer columns repeated. Ids are not validated."""
    return flatten_items(explode_items(flatten_customer(documents)))
