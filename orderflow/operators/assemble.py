"""Build order messages from tables: pricing, nesting and serialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from orderflow.functions import keys
from orderflow.functions.columns import is_finite, coalesce_zero
from orderflow.functions.money import to_cents, line_cents, to_amount
from orderflow.functions.utc import format_iso
from orderflow.operators.joins import lookup
from orderflow.schema import CUSTOMER, DOCUMENT, HEADER, ITEM


def attach_catalog(checkout_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``product_name``, ``category``, ``unit_price`` and an ``in_catalog`` flag."""
    lines = checkout_lines.select(
        "order_no", "line_no", "product_id", "quantity"
    ).distinct()
    products = catalog.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        lit(True).alias("in_catalog"),
    )
    enriched = lookup(lines, products, "product_id", keys_like=checkout_lines)
    return enriched.withColumn("in_catalog", col("in_catalog").isNotNull())


def price_lines(checkout_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich and price each distinct checkout line from the catalog. Unpriced lines keep null amounts."""
    amounts = {
        "unit_price": to_amount(to_cents("unit_price")),
        "line_total": to_amount(line_cents("unit_price", "quantity")),
    }
    priced = attach_catalog(checkout_lines, catalog).withColumns(amounts)
    return priced.select("order_no", "line_no", *ITEM.names, "in_catalog")


def _total_amount() -> Column:
    return to_amount(coalesce_zero(F.sum(line_cents("unit_price", "quantity")))).alias(
        "total_amount"
    )


def _items_ordered_by(sort_col: str) -> Column:
    """Aggregate an order's items, sorted by ``sort_col``, into the single array that its document requires."""
    keyed_items = collect_list(
        struct(col(sort_col).alias("place"), struct(*ITEM.names).alias("item"))
    )
    return sort_array(keyed_items)["item"].alias("items")


def _items_or_empty_array() -> Column:
    return coalesce("items", array()).alias("items")


def order_totals(priced_lines: DataFrame) -> DataFrame:
    """Aggregate priced lines into order totals. A product on several lines is counted once per line."""
    return priced_lines.groupBy("order_no").agg(
        count("*").alias("n_lines"),
        count_if(col("line_total").isNull()).alias("n_unpriced"),
        _total_amount(),
    )


def format_keys(checkouts: DataFrame) -> DataFrame:
    """Derive the public ``order_id``, ``customer_id`` and ``email`` from the source system's numeric keys."""
    return checkouts.withColumns(
        {
            "order_id": keys.order_id("order_no", "created_at"),
            "customer_id": keys.customer_id("customer_no"),
            "email": keys.email("customer_no"),
        }
    )


def nest_checkouts(
    checkouts: DataFrame, priced_lines: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Build one order document per checkout, with items sorted by line number. Orphan lines are dropped."""
    baskets = priced_lines.groupBy("order_no").agg(
        _items_ordered_by("line_no"), _total_amount()
    )
    headers = format_keys(lookup(checkouts, shoppers, "customer_no"))
    orders = headers.join(baskets, "order_no", "left").withColumn(
        "total_amount", coalesce_zero("total_amount")
    )
    return orders.select(
        *HEADER.names,
        struct(*CUSTOMER.names).alias("customer"),
        _items_or_empty_array(),
    )


def nest_orders(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build one document per stored order, with items sorted by product id and no values recomputed.

    An unmatched customer has only its id populated. If ``customer_id`` is null, ``customer`` is null.
    """
    baskets = order_items.groupBy("order_id").agg(_items_ordered_by("product_id"))
    customer = when(col("customer_id").isNotNull(), struct(*CUSTOMER.names)).alias(
        "customer"
    )
    joined = lookup(orders, customers, "customer_id").join(baskets, "order_id", "left")
    return joined.select(*HEADER.names, customer, _items_or_empty_array())


def _nullify_non_finite_amounts(part: Column, *field_names: str) -> Column:
    for name, amount in [(name, part[name]) for name in field_names]:
        part = part.withField(name, when(is_finite(amount), amount))
    return part


def encode_orders(documents: DataFrame) -> DataFrame:
    """Serialize documents to messages: ``key`` is the order id and ``value`` is the order as UTF-8 JSON.

    JSON does not support NaN or infinity, so non-finite amounts are written as null.
    """
    items = transform(
        "items",
        lambda item: _nullify_non_finite_amounts(item, "unit_price", "line_total"),
    )
    order = (
        struct(*DOCUMENT.names)
        .withField("created_at", format_iso("created_at"))
        .withField("items", items)
    )
    payload = _nullify_non_finite_amounts(order, "total_amount")
    payload_json = to_json(payload, {"ignoreNullFields": "false"})
    return documents.select(
        col("order_id").cast("binary").alias("key"),
        payload_json.cast("binary").alias("value"),
    )
