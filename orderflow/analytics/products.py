"""Product analytics: ABC classification, price elasticity and market basket analysis.

A basket is the set of products in an order, regardless of quantities or order status.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    lit,
    ln,
    size,
    var_pop,
    when,
)

from orderflow.functions.columns import is_finite, coalesce_zero
from orderflow.functions.money import to_cents, ratio, sum_cents, to_amount
from orderflow.operators.baskets import (
    encode_items,
    frequent_items,
    frequent_itemsets,
    pair_counts,
)
from orderflow.operators.graph import Graph, detect_communities, page_rank
from orderflow.operators.joins import lookup, union_all
from orderflow.operators.ordered import OrderedGroups


def product_abc_classes(
    order_items: DataFrame, catalog: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify all products, sold or catalog-only, by the cumulative revenue share of higher-ranked products.

    The class is ``A`` below ``a_percent``, ``B`` below ``b_percent`` and ``C`` otherwise. Products
    without positive revenue are classified as ``none``.
    """
    sales = union_all(
        [
            order_items.select("product_id", "order_id", "line_total"),
            catalog.select("product_id"),
        ]
    )
    products = sales.groupBy("product_id").agg(
        count("order_id").alias("n_lines"),
        coalesce_zero(sum_cents(to_cents("line_total"))).alias("cents"),
    )
    positive_cents = greatest("cents", lit(0))
    ranking = OrderedGroups.of(
        products.withColumn("descending", -col("cents")),
        [],
        ["descending", "product_id"],
    )
    total = ranking.rows().agg(F.sum(positive_cents)).scalar()
    ranked = (
        ranking.with_running_sum("so_far", positive_cents)
        .rows()
        .withColumn("total", total)
    )
    preceding_cents_x100 = (col("so_far") - positive_cents) * 100
    abc_class = (
        when(positive_cents == 0, "none")
        .when(preceding_cents_x100 < col("total") * a_percent, "A")
        .when(preceding_cents_x100 < col("total") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "n_lines",
        to_amount("cents").alias("revenue"),
        when(positive_cents > 0, ratio("so_far", "total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_elasticity(order_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price paid / list price) per catalog category.

    The slope is the elasticity. Constant prices or quantities are detected by comparing min and max,
    because their floating-point variance may not be exactly 0.
    """
    has_price = (col("unit_price") > 0) & is_finite("unit_price")
    products = catalog.filter(has_price).select(
        "product_id", "category", col("unit_price").alias("list_price")
    )
    lines = order_items.filter(has_price & (col("quantity") > 0)).drop(
        "product_name", "category", "line_total"
    )
    log_ratio = ln(col("unit_price") / col("list_price"))
    x = when(is_finite(log_ratio), log_ratio).otherwise(
        ln("unit_price") - ln("list_price")
    )
    points = lookup(lines, products, "product_id", "inner").withColumns(
        {"x": x, "y": ln("quantity")}
    )
    covariance = covar_pop("x", "y")
    slope = when(F.min("x") < F.max("x"), ratio(covariance, var_pop("x")))
    return points.groupBy("category").agg(
        count("*").alias("n_lines"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(F.min("y") < F.max("y"), slope * ratio(covariance, var_pop("y"))).alias(
            "r_squared"
        ),
    )


def to_basket_items(order_items: DataFrame) -> DataFrame:
    """Map order items to the ``(basket, item)`` schema used by ``operators.baskets``."""
    return order_items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )


def product_pairs(order_items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with lift and confidence both ways."""
    basket_items = to_basket_items(order_items)
    products = frequent_items(basket_items, min_baskets)
    pairs = pair_counts(encode_items(basket_items, products)).filter(
        col("n") >= min_baskets
    )
    joined = pairs.join(products.toDF("product_a", "n_a", "a"), "a").join(
        products.toDF("product_b", "n_b", "b"), "b"
    )
    n_baskets = basket_items.agg(count_distinct("basket")).scalar()
    return joined.select(
        "product_a",
        "product_b",
        col("n").alias("n_both"),
        "n_a",
        "n_b",
        ratio("n", "n_a").alias("confidence_a_to_b"),
        ratio("n", "n_b").alias("confidence_b_to_a"),
        (ratio("n", "n_a") * ratio(n_baskets, "n_b")).alias("lift"),
    )


def frequent_bundles(
    order_items: DataFrame,
    min_support: Fraction = Fraction(1, 2000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return all frequent itemsets of two or more products that meet both ``min_support`` and ``min_baskets``."""
    basket_items = to_basket_items(order_items)
    n_baskets = basket_items.select("basket").distinct().count()
    return frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(n_baskets * min_support))
    ).select(
        col("itemset").alias("products"),
        size("itemset").alias("n_products"),
        col("n").alias("n_orders"),
        ratio("n", lit(n_baskets)).alias("support"),
    )


def co_purchase_graph(order_items: DataFrame) -> tuple[Graph, DataFrame]:
    """Return the co-purchase graph, weighted by shared order count, and a ``node`` to ``product_id`` mapping."""
    basket_items = to_basket_items(order_items)
    products = frequent_items(basket_items)
    graph = Graph.of(
        products.select("item_no"), pair_counts(encode_items(basket_items, products))
    )
    return graph, products.selectExpr("item_no AS node", "item AS product_id")


def product_rank(order_items: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. The scores sum to 1."""
    graph, ids = co_purchase_graph(order_items)
    return (
        page_rank(graph).join(ids, "node").select("product_id", "n_neighbours", "score")
    )


def product_communities(order_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's category and co-purchase community. A community's ID is its smallest product ID."""
    graph, ids = co_purchase_graph(order_items)
    labeled = (
        detect_communities(graph)
        .join(ids, "node")
        .join(ids.toDF("community", "community_id"), "community")
    )
    return labeled.join(catalog, "product_id", "left").select(
        "product_id", "category", "strength", "community_id"
    )
