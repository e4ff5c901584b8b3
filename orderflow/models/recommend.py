"""Product recommendations by collaborative filtering on purchase history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, lit, sort_array

from orderflow.analytics.customers import filter_valid_orders
from orderflow.functions.utc import midnight
from orderflow.models.factors import ImplicitALS
from orderflow.operators.joins import lookup, union_all
from orderflow.operators.ordered import OrderedGroups, top_per_group
from orderflow.sources.scratch import materialize, materialize_with_metrics

_PURCHASES_PER_BLOCK = 100_000
_MAX_BLOCKS = 2000
# Broadcast threshold for the item factor matrix, in elements (64 MB).
_MAX_BROADCAST_FACTORS = 1 << 23
# Candidate generation buckets customers by purchase count. This is the ratio between successive upper bounds.
_CLASS_RATIO = 8


def product_recommendations(
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: date,
    size: int = 10,
    n_factors: int = 32,
) -> DataFrame:
    """Recommend the top ``size`` unpurchased products for each customer with purchases before ``cutoff``.

    All earlier purchases are factorized by alternating least squares for implicit feedback (Hu,
    Koren and Volinsky, 2008), and every product is scored for every customer. Purchases are
    deduplicated by customer and product, so a guest account has at most one row per product.

    If the item factors are small enough to broadcast, customers are solved and scored within their
    partitions. Larger catalogs fit the same model with Spark's blocked ALS, which shuffles far more.
    """
    training_orders = filter_valid_orders(orders).filter(
        col("created_at") < midnight(cutoff)
    )
    pairs = (
        order_items.join(training_orders, "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )
    purchases, metrics = materialize_with_metrics(pairs, "purchases", n="count(*)")
    if not metrics["n"]:
        return purchases.selectExpr(
            "customer_id", "1 AS place", "product_id", "0D AS score"
        )
    customers = _index_ids(purchases, "customer_id", "user")
    products = _index_ids(purchases, "product_id", "item")
    indexed = lookup(purchases, products.drop("count"), "product_id").join(
        customers, "customer_id"
    )
    ratings = materialize(indexed.selectExpr("user", "item", "1F AS rating"), "owned")

    n_blocks = min(metrics["n"] // _PURCHASES_PER_BLOCK + 1, _MAX_BLOCKS)
    als = ALS(
        rank=n_factors, implicitPrefs=True, alpha=15.0, regParam=3.0, maxIter=8, seed=0
    ).setNumBlocks(n_blocks)
    n_products = products.count()
    if n_products * n_factors > _MAX_BROADCAST_FACTORS:
        return _recommend_in_blocks(
            als.fit(ratings), ratings, customers, products, size
        )

    # Fitting with zero iterations only generates the random initial customer factors.
    initial_factors = als.fit(ratings, {als.maxIter: 0}).userFactors.withColumnRenamed(
        "id", "user"
    )
    item_lists = ratings.groupBy("user").agg(
        sort_array(collect_list("item")).alias("items")
    )
    joined = item_lists.join(customers, "user").join(initial_factors, "user")
    baskets = materialize(joined.select("customer_id", "items", "features"), "baskets")
    model = ImplicitALS(n_products, n_factors, als.getAlpha(), als.getRegParam())
    top_items = model.best_new_items(
        baskets, model.fit(baskets, metrics["n"], als.getMaxIter()), size
    )
    return lookup(top_items, products, "item", keys_like=ratings).select(
        "customer_id", "place", "product_id", "score"
    )


def _recommend_in_blocks(
    model: ALSModel,
    ratings: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    size: int,
) -> DataFrame:
    unpurchased = _candidates(model, customers, size).join(
        ratings, ["user", "item"], "left_anti"
    )
    scored = unpurchased.join(products, "item").select(
        "user", "product_id", F.round(col("rating").cast("double"), 6)
    )
    top_items = top_per_group(
        scored.toDF("user", "product_id", "score"),
        ["user"],
        [desc("score"), "product_id"],
        size,
    )
    return top_items.join(customers, "user").select(
        "customer_id", "place", "product_id", "score"
    )


def _index_ids(purchases: DataFrame, key: str, index_col: str) -> DataFrame:
    """Return each id with its purchase ``count`` and, as the model requires, an integer ``index_col`` in id order."""
    ranked = (
        OrderedGroups.of(purchases.groupBy(key).count(), [], [key])
        .with_running_sum(index_col, lit(1))
        .rows()
    )
    return materialize(
        ranked.withColumn(index_col, col(index_col).cast("int")), f"{index_col}s"
    )


def _candidates(model: ALSModel, customers: DataFrame, size: int) -> DataFrame:
    """Generate enough candidates per customer that ``size`` remain after excluding purchased items."""
    max_purchases = customers.agg(F.max("count")).first()[0]
    n_purchases = col("count")
    buckets, lower, upper = [], 1, _CLASS_RATIO
    while lower <= max_purchases:
        buckets.append(
            model.recommendForUserSubset(
                customers.filter(n_purchases.between(lower, upper)), size + upper
            )
        )
        lower = upper + 1
        upper = min(upper * _CLASS_RATIO, max_purchases)
    return union_all(buckets).select("user", inline("recommendations"))
