"""Market basket analysis: co-occurrence counts and frequent itemsets.

``basket_items`` has the columns ``basket`` and ``item`` and must not contain duplicate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from orderflow.operators.joins import lookup, shuffle_partitions, union_all
from orderflow.sources.scratch import materialize, materialize_with_metrics


def frequent_items(basket_items: DataFrame, min_baskets: int = 1) -> DataFrame:
    """Return each ``item`` that occurs in at least ``min_baskets`` baskets, with its basket count ``n``.

    ``item_no`` is a numeric surrogate key that preserves item order and is cheaper to shuffle and compare.
    """
    counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_baskets)
    )
    return materialize(
        counts.orderBy("item").withColumn("item_no", monotonically_increasing_id()),
        "items",
    )


def encode_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Replace each item with its ``item_no`` from ``frequent_items``, dropping unmatched rows."""
    return lookup(basket_items, items, "item", "inner").select(
        "basket", col("item_no").alias("item")
    )


def pair_counts(basket_items: DataFrame, chunk_size: int = 256) -> DataFrame:
    """Return the exact basket count ``n`` for each pair of co-occurring items ``a`` < ``b``.

    This is a tiled sparse product of the basket-by-item matrix with itself. Baskets with more than
    ``chunk_size`` items are split into chunks and their tiles distributed across tasks, so no single
    task collects or multiplies a large basket. Identical baskets are merged first.
    Tiles are aggregated map-side, so only each task's partial sums are shuffled.
    """
    return _sum_pair_counts(
        _generate_pairs(basket_items.withColumn("n", lit(1)), chunk_size)
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _generate_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate item pairs ``a`` < ``b`` per ``basket``. ``n`` is the basket's multiplicity in both input and output."""
    chunk_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / chunk_size).alias("n_chunks")
    )
    large_baskets, metrics = materialize_with_metrics(
        chunk_counts.filter("n_chunks > 1"), "large-baskets", n_large="count(*)"
    )
    chunks = (
        lookup(basket_items.select("basket", "item", "n"), large_baskets, "basket")
        .fillna(1, ["n_chunks"])
        .groupBy(
            "basket",
            "n",
            "n_chunks",
            pmod(xxhash64("item"), col("n_chunks")).alias("chunk"),
        )
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    small_baskets = chunks.filter("n_chunks = 1 AND size(items) > 1").groupBy("items")
    tiles = [
        _pairs_within_chunks(
            small_baskets.agg(F.min("basket").alias("basket"), F.sum("n").alias("n"))
        )
    ]
    if metrics["n_large"]:
        tiles += [
            make_pairs(chunks.filter("n_chunks > 1"))
            for make_pairs in (_pairs_within_chunks, _pairs_across_chunks)
        ]
    return union_all(tiles)


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select(
        "basket", "n", "items", posexplode("items").alias("index", "a")
    )
    return exploded.selectExpr(
        "basket", "n", "a", "explode(slice(items, index + 2, size(items))) AS b"
    )


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate item pairs across different chunks of a basket. Tiles with an empty chunk are dropped."""
    tile_key = ["basket", "n", least("chunk", "other"), greatest("chunk", "other")]
    replicated = chunks.withColumn(
        "other", explode(sequence(lit(0), col("n_chunks") - 1))
    ).filter("other != chunk")
    # Tiles are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    tiles = (
        replicated.select(struct(*tile_key).alias("tile"), "items")
        .repartition(shuffle_partitions(chunks), "tile")
        .groupBy("tile")
        .agg(collect_list("items").alias("sides"))
        .filter("size(sides) = 2")
    )
    pairs = tiles.selectExpr(
        "tile", "explode(sides[0]) AS x", "sides[1] AS side"
    ).withColumn("y", explode("side"))
    return pairs.selectExpr(
        "tile.basket", "tile.n", "least(x, y) AS a", "greatest(x, y) AS b"
    )


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, chunk_size: int = 256
) -> DataFrame:
    """Return each sorted ``itemset`` of two or more items whose support count ``n`` is at least ``min_baskets``.

    Two frequent itemsets with a common prefix form a candidate one item larger (Zaki, "Scalable Algorithms
    for Association Mining", 2000). Each level therefore reuses the tiled counting of ``pair_counts``,
    treating the previous level's itemsets as items and splitting each basket by prefix. No task
    collects a large basket, and unlike the prefix trees of MLlib's FP-growth, every step can spill to disk.
    """
    items = frequent_items(basket_items, min_baskets)
    itemsets = items.selectExpr("item_no", "array(item) AS itemset")
    initial_basket_key = "struct(basket AS origin, 0L AS prefix) AS basket"
    basket_items = encode_items(basket_items, items).selectExpr(
        initial_basket_key, "item", "1 AS n"
    )
    levels = []
    while True:
        pairs = _generate_pairs(basket_items, chunk_size).withColumn(
            "pair", struct("a", "b")
        )
        frequent = _sum_pair_counts(pairs).filter(col("n") >= min_baskets)
        decoded = (
            frequent.join(itemsets.toDF("a", "set_a"), "a")
            .join(itemsets.toDF("b", "set_b"), "b")
            .select(
                struct("a", "b").alias("pair"),
                monotonically_increasing_id().alias("item"),
                sort_array(array_union("set_a", "set_b")).alias("itemset"),
                "n",
            )
        )
        level, metrics = materialize_with_metrics(
            decoded, "itemsets", n_sets="count(*)"
        )
        levels.append(level.select("itemset", "n"))
        # Apriori property: a k-itemset can only be frequent if all k of its subsets at this level are.
        if metrics["n_sets"] < len(levels) + 2:
            return union_all(levels)
        itemsets = level.select("item", "itemset")
        filtered_pairs = lookup(pairs, level.select("pair", "item"), "pair", "inner")
        basket_items = materialize(
            filtered_pairs.selectExpr(
                "struct(basket.origin, a AS prefix) AS basket", "item", "n"
            ),
            "sets",
        )
