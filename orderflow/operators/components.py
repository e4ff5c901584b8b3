"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from orderflow.operators.joins import lookup
from orderflow.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``edge_list`` holds undirected edges as ``src`` and ``dst``. Large-star and small-star steps alternate
    until every component is a star around its smallest node (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). A path converges in a number of steps logarithmic in its length, the
    edge count never grows, and no step collects a node's adjacency list.
    """
    oriented = edge_list.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    edges = materialize(oriented.filter("high != low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _lowest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's lowest neighbour, if it has a lower one."""
    joined = lookup(edges, _lowest_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its lowest neighbour."""
    joined = lookup(edges, _lowest_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``high`` endpoint has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
