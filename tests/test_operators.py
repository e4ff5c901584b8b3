"""Test the skew-safe operators against naive reference implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id, struct

from orderflow.operators.baskets import frequent_itemsets, pair_counts
from orderflow.operators.components import connected_components
from orderflow.operators.graph import Graph, detect_communities, page_rank
from orderflow.operators.joins import (
    key_range_predicate,
    lookup,
    null_safe_semi_join,
    null_safe_anti_join,
)
from orderflow.operators.ordered import (
    OrderedGroups,
    cumulative_counts,
    exact_percentiles,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_tuples

EDGES = "a long, b long, weight long"


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key and a quarter have a null key."""
    return spark.range(40_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 501 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_reduces_skew_and_matches_plain_join(spark, skewed, as_if_large, how):
    dimension_df = spark.range(400).selectExpr("id AS key", "id * 10 AS value")
    actual_df = lookup(skewed, dimension_df, "key", how)
    expected_df = skewed.join(dimension_df, "key", how)
    assert_same_rows(actual_df, expected_df)
    assert (
        largest_partition_share(actual_df) < 0.3 < largest_partition_share(expected_df)
    )


def test_semi_and_anti_joins_match_null_keys(spark):
    df = make_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    keys_df = make_df(spark, [("a",), ("a",), (None,), ("z",)], "key string")
    assert collect_sorted_tuples(null_safe_semi_join(df, keys_df, ["key"])) == [
        (None,),
        ("a",),
        ("a",),
    ]
    assert collect_sorted_tuples(null_safe_anti_join(df, keys_df, ["key"])) == [("b",)]


@pytest.mark.parametrize(
    ("wanted", "most"),
    [("false", 0), ("id IN (0, 5, 900)", 3), ("id < 300 OR id = 330", 331)],
)
def test_key_range_predicate_matches_all_keys_with_few_false_positives(
    spark, wanted, most
):
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    filtered_df = df.filter(key_range_predicate(df.filter(wanted), "key"))
    assert (
        df.filter(wanted).exceptAll(filtered_df).isEmpty()
        and filtered_df.count() <= most
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions_without_partition_skew(
    skewed, as_if_large, keys
):
    window = Window.partitionBy(*keys).orderBy("id")
    window_exprs = {
        "previous": lag(struct("id")),
        "next": lead(struct("id")),
        "so_far": F.sum("id"),
    }
    groups = OrderedGroups.of(skewed, keys, ["id"])
    actual_df = (
        groups.with_previous("id")
        .with_next("id")
        .with_running_sum("so_far", col("id"))
        .rows()
    )
    expected_df = skewed.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()
    assert largest_partition_share(groups.sliced) < 0.2


def test_percentiles_are_exact(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        None: [rng.randrange(-50, 400) for _ in range(2001)],
        "one": [3],
        "hundred": list(range(100)),
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value long",
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    distribution_df = cumulative_counts(
        df.groupBy("key", "value").count(), ["key"], "value"
    )
    actual = {
        key: values
        for key, *values in collect_sorted_tuples(
            distribution_df.groupBy("key").agg(*exact_percentiles("value", percentiles))
        )
    }
    assert actual == {
        key: [
            sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in percentiles.values()
        ]
        for key, values in groups.items()
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, spoke) for spoke in range(500, 700)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    expected = [
        (1, 1),
        (2, 1),
        *((n, 100) for n in range(100, 400)),
        *((n, 500) for n in [*range(500, 700), 999]),
    ]
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, edges, "src long, dst long"))
        )
        == expected
    )


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket long, item string")


def test_pair_counts_are_exact_when_large_baskets_are_split(spark):
    rng = random.Random(4)
    baskets = [
        rng.sample([f"P-{n}" for n in range(60)], size)
        for size in [1, 2, 2, 3, 4, 5, 9, 33, 60, 60]
    ]
    expected = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    assert {
        (a, b): n
        for a, b, n in collect_sorted_tuples(
            pair_counts(make_basket_items(spark, baskets), chunk_size=4)
        )
    } == expected


@pytest.mark.parametrize("chunk_size", [256, 2])
def test_frequent_itemsets_match_brute_force_counts(spark, chunk_size):
    rng = random.Random(6)
    baskets = [rng.sample("abcdefghijkl", rng.randint(1, 6)) for _ in range(60)]
    baskets += [list("uvwxy")] * 4 + [["rare", "a"]]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 7)
        for subset in itertools.combinations(sorted(basket), size)
    )
    actual = collect_sorted_tuples(
        frequent_itemsets(make_basket_items(spark, baskets), 4, chunk_size)
    )
    assert actual == sorted(
        (list(subset), n) for subset, n in subset_counts.items() if n >= 4
    )


def test_page_rank_meets_tolerance_on_slowly_converging_graph(spark):
    edges = [(0, 1, 1000), (1, 2, 1), (2, 3, 1), (3, 4, 5), (5, 6, 1)]
    weights = np.zeros((9, 9))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    weights[7:] = 1
    exact_scores = np.linalg.solve(
        np.eye(9) - 0.85 * (weights / weights.sum(1, keepdims=True)).T,
        np.full(9, 0.15 / 9),
    )
    ranked = collect_sorted_tuples(
        page_rank(Graph.of(spark.range(9), make_df(spark, edges, EDGES)))
    )
    assert [n_neighbours for _, n_neighbours, _, _ in ranked] == [
        1,
        2,
        2,
        2,
        1,
        1,
        1,
        0,
        0,
    ]
    assert [score for *_, score in ranked] == pytest.approx(exact_scores, rel=5e-5)


def test_detect_communities_recovers_ring_of_cliques(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cliques = [range(start, start + 4) for start in range(0, 16, 4)]
    edges = [
        (a, b, 2) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(clique[-1], (clique[-1] + 1) % 16, 1) for clique in cliques]
    actual = collect_sorted_tuples(
        detect_communities(
            Graph.of(spark.range(17), make_df(spark, edges, EDGES))
        ).select("node", "community")
    )
    assert actual == [(node, node - node % 4) for node in range(17)]
