"""Centrality and community detection on a weighted, undirected graph.

Edges stay distributed and are partitioned by node once. Each iteration joins them to a table with
one row per node. If that table is small enough, it is broadcast and no edges are shuffled;
otherwise the joins fall back to shuffle joins.
"""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from orderflow.operators.components import connected_components
from orderflow.operators.joins import fits_broadcast, partitions_for
from orderflow.sources.scratch import (
    CountedFrame,
    cached,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class Graph:
    """A weighted graph. ``nodes`` holds each ``node`` with its ``n_neighbours`` and ``strength`` (weighted degree).

    ``arcs`` holds every edge in both directions, as ``src``, ``dst`` and ``weight``. Each node also has a
    zero-weight self-loop, so a single join retrieves both its own state and that of its neighbours.
    """

    nodes: DataFrame
    arcs: DataFrame
    has_few_nodes: bool
    n_nodes: int
    n_isolated: int
    total_strength: int

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame) -> Graph:
        """Build a graph from a column of unique nodes and edge rows of two different nodes and a positive integer weight."""
        bidirectional = edges.toDF("a", "b", "weight").selectExpr(
            "stack(2, a, b, b, a) AS (src, dst)", "weight"
        )
        arcs = materialize(
            bidirectional.union(nodes.toDF("node").selectExpr("node", "node", "0")),
            "arcs",
        )
        degrees = arcs.groupBy(col("src").alias("node")).agg(
            expr("count_if(src != dst) AS n_neighbours"),
            F.sum("weight").alias("strength"),
        )
        metric_exprs = {
            "n_nodes": "count(*)",
            "n_isolated": "count_if(strength = 0)",
            "total_strength": "sum(strength)",
        }
        node_stats, metrics = materialize_with_metrics(degrees, "nodes", **metric_exprs)
        return cls(
            node_stats,
            arcs,
            fits_broadcast(node_stats),
            **{name: value or 0 for name, value in metrics.items()},
        )

    def for_join(self, node_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``node_df`` (at most one row per node) if the node table is small enough."""
        return broadcast(node_df) if self.has_few_nodes else node_df


def _cache_partitioned_by_source(
    arcs: DataFrame,
) -> AbstractContextManager[CountedFrame]:
    return cached(arcs.repartition(partitions_for(arcs), "src"))


def page_rank(
    graph: Graph,
    damping: float = 0.85,
    tolerance: float = 5e-5,
    steps_per_check: int = 7,
) -> DataFrame:
    """Return the nodes with their weighted PageRank as ``score``, each accurate to a relative ``tolerance``.

    The iteration runs on ``flow``, a node's score divided by its strength. Each step updates it to a
    damped weighted mean over the node's neighbours plus a constant, so the maximum error shrinks by
    at least the factor ``damping``, and the last change bounds the remaining error.
    """
    # Teleportation mass per node, given that the random walk always teleports from an isolated node.
    base_score = (
        (1 - damping) / (graph.n_nodes - damping * graph.n_isolated)
        if graph.n_nodes
        else 0.0
    )
    if not graph.total_strength:
        return graph.nodes.withColumn("score", lit(base_score))
    uniform_flow = damping * (1 - base_score * graph.n_isolated) / graph.total_strength
    flows = graph.nodes.filter("strength > 0").select(
        "node", (base_score / col("strength") + uniform_flow).alias("flow")
    )
    next_flow = (
        (base_score + damping * expr("sum(weight * flow)")) / F.sum("weight")
    ).alias("flow")
    previous_flow = expr("max(IF(src = dst, flow, NULL)) AS former")
    with _cache_partitioned_by_source(graph.arcs) as arcs:
        while True:
            for _ in range(steps_per_check):
                contributions = arcs.rows.join(
                    graph.for_join(flows.selectExpr("node AS dst", "flow")), "dst"
                )
                flows = (
                    contributions.groupBy("src")
                    .agg(next_flow, previous_flow)
                    .withColumnRenamed("src", "node")
                )
            flows, metrics = materialize_with_metrics(
                flows, "flows", change="max(abs(flow - former))", least="min(flow)"
            )
            if (
                metrics["change"] * damping / (1 - damping)
                <= tolerance * metrics["least"]
            ):
                break
    score = coalesce(col("flow") * col("strength"), lit(base_score))
    return graph.nodes.join(flows, "node", "left").select(
        *graph.nodes.columns, score.alias("score")
    )


def detect_communities(graph: Graph, tolerance: float = 2e-3) -> DataFrame:
    """Assign each node a ``community``, identified by its smallest node, by optimizing modularity.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves. Nodes move to neighbouring
    communities while the estimated modularity gain is at least ``tolerance``; the communities are then
    contracted into the nodes of a smaller graph, and the process repeats. Finally, a refinement pass
    runs on the original nodes, and disconnected communities are split into connected components.
    """
    assignments = nodes = graph.nodes.selectExpr(
        "node", "strength", "node AS community"
    )
    arcs = graph.arcs
    while graph.total_strength:
        moved = _move_nodes(graph, nodes, arcs, tolerance)
        if moved is nodes:
            assignments = _move_nodes(graph, assignments, graph.arcs, tolerance)
            break
        community_map = graph.for_join(
            moved.selectExpr("node AS community", "community AS merged")
        )
        relabelled = assignments.join(community_map, "community").selectExpr(
            "node", "strength", "merged AS community"
        )
        assignments = materialize(relabelled, "members")
        nodes, arcs = _contract(graph, moved, arcs)
    components = connected_components(
        _with_communities(graph, assignments, graph.arcs).filter(
            "src_community = dst_community"
        )
    )
    community = coalesce("component", "node").alias("community")
    return graph.nodes.join(components, "node", "left").select(
        *graph.nodes.columns, community
    )


def _with_communities(graph: Graph, nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    for end in ("src", "dst"):
        arcs = arcs.join(
            graph.for_join(
                nodes.selectExpr(f"node AS {end}", f"community AS {end}_community")
            ),
            end,
        )
    return arcs


def _contract(
    graph: Graph, nodes: DataFrame, arcs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and arcs of the community graph. Intra-community edges contribute only to node strength."""
    merged = (
        nodes.groupBy("community")
        .agg(F.sum("strength").alias("strength"))
        .selectExpr("community AS node", "*")
    )
    grouped_arcs = _with_communities(graph, nodes, arcs).groupBy(
        "src_community", "dst_community"
    )
    weights = grouped_arcs.agg(
        expr("sum(IF(src_community = dst_community, 0, weight))")
    )
    return merged, materialize(weights.toDF("src", "dst", "weight"), "arcs")


def _move_nodes(
    graph: Graph,
    nodes: DataFrame,
    arcs: DataFrame,
    tolerance: float,
    max_retries: int = 4,
) -> DataFrame:
    """Run the local moving phase. Return the best assignment found, or ``nodes`` itself if none improves on it.

    Simultaneous moves can cancel out, especially when neighbours swap communities, so sweeps alternate
    between moves to larger and to smaller communities. A sweep that does not improve modularity is
    rolled back and retried on a smaller hash-based sample of nodes. The node with the highest gain always
    moves; on the last retry it moves alone, which guarantees an improvement.
    """
    metric_exprs = {
        "quality": f"sum(fit) / {graph.total_strength}",
        "promise": f"2 * sum(gain) / {graph.total_strength}",
        "keenest": "max_by(node, struct(gain, node))",
    }
    best_assignments = nodes
    best_metrics = None
    n_retries = 0
    with _cache_partitioned_by_source(arcs) as partitioned:
        for sweep in itertools.count():
            moves, metrics = materialize_with_metrics(
                _best_moves(graph, nodes, partitioned.rows), "moves", **metric_exprs
            )
            if (
                best_metrics is None
                or metrics["quality"] > best_metrics["quality"] + 1e-12
            ):
                best_assignments, best_metrics, candidate_moves, n_retries = (
                    nodes,
                    metrics,
                    moves,
                    0,
                )
            else:
                n_retries += 1
            if best_metrics["promise"] < tolerance or n_retries > max_retries:
                return best_assignments
            sample_per_mille = 1000 >> n_retries if n_retries < max_retries else 0
            is_sampled = expr(
                f"pmod(xxhash64(node, {sweep}), 1000) < {sample_per_mille}"
            )
            is_allowed_direction = col("is_upward") == (sweep % 2 == 0)
            should_move = (is_sampled & is_allowed_direction) | (
                col("node") == best_metrics["keenest"]
            )
            target_community = when(should_move, col("offer")).otherwise(
                col("community")
            )
            nodes = candidate_moves.select(
                "node", "strength", target_community.alias("community")
            )


def _best_moves(graph: Graph, nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each node's best candidate community as ``offer``, the ``gain`` from moving, and its current ``fit``.

    Fit is the weight of a node's edges into a community minus the expected weight under the null model.
    ``is_upward`` indicates whether the candidate community is larger than the current one.
    """
    community_sizes = nodes.groupBy(col("community").alias("offer")).agg(
        F.sum("strength").alias("size")
    )
    expected_weight = f"strength / {graph.total_strength} * (size - IF(offer = community, strength, 0))"
    return (
        arcs.join(
            graph.for_join(nodes.selectExpr("node AS dst", "community AS offer")), "dst"
        )
        .groupBy("src", "offer")
        .agg(F.sum("weight").alias("weight"))
        .withColumnRenamed("src", "node")
        .join(graph.for_join(nodes), "node")
        .join(graph.for_join(community_sizes), "offer")
        .selectExpr(
            "*", "offer = community AS is_home", f"weight - {expected_weight} AS fit"
        )
        .groupBy("node", "strength", "community")
        .agg(
            expr("max(struct(fit, is_home, size, offer)) AS best"),
            expr("max(IF(is_home, struct(fit, size), NULL)) AS home"),
        )
        .selectExpr(
            "node",
            "strength",
            "community",
            "home.fit",
            "best.offer",
            "best.fit - home.fit AS gain",
            "best.size > home.size OR best.size = home.size AND best.offer > community AS is_upward",
        )
    )
