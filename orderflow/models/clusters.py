"""Behavioural customer segmentation with k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, greatest, lit, log1p

from orderflow.analytics.customers import compute_rfm_metrics
from orderflow.functions.money import to_amount
from orderflow.operators.joins import partitions_for
from orderflow.sources.scratch import cached, materialize, materialize_with_metrics

_FEATURE_COLUMNS = ("recency_days", "n_orders", "spend")


def customer_clusters(
    orders: DataFrame, as_of: date, n_clusters: int = 4, n_starts: int = 3
) -> DataFrame:
    """Cluster customers on their log-transformed, standardized recency, order count and spend.

    K-means is fitted on all distinct feature vectors, weighted by customer count. The lowest-cost
    model of ``n_starts`` runs is selected, and each customer is assigned to the nearest centroid.
    """
    spend = to_amount(greatest("cents", lit(0)))
    rfm = compute_rfm_metrics(orders, as_of).withColumn("spend", spend).drop("cents")
    stat_exprs = {
        f"{stat}_{name}": f"{stat}(log1p({name}))"
        for name in _FEATURE_COLUMNS
        for stat in ("avg", "stddev_pop")
    }
    customers, metrics = materialize_with_metrics(
        rfm, "customers", n="count(*)", **stat_exprs
    )
    varying_cols = [
        name
        for name in _FEATURE_COLUMNS
        if metrics["n"] and metrics[f"stddev_pop_{name}"] > 1e-12
    ]
    if not varying_cols:
        return customers.withColumn("cluster", lit(0))
    features = [
        (log1p(name) - metrics[f"avg_{name}"]) / metrics[f"stddev_pop_{name}"]
        for name in varying_cols
    ]
    points = materialize(
        customers.groupBy(array(*features).alias("point")).count(), "points"
    )
    partitioned = points.repartition(partitions_for(points), "point")
    k_means = KMeans(k=n_clusters, weightCol="count", maxIter=100, tol=2e-3)
    with cached(
        partitioned.select(array_to_vector("point").alias("features"), "count")
    ) as vectors:
        models = [
            k_means.fit(vectors.rows, {k_means.seed: seed}) for seed in range(n_starts)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return customers.withColumn(
        "cluster",
        _nearest_centroid(
            features, sorted(c.tolist() for c in best_model.clusterCenters())
        ),
    )


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
