"""Evaluate models on held-out orders against simple baselines and check for data leakage."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderflow.functions.utc import midnight
from orderflow.models import factors, recommend
from orderflow.models.chances import (
    cancellation_risk,
    predict_probability,
    repeat_purchase_probability,
)
from orderflow.models.clusters import customer_clusters
from orderflow.models.forecast import hourly_order_forecast
from orderflow.models.outliers import order_outlier_scores
from orderflow.models.recommend import product_recommendations
from orderflow.plans import predictions
from orderflow.schema import ORDER_ITEMS, ORDERS
from orderflow.sources.shop import ShopData
from tests.builders import make_df, make_item, order, utc
from tests.compare import collect_sorted_tuples


def collect_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def is_before(day):
    return col("created_at") < midnight(day)


def test_repeat_purchase_probability_outperforms_order_count_baseline(
    spark, medium_shop
):
    scored = collect_pandas(predictions.repeat_purchase_chance(spark, medium_shop))
    baseline_auc = area_under_curve(scored.ordered_again, scored.n_orders_before)
    assert area_under_curve(scored.ordered_again, scored.chance) >= baseline_auc + 0.05
    assert scored.chance.mean() == pytest.approx(scored.ordered_again.mean(), abs=0.08)


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_shop
):
    customers = collect_pandas(predictions.customer_clusters(spark, medium_shop))
    features = np.log1p(
        customers[["recency_days", "n_orders", "spend"]].to_numpy(float)
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(customers.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [features[customers.cluster == cluster].mean(0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == customers.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), customers.cluster].sum()
        <= 0.4 * (features**2).sum()
    )


def validate_recommendations(recommendations, purchases: dict) -> dict[str, set]:
    """Assert that each customer's list is complete, ranked and excludes past purchases; return products by customer."""
    rows_by_customer = defaultdict(list)
    candidates = set().union(*purchases.values())
    for customer_id, *fields in collect_sorted_tuples(recommendations):
        rows_by_customer[customer_id].append(fields)
    assert rows_by_customer.keys() == {
        customer_id
        for customer_id, products in purchases.items()
        if products != candidates
    }
    for customer_id, rows in rows_by_customer.items():
        ranks, products, scores = zip(*rows)
        assert list(ranks) == list(
            range(1, min(10, len(candidates) - len(purchases[customer_id])) + 1)
        )
        assert len(set(products) & candidates - purchases[customer_id]) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        customer_id: {row[1] for row in rows}
        for customer_id, rows in rows_by_customer.items()
    }


def test_broadcast_scoring_avoids_shuffle_and_matches_blockwise_solver(
    spark, small_shop, configure, monkeypatch, capsys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(factors, "_PURCHASES_PER_SUMMARY", 700)
    recommendations = predictions.product_recommendations(spark, small_shop)
    recommendations.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    broadcast_result = collect_pandas(recommendations)
    monkeypatch.setattr(recommend, "_MAX_BROADCAST_FACTORS", 0)
    blockwise_result = collect_pandas(
        predictions.product_recommendations(spark, small_shop)
    )
    merged = broadcast_result.merge(blockwise_result, on=["customer_id", "place"])
    assert len(merged) == len(broadcast_result) == len(blockwise_result) > 0
    assert (merged.score_x - merged.score_y).abs().max() < 2e-6
    assert (merged.product_id_x == merged.product_id_y).all()


def test_predict_probability_learns_from_rare_categories_and_small_scale_features(
    spark,
):
    df = spark.range(30_000).selectExpr(
        "IF(id < 90, 'rare', NULL) AS code", "id % 2 * 0.01D AS x", "id"
    )
    df = df.selectExpr("code", "x", "code IS NOT NULL OR id % 10 = 1 AS outcome")
    scored = collect_pandas(
        predict_probability(
            df, df.drop("outcome").distinct(), "outcome", {"x": col("x")}, ["code"]
        )
    )
    low_prob, high_prob, *rare_probs = scored.sort_values(
        ["code", "x"], na_position="first"
    ).chance
    assert (
        low_prob < 0.02
        and high_prob == pytest.approx(0.2, abs=0.02)
        and min(rare_probs) > 0.8
    )


@pytest.mark.parametrize("currency", ["XXX", "MYP"])
def test_injected_anomalies_get_high_scores_and_correct_reason(
    spark, medium_shop, currency
):
    shop = ShopData(spark, medium_shop)
    base_fields = {
        "customer_id": shop.orders.dropna().first().customer_id,
        "created_at": utc("2025-03-03T19:00"),
    }
    anomalies = {
        "currency": (
            {"currency": currency, "total_amount": 100.0},
            make_item("P-new", 2, 50.0),
        ),
        "quantity": (
            {"total_amount": 100.0},
            make_item("P-new", 5000, 50.0) | {"line_total": 100.0},
        ),
        "total_against_items": (
            {"total_amount": 100.0},
            make_item("P-new", 2, 50.0) | {"line_total": 1e6},
        ),
    }
    orders = make_df(
        spark,
        [
            order(reason, **base_fields, **fields)
            for reason, (fields, _) in anomalies.items()
        ],
        ORDERS.schema,
    )
    items = make_df(
        spark,
        [line | {"order_id": reason} for reason, (_, line) in anomalies.items()],
        ORDER_ITEMS.schema,
    )
    scored = collect_pandas(
        order_outlier_scores(
            shop.customers, shop.orders.union(orders), shop.order_items.union(items)
        )
    )
    injected = scored[scored.order_id.isin(anomalies)]
    assert list(injected.reason) == list(injected.order_id) and len(injected) == len(
        anomalies
    )
    assert injected.score.min() > scored.score.quantile(0.9)


def test_orders_flagged_in_manual_review_get_higher_outlier_scores(spark, medium_shop):
    reviews = collect_pandas(
        spark.read.parquet(f"{medium_shop}/order_reviews.parquet")
    ).sort_values("review_no")
    latest_reviews = reviews.drop_duplicates("order_id", keep="last").query(
        "verdict in ('ok', 'fraud', 'entry_error')"
    )
    scored = collect_pandas(predictions.unusual_order_scores(spark, medium_shop)).merge(
        latest_reviews
    )
    assert area_under_curve(scored.verdict != "ok", scored.score) > 0.6


def test_every_edge_case_order_gets_a_finite_outlier_score(spark, odd_shop):
    scored = collect_pandas(predictions.unusual_order_scores(spark, odd_shop))
    assert sorted(scored.order_id) == sorted(
        collect_pandas(ShopData(spark, odd_shop).orders).order_id
    )
    assert np.isfinite(scored.score).all() and (scored.score >= 0).all()
