"""Validate approximate aggregates, samples and graph scores against exact results."""

import bisect

import numpy as np
import pytest
from pyspark.sql.functions import rand

from orderflow.analytics.estimates import sample_items_by_category
from orderflow.plans import reports, streams
from orderflow.plans.sql import expand_subqueries
from orderflow.sources.shop import ShopData
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(params=["medium_shop", "odd_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, folder: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_subqueries(query), folder).to_pylist()
    ]


def test_approx_active_customers_is_within_five_percent(spark, folder):
    query = """SELECT day, list(customer_id)
        FROM $valued_orders WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY day"""
    ids_by_day = dict(run_exact_query(query, folder))
    rows = collect_sorted_tuples(reports.approx_active_customers(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (day, len(ids)) for day, ids in ids_by_day.items()
    )
    for end_day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact = len(
                {
                    customer_id
                    for day, ids in ids_by_day.items()
                    if 0 <= (end_day - day).days < window_days
                    for customer_id in ids
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    query = """SELECT date_trunc('month', day)::DATE, channel, list_sort(list(total_amount))
        FROM $valued_orders WHERE day IS NOT NULL AND isfinite(total_amount) GROUP BY ALL"""
    totals_by_group = {
        (month, channel): totals
        for month, channel, totals in run_exact_query(query, folder)
    }
    for month, channel, n, *estimates in collect_sorted_tuples(
        reports.approx_order_value_quantiles(spark, folder)
    ):
        totals = totals_by_group.pop((month, channel))
        assert n == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect.bisect_left(totals, estimate) + 1,
                bisect.bisect_right(totals, estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.002 * n + 1 for rank in ranks)
    assert not totals_by_group


def test_approx_category_overlap_is_within_five_percent(spark, folder):
    query = """SELECT p.category, list(customer_id)
        FROM stored_order_items JOIN stored_orders USING (order_id) JOIN product_catalog p USING (product_id)
        WHERE customer_id IS NOT NULL AND p.category IS NOT NULL GROUP BY ALL"""
    buyers = {category: set(ids) for category, ids in run_exact_query(query, folder)}
    rows = collect_sorted_tuples(reports.approx_category_overlap(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (a, b) for a in buyers for b in buyers if a < b
    )
    for a, b, *estimates in rows:
        exact = [len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b])]
        assert estimates == pytest.approx(exact, abs=max(2, 0.05 * exact[0]))


def test_stratified_sample_is_representative_and_independent_of_row_order(
    spark, folder
):
    query = """SELECT category, list(order_id), list(unit_price), list(quantity)
        FROM stored_order_items WHERE quantity IS NOT NULL AND isfinite(unit_price) GROUP BY category"""
    sample_df = reports.scatter_sample(spark, folder)
    rows = collect_sorted_tuples(
        sample_df.select("category", "weight", "order_id", "unit_price", "quantity")
    )
    for category, *columns in run_exact_query(query, folder):
        weights, *sampled_columns = zip(
            *(row[1:] for row in rows if row[0] == category)
        )
        assert len(weights) == min(200, len(columns[0])) and sum(
            weights
        ) == pytest.approx(len(columns[0]))
        for population, sample in zip(
            map(sorted, columns), map(sorted, sampled_columns)
        ):
            cdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sample)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2
    assert_same_rows(
        sample_items_by_category(
            ShopData(spark, folder).order_items.repartition(5, rand(1))
        ),
        sample_df,
    )


def test_approx_hot_keys_reports_keys_above_one_percent(spark, medium_shop):
    query = """SELECT kind, id, sum(n_deliveries)::BIGINT, (sum(sum(n_deliveries)) OVER (PARTITION BY kind))::BIGINT
        FROM (SELECT 'customer' AS kind, customer_id AS id, n_deliveries FROM $accepted
            UNION ALL SELECT 'product', product_id, n_deliveries FROM $accepted_lines) GROUP BY kind, id"""
    reported = {
        (kind, key): counts
        for kind, key, *counts in collect_sorted_tuples(
            streams.approx_hot_keys(spark, medium_shop)
        )
    }
    for kind, key, n, n_total in run_exact_query(query, medium_shop):
        if n >= 0.01 * n_total or (kind, key) in reported:
            assert n >= 0.005 * n_total
            assert reported.pop((kind, key)) == [
                pytest.approx(n, abs=0.005 * n_total),
                n_total,
            ]
    assert not reported


def co_purchase_matrix(product_ids, folder: str) -> np.ndarray:
    sold_products = run_exact_query(
        "SELECT DISTINCT product_id FROM stored_order_items ORDER BY product_id", folder
    )
    assert list(product_ids) == [product_id for (product_id,) in sold_products]
    query = """SELECT a.product_id AS one, b.product_id AS other, count(*)
        FROM stored_order_items a JOIN stored_order_items b USING (order_id) WHERE one <> other GROUP BY ALL"""
    product_index = {product_id: i for i, product_id in enumerate(product_ids)}
    weights = np.zeros((len(product_index), len(product_index)))
    for a, b, n in run_exact_query(query, folder):
        weights[product_index[a], product_index[b]] = n
    return weights


def test_product_rank_matches_exact_page_rank(spark, folder):
    product_ids, n_neighbours, scores = zip(
        *collect_sorted_tuples(reports.product_rank(spark, folder))
    )
    weights = co_purchase_matrix(product_ids, folder)
    n = len(product_ids)
    assert list(n_neighbours) == list((weights > 0).sum(1))
    weights[weights.sum(1) == 0] = 1
    exact_scores = np.linalg.solve(
        np.eye(n) - 0.85 * (weights / weights.sum(1, keepdims=True)).T,
        np.full(n, 0.15 / n),
    )
    assert scores == pytest.approx(exact_scores, rel=1e-4) and sum(
        scores
    ) == pytest.approx(1)


def test_product_communities_are_connected_with_higher_modularity_than_categories(
    spark, medium_shop
):
    product_ids, categories, strengths, communities = zip(
        *collect_sorted_tuples(reports.product_communities(spark, medium_shop))
    )
    weights = co_purchase_matrix(product_ids, medium_shop)
    assert list(strengths) == list(weights.sum(1))
    modularity_matrix = (
        weights - np.outer(strengths, strengths) / weights.sum()
    ) / weights.sum()
    same_community, same_category = (
        np.equal.outer(*[np.array(labels, object)] * 2)
        for labels in (communities, categories)
    )
    assert (
        modularity_matrix[same_community].sum()
        >= modularity_matrix[same_category].sum() + 0.05
    )
    reachable = (weights * same_community + np.eye(len(product_ids))) > 0
    for _ in range(8):
        reachable = reachable.astype(float) @ reachable.astype(float) > 0
    assert list(communities) == [
        product_ids[min_index] for min_index in reachable.argmax(1)
    ]
