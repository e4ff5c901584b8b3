"""Edge-case tests for the history, audit and report queries, with hand-computed expected results."""

import math
from datetime import date, timedelta

import pytest

from orderflow.plans.registry import all_queries
from tests.builders import make_customer, make_item, order, utc, write_shop
from tests.compare import collect_sorted_tuples

NOON = utc("2025-06-01T12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_tuples(
        all_queries()[query_name](spark, write_shop(tmp_path, **tables))
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def orders(columns: str, *rows: tuple) -> list[dict]:
    """Build stored order records with sequential IDs starting at O-0."""
    return [
        {"order_id": f"O-{n}"} | row
        for n, row in enumerate(make_records(columns, *rows))
    ]


def lines(columns: str, *rows: tuple) -> list[dict]:
    """Build flattened order lines in the given arrival order, with a duplicate of each line."""
    return [
        {"batch_id": 1, "arrival_no": n, "item_pos": 0} | row
        for n, row in enumerate(make_records(columns, *rows))
    ] * 2


def test_batch_log_counts_key_as_inserted_only_once(run):
    rows = [(1, "A", "C", None), (1, "B", None, "P"), (2, "B", "C", "P")]
    batch_lines = lines("batch_id order_id customer_id product_id", *rows)
    assert run(
        "batch_log", batch_lines=batch_lines, stored_orders=[{"order_id": "A"}]
    ) == [
        (1, "customers", 1, 1, 0, 1),
        (1, "order_items", 1, 1, 0, 1),
        (1, "orders", 2, 1, 1, 0),
        (2, "customers", 1, 0, 1, 0),
        (2, "order_items", 1, 0, 1, 0),
        (2, "orders", 1, 0, 1, 0),
    ]


def test_customer_history_creates_new_version_when_values_revert(run):
    batch_lines = lines(
        "customer_id customer_country",
        ("C", "PL"),
        ("C", None),
        ("C", None),
        ("C", "PL"),
        (None, "DE"),
    )
    stored_customers = make_records("customer_id country", ("C", "PL"), ("D", "UK"))
    history = run(
        "customer_history", batch_lines=batch_lines, stored_customers=stored_customers
    )
    assert [(row[0], row[3], *row[7:]) for row in history] == [
        ("C", None, 2, 1, 3, False),
        ("C", "PL", 1, None, 1, False),
        ("C", "PL", 3, 3, None, True),
        ("D", "UK", 1, None, None, True),
    ]


def test_change_feed_omits_changes_reverted_within_batch(run):
    batch_lines = lines(
        "batch_id order_id status total_amount",
        *[
            (1, "O-0", "paid", 5.0),
            (1, "O-0", "placed", 5.0),
            (2, "O-0", None, 6.0),
            (2, "new", "paid", None),
        ],
    )
    assert run(
        "order_change_feed",
        batch_lines=batch_lines,
        stored_orders=orders("status total_amount", ("placed", 5.0)),
    ) == [
        (2, "O-0", "update", "status,total_amount", "placed", None, 5.0, 6.0),
        (2, "new", "insert", None, None, "paid", None, None),
    ]


def test_status_transitions_include_null_statuses_and_exclude_inserts(run):
    batch_lines = lines(
        "order_id status",
        ("O-0", None),
        ("O-0", "a"),
        ("O-0", None),
        ("O-0", "a"),
        ("O-0", "b"),
        ("N", "b"),
    )
    assert run(
        "order_status_transitions",
        batch_lines=batch_lines,
        stored_orders=orders("status", ("a",)),
    ) == [
        (None, "a", 2, 1, 1.0),
        ("a", None, 2, 1, 2 / 3),
        ("a", "b", 1, 1, 1 / 3),
    ]


def test_reassigned_order_is_attributed_to_first_country_of_new_customer(run):
    batch_lines = lines(
        "order_id customer_id customer_country total_amount",
        *[
            ("A", "C", "PL", 1.0),
            ("A", "D", "DE", 2.0),
            ("A", "D", "FR", 3.005),
            (None, "D", None, 9.0),
        ],
    )
    assert run("country_attribution_shift", batch_lines=batch_lines) == [
        ("DE", None, 1, 3.01)
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    spend_by_customer = {"A": 1.0, "B": 1.0, "C": 2.0, "D": 2.0, "E": 3.0}
    stored_orders = orders(
        "customer_id created_at total_amount status",
        *(
            (customer_id, NOON, spend, None)
            for customer_id, spend in spend_by_customer.items()
        ),
        ("E", utc("2025-07-01") - ONE_MICROSECOND, None, "paid"),
        ("A", utc("2025-07-01"), 9.0, "paid"),
        ("B", NOON, 9.0, "cancelled"),
    )
    assert run("customer_rfm_scores", stored_orders=stored_orders) == [
        ("A", 30, 1, 1.0, 1, 1, 1),
        ("B", 30, 1, 1.0, 1, 1, 1),
        ("C", 30, 1, 2.0, 1, 1, 3),
        ("D", 30, 1, 2.0, 1, 1, 3),
        ("E", 1, 2, 3.0, 5, 5, 5),
    ]


def test_cohort_retention_uses_calendar_months(run):
    new_year = utc("2025-01-01")
    rows = [
        ("A", new_year - ONE_MICROSECOND, 1.0),
        ("B", new_year - ONE_MICROSECOND, 2.0),
        ("A", new_year, None),
        ("C", new_year, 4.0),
    ]
    assert run(
        "cohort_retention",
        stored_orders=orders("customer_id created_at total_amount", *rows),
    ) == [
        (date(2024, 12, 1), 0, 2, 2, 1.0, 3.0),
        (date(2024, 12, 1), 1, 2, 1, 0.5, None),
        (date(2025, 1, 1), 0, 1, 1, 1.0, 4.0),
    ]


def test_customer_counts_as_returning_only_after_first_order_date(run):
    midnight = utc("2025-06-02")
    rows = [
        ("A", NOON),
        ("A", midnight - ONE_MICROSECOND),
        ("A", midnight),
        ("B", midnight),
        (None, midnight),
    ]
    assert run(
        "new_and_returning_by_day",
        stored_orders=orders("customer_id created_at", *rows),
    ) == [
        (date(2025, 6, 1), 1, 0, 0.0, 1),
        (date(2025, 6, 2), 1, 1, 0.5, 2),
    ]


def test_reorder_interval_is_zero_for_equal_timestamps(run):
    rows = [("A", NOON + timedelta(hours=hours)) for hours in (0, 0, 1, 3, 12)] + [
        ("B", NOON)
    ]
    stored_orders = orders("customer_id created_at", *rows)
    assert run("reorder_intervals", stored_orders=stored_orders) == [
        (None, 1, 4, 3.0, 1.0, 9.0)
    ]


def test_identity_resolution_is_transitive_and_ignores_placeholder_emails(run):
    emails = [
        " X@a.example",
        "x@a.example",
        "é@a.example",
        "É@a.example",
        *["none@unknown.example"] * 2,
    ]
    stored_customers = make_records("customer_id email", *zip("ABCDEF", emails))
    batch_lines = lines("customer_id email", ("B", "é@A.example"))
    assert run(
        "customer_identity_groups",
        stored_customers=stored_customers,
        batch_lines=batch_lines,
    ) == [
        *((customer_id, "A", 3) for customer_id in "ABC"),
        *((customer_id, customer_id, 1) for customer_id in "DEF"),
    ]


def test_sales_trend_uses_seven_day_window_and_resets_month_to_date(run):
    rows = [
        (utc("2025-05-31"), 4.0),
        (utc("2025-05-31"), None),
        (utc("2025-06-07"), 6.0),
    ]
    assert run(
        "daily_sales_trend", stored_orders=orders("created_at total_amount", *rows)
    ) == [
        (date(2025, 5, 31), 2, 4.0, 4.0, 4.0, 4.0, None),
        *((date(2025, 6, day), 0, 0.0, None, 4.0, 0.0, None) for day in range(1, 7)),
        (date(2025, 6, 7), 1, 6.0, 6.0, 6.0, 6.0, 1.5),
    ]


def test_anomaly_score_threshold_is_inclusive(run):
    baseline_and_latest_counts = [(3, 9), (15, 3), (3, 8), (15, 4)]
    timestamps = [
        (NOON + timedelta(weeks=week, hours=hour),)
        for hour, (baseline_count, latest_count) in enumerate(
            baseline_and_latest_counts
        )
        for week in range(5)
        for _ in range(latest_count if week == 4 else baseline_count)
    ]
    assert run(
        "hourly_volume_anomalies", stored_orders=orders("created_at", *timestamps)
    ) == [
        (NOON + timedelta(weeks=4), 9, 3.0, 3.0, "peak"),
        (NOON + timedelta(weeks=4, hours=1), 3, 15.0, -3.0, "drop"),
    ]


def test_sales_cube_distinguishes_totals_from_nulls_and_counts_distinct_customers(run):
    stored_orders = orders(
        "customer_id channel status total_amount",
        ("C", "web", "cancelled", 2.0),
        ("C", None, None, None),
    )
    by_channel = [(None, None, 1, 1, 0, None), ("web", None, 1, 1, 1, 2.0)]
    assert run(
        "sales_cube", stored_orders=stored_orders, stored_customers=[make_customer("C")]
    ) == [
        (grouping_id, None if grouping_id & 4 else "PL", *cell)
        for grouping_id in range(8)
        for cell in ([(None, None, 2, 1, 1, 2.0)] if grouping_id & 2 else by_channel)
    ]


def test_category_share_is_null_when_monthly_net_revenue_is_zero(run):
    stored_orders = orders(
        "created_at status",
        (NOON, "Cancelled"),
        (NOON, "cancelled"),
        (utc("2025-07-01"), "cancelled"),
    )
    rows = [("O-0", "a", 1.0), ("O-0", None, 3.0), ("O-1", "a", 5.0), ("O-2", "a", 7.0)]
    items = make_records("order_id category line_total", *rows)
    assert run(
        "net_category_revenue_by_month",
        stored_orders=stored_orders,
        stored_order_items=items,
    ) == [
        (date(2025, 6, 1), None, 1, 3.0, 0.0, 3.0, 0.75),
        (date(2025, 6, 1), "a", 2, 6.0, 5.0, 1.0, 0.25),
        (date(2025, 7, 1), "a", 1, 7.0, 7.0, 0.0, None),
    ]


def test_top_products_breaks_ties_by_ascending_product_id(run):
    items = make_records(
        "order_id product_id line_total",
        *(("O-0", product_id, 1.0) for product_id in "kjihgfedcbZ"),
        ("O-1", "k", 9.0),
    )
    stored_orders = orders("status", (None,), ("cancelled",))
    actual = run(
        "top_products_by_country", stored_orders=stored_orders, stored_order_items=items
    )
    assert actual == [
        (None, rank, product_id, None, 1.0, 0, 1)
        for rank, product_id in enumerate("Zbcdefghij", 1)
    ]


def test_age_bands_include_both_bounds(run):
    ages = [17, 18, 29, 30, 75, 76]
    actual = run(
        "category_mix_by_audience",
        stored_customers=make_records(
            "customer_id age", *((str(age), age) for age in ages)
        ),
        stored_orders=orders("customer_id", *((str(age),) for age in ages)),
        stored_order_items=[
            make_item(category=category) | {"order_id": f"O-{n}"}
            for n, category in enumerate("aaaaab")
        ],
    )
    assert [row[2:] for row in actual] == [
        ("18-29", "a", 2, 20.0, 1.0),
        ("30-44", "a", 1, 10.0, 1.0),
        ("60-75", "a", 1, 10.0, 1.0),
        ("unknown", "a", 1, 10.0, 0.5),
        ("unknown", "b", 1, 10.0, 0.5),
    ]


def test_product_is_class_b_when_preceding_cumulative_share_is_exactly_80_percent(run):
    revenue_by_product = {"a": 80.0, "b": 15.0, "c": 5.0, "d": -50.0}
    items = make_records(
        "order_id product_id line_total",
        *(("O", *entry) for entry in revenue_by_product.items()),
    )
    assert run(
        "product_abc_classes",
        stored_order_items=items,
        product_catalog=[make_item("e")],
    ) == [
        ("a", 1, 80.0, 0.8, "A"),
        ("b", 1, 15.0, 0.95, "B"),
        ("c", 1, 5.0, 1.0, "C"),
        ("d", 1, -50.0, None, "none"),
        ("e", 0, 0.0, None, "none"),
    ]


def test_elasticity_is_minus_two_when_price_halves_and_quantity_quadruples(run):
    items = [
        make_item("A", 1, 10.0),
        make_item("A", 4, 5.0),
        make_item("A", 0, 1.0),
        make_item("B", 1, 3.3),
        make_item("B", 2, 3.3),
    ]
    catalog = [make_item(product_id, category=product_id) for product_id in "AB"]
    elastic_row, constant_price_row = run(
        "price_elasticity", stored_order_items=items, product_catalog=catalog
    )
    assert elastic_row == pytest.approx(("A", 2, -2, 0, 1)) and constant_price_row == (
        "B",
        2,
        None,
        None,
        None,
    )


def test_product_pairs_require_minimum_support_of_five_baskets(run):
    baskets = ["abc"] * 4 + ["ab", "a", "a", "a", "d", "d"]
    items = [
        {"order_id": str(n), "product_id": product_id}
        for n, basket in enumerate(baskets)
        for product_id in basket
    ]
    assert run("product_pairs", stored_order_items=items) == [
        ("a", "b", 5, 8, 5, 0.625, 1.0, 1.25)
    ]
