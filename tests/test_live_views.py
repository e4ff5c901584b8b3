"""Test each live view's output after every micro-batch. The job restarts after each ``send``."""

import random
from collections import Counter

import pytest

from orderflow.schema import ENVELOPE
from orderflow.sources.shop import CATALOG
from orderflow.sources.store import TableStore
from orderflow.streaming.alerts import PriceAlerts
from orderflow.streaming.charts import CategoryRevenue, CountryOrders, HourlyOrders
from orderflow.streaming.hot_keys import COUNTERS, HotKeys
from orderflow.streaming.payments import PaymentMatching
from orderflow.streaming.sessions import SESSIONS, CustomerSessions
from orderflow.streaming.trending import WINDOW_COUNTS, TrendingProducts
from tests.builders import (
    Topic,
    make_customer,
    make_df,
    make_item,
    make_message,
    order,
    utc,
)
from tests.compare import collect_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def send(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    return lambda job, *messages: collect_sorted_tuples(
        job.catch_up(topic.send(*messages)).result()
    )


def timestamp_at(time: str) -> str:
    return f"2025-07-01T{time}"


def test_hourly_orders_rebuckets_updated_orders_and_ignores_stale_updates(store, send):
    job = HourlyOrders(store)
    hour_8 = utc(timestamp_at("08:00"))
    hour_10 = utc(timestamp_at("10:00"))
    assert send(
        job,
        make_message(1, order("O-1")),
        make_message(2, order("O-2", total_amount=None)),
    ) == [(hour_10, 2, 0, 10.0)]
    update = make_message(
        3, order("O-1", created_at=timestamp_at("08:59:59"), status="cancelled")
    )
    assert send(job, update, make_message(0, order("O-2"))) == [
        (hour_8, 1, 1, 10.0),
        (hour_10, 1, 0, None),
    ]
    assert send(job, update, make_message(4, order("O-2", created_at=None))) == [
        (hour_8, 1, 1, 10.0)
    ]


def test_line_upsert_retracts_old_revenue_and_keeps_omitted_lines(store, send):
    job = CategoryRevenue(store)
    assert send(job, make_message(0, "not an order")) == []
    original = make_message(
        1, order(items=[make_item("P-1"), make_item("P-2", category="Toys")])
    )
    assert send(job, original) == [("Kitchen", 1, 10.0), ("Toys", 1, 10.0)]
    update = make_message(2, order(items=[make_item("P-1", 3, category=None)]))
    assert send(job, original, update) == [(None, 1, 30.0), ("Toys", 1, 10.0)]


def test_country_orders_handles_country_changes_and_reassigned_orders(store, send):
    job = CountryOrders(store)
    assert send(job, make_message(1, order("O-1")), make_message(2, order("O-2"))) == [
        ("PL", 2, 1)
    ]
    assert send(
        job, make_message(3, order("O-3", customer=make_customer(country=None)))
    ) == [(None, 3, 1)]
    reassigned_order = order("O-1", customer=make_customer("C-2", country="DE"))
    late_order = order("O-0", customer=make_customer(country="FR"))
    assert send(
        job, make_message(4, reassigned_order), make_message(0, late_order)
    ) == [(None, 3, 1), ("DE", 1, 1)]


def test_late_order_merges_sessions_and_duplicate_order_counts_once(store, send):
    job = CustomerSessions(store)
    times_by_order = {"O-1": ["10:00:00", "11:00:00"], "O-2": ["11:30:00.000001"]}
    orders = [
        order(order_id, created_at=timestamp_at(time))
        for order_id, times in times_by_order.items()
        for time in times
    ]
    sessions = send(
        job, *(make_message(offset, payload) for offset, payload in enumerate(orders))
    )
    assert [session[3] for session in sessions] == [1, 1, 1]
    assert send(
        job, make_message(9, order("O-3", created_at=timestamp_at("10:30:00")))
    ) == [
        ("C-1", utc(timestamp_at("10:00")), utc(timestamp_at("11:00")), 2),
        sessions[2],
    ]


def test_batch_rewrites_only_affected_sessions_and_window_counts(spark, tmp_path):
    days = [f"2025-06-{day:02d}T10:00:00" for day in range(1, 31)]
    basket = [make_item(f"P-{n}") for n in range(20)]
    history = [
        make_message(n, order(f"O-{n}", created_at=day, items=basket))
        for n, day in enumerate(days)
    ]
    for view_cls, table, expected_count in (
        (CustomerSessions, SESSIONS, 1),
        (TrendingProducts, WINDOW_COUNTS, 4),
    ):
        job = view_cls(TableStore(spark, str(tmp_path / table.name)))
        for batch_id, batch in enumerate(
            [history, [make_message(99, order("O-99", created_at=days[9]))]]
        ):
            job.commit(job.prepare(make_df(spark, batch, ENVELOPE)), batch_id)
        assert job.store.snapshot().n_written[table.name] == expected_count


def test_open_order_becomes_overdue_and_late_arriving_payment_settles_it(store, send):
    job = PaymentMatching(store)
    placed_at = utc(timestamp_at("12:00"))
    due_at = "2025-07-02T12:00:00"
    other_order = order("O-2", status="paid")
    assert send(
        job, make_message(0, order("O-1")), make_message(1, other_order, due_at)
    ) == [("O-1", placed_at, "open", None)]
    assert send(job, make_message(2, other_order, f"{due_at}.000001")) == [
        ("O-1", placed_at, "overdue", None)
    ]
    assert send(job, make_message(3, order("O-1", status="paid"), due_at)) == [
        ("O-1", placed_at, "paid", utc(due_at))
    ]


def test_trending_products_deduplicates_orders_per_window(store, send):
    job = TrendingProducts(store, size=1)
    window_starts = [
        utc("2025-06-30T12:00"),
        utc("2025-06-30T18:00"),
        utc(timestamp_at("00:00")),
        utc(timestamp_at("06:00")),
        utc(timestamp_at("12:00")),
    ]
    items = [make_item("P-2"), make_item("P-1"), make_item("P-2")]
    assert send(job, make_message(0, order("O-1", items=items))) == [
        (start, 1, "P-1", 1) for start in window_starts[:4]
    ]
    resent_order = order("O-1", created_at=timestamp_at("12:00:00"), items=items)
    other_order = order("O-2", items=[make_item("P-2")])
    top_products = send(
        job, make_message(1, resent_order), make_message(2, other_order)
    )
    assert top_products == [
        *((start, 1, "P-2", 2) for start in window_starts[:4]),
        (window_starts[4], 1, "P-1", 1),
    ]


def test_each_alert_is_written_once(spark, store, send):
    job = PriceAlerts(
        store, make_df(spark, [make_item("P-1", unit_price=10.0)], CATALOG)
    )
    items = [
        make_item("P-9"),
        make_item() | {"quantity": None},
        *(make_item(unit_price=price) for price in (10.01, 4.99, 5.0)),
    ]
    anomalous_message = make_message(
        0, order(items=[*items, make_item() | {"line_total": 9.0}])
    )
    alerts = send(job, anomalous_message, anomalous_message)
    alert_types = [alert[5] for alert in alerts]
    assert alert_types == [
        "unknown_product",
        "missing_value",
        "above_list",
        "below_half",
        "wrong_total",
    ]
    assert send(job, anomalous_message, make_message(1, order())) == alerts


def test_hot_key_counts_stay_within_error_bound_at_low_capacity(spark, store, tmp_path):
    rng = random.Random(3)
    topic = Topic(spark, tmp_path / "topic")
    job = HotKeys(store, capacity=19)
    exact_counts = Counter()
    for hot_key in ("C-1", "C-2", None):
        customer_ids = [
            hot_key if hot_key and rng.random() < 0.4 else f"C-{rng.randrange(150)}"
            for _ in range(300)
        ]
        exact_counts.update(customer_ids)
        job.catch_up(
            topic.send(
                *(
                    make_message(0, order(customer=make_customer(customer_id)))
                    for customer_id in customer_ids
                )
            )
        )
        assert store.read_table(COUNTERS).filter("key_kind = 'customer'").count() <= 20
    reported = {
        key: (n, n_total)
        for kind, key, n, n_total in collect_sorted_tuples(job.result(min_share=0.1))
        if kind == "customer"
    }
    assert reported.keys() == {"C-1", "C-2"}
    assert all(
        exact_counts[key] - 900 / 20 <= n <= exact_counts[key] and n_total == 900
        for key, (n, n_total) in reported.items()
    )
    with pytest.raises(ValueError, match="can miss"):
        job.result(min_share=0.05)
