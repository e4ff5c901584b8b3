"""Test message ingestion into tables and metrics, using a dataset small enough to verify by hand."""

from datetime import date

import pytest
from orderflow.jobs.compaction import compact_messages
from orderflow.operators.parse import accepted_orders
from orderflow.operators.upsert import changes_from_documents
from orderflow.schema import (
    CUSTOMERS,
    ENVELOPE,
    ORDER_ITEMS,
    ORDERS,
    QUARANTINE,
    SHOP_TABLES,
)
from orderflow.sources.scratch import checkpoint
from orderflow.sources.shop import ShopData
from orderflow.sources.store import TableStore
from tests.builders import Topic, make_customer, make_item, make_message, order, utc
from tests.compare import assert_same_rows, collect_sorted_tuples

DAY = date(2025, 7, 1)
KETTLE = make_item("P-1", 1, 40.0)
TWO_KITES = make_item("P-2", 2, 5.25, "Toys")
FIRST_BATCH = [
    make_message(0, order("O-1", items=[KETTLE, TWO_KITES], total_amount=50.5)),
    make_message(
        1,
        order(
            "O-2",
            customer=make_customer("C-2", country="UK"),
            items=[TWO_KITES, make_item("P-2", 3, 5.25, "Toys")],
        ),
    ),
    make_message(2, order("O-3", customer=make_customer("C-3"), items=[])),
]
SECOND_BATCH = [
    make_message(3, '{"order_id": "O-'),
    make_message(
        4,
        order(
            status="paid",
            customer=make_customer(country="DE"),
            items=[make_item("P-1", 2, 40.0)],
            total_amount=80,
        ),
    ),
]
THIRD_BATCH = [
    make_message(
        5,
        order(
            "O-4",
            created_at="2025-07-01T01:30:00+02:00",
            customer=make_customer(country="ES", email=None),
        ),
    ),
    *FIRST_BATCH,
]


def assert_final_tables(state):
    assert collect_sorted_tuples(
        state.read(CUSTOMERS).select("customer_id", "email", "country")
    ) == [
        ("C-1", None, "ES"),
        ("C-2", "ida@shop.example", "UK"),
    ]
    assert collect_sorted_tuples(
        state.read(ORDERS).select("order_id", "status", "total_amount")
    ) == [
        ("O-1", "paid", 80.0),
        ("O-2", "placed", 10.0),
        ("O-4", "placed", 10.0),
    ]
    assert collect_sorted_tuples(
        state.read(ORDER_ITEMS).select("order_id", "product_id", "quantity")
    ) == [
        ("O-1", "P-1", 2),
        ("O-1", "P-2", 2),
        ("O-2", "P-2", 3),
        ("O-4", "P-1", 1),
    ]
    assert collect_sorted_tuples(
        state.read(QUARANTINE).select("msg_offset", "reason", "payload")
    ) == [
        (2, "no_items", FIRST_BATCH[2]["payload"]),
        (3, "malformed_json", SECOND_BATCH[0]["payload"]),
    ]


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path / "topic")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_compaction_is_idempotent_and_rebuilds_same_tables(spark, odd_shop):
    messages = ShopData(spark, odd_shop).messages
    compacted = checkpoint(compact_messages(messages).select(*ENVELOPE.names))
    assert compacted.exceptAll(messages).isEmpty()
    assert (
        compact_messages(compacted).count()
        == compacted.count()
        < messages.distinct().count()
    )
    rebuilt, original = (
        changes_from_documents(accepted_orders(df)) for df in (compacted, messages)
    )
    for table in SHOP_TABLES:
        assert_same_rows(rebuilt[table], original[table])
