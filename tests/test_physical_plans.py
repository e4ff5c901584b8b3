"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from orderflow.functions.versions import commit_version
from orderflow.operators.parse import accepted_orders
from orderflow.operators.upsert import changes_from_documents, upsert, with_line_version
from orderflow.plans import dashboard, reports
from orderflow.schema import ENVELOPE, ORDER_ITEMS, ORDERS, SHOP_TABLES, VERSION
from orderflow.sources.scratch import CountedFrame
from orderflow.sources.shop import ShopData
from orderflow.sources.store import TableStore
from orderflow.streaming.payments import PaymentMatching
from orderflow.streaming.sessions import CustomerSessions
from tests.builders import make_df, make_message, order


def test_messages_are_parsed_once_without_python_udfs(spark, small_shop, explain):
    plan = explain(
        changes_from_documents(accepted_orders(ShopData(spark, small_shop).messages))[
            ORDER_ITEMS
        ]
    )
    assert plan.count("from_json(StructField(order_id") == 1
    assert "Python" not in plan


def test_old_versions_are_dropped_before_the_shuffle(spark, small_shop, explain):
    plan = explain(
        changes_from_documents(accepted_orders(ShopData(spark, small_shop).messages))[
            ORDERS
        ]
    )
    assert (
        "row_number(), 1, Partial"
        in plan.partition("Exchange hashpartitioning(order_id")[2]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_shop, explain):
    plan = explain(dashboard.average_order_value(spark, small_shop))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "ReadSchema: struct<created_at:timestamp,total_amount:double>" in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (dashboard.revenue_by_category, 1),
        (dashboard.orders_by_country, 3),
        (reports.sales_cube, 5),
    ],
)
def test_partitionings_are_reused(
    spark, small_shop, as_if_large, explain, query, n_shuffles
):
    plan = explain(query(spark, small_shop))
    assert plan.count("Exchange") == n_shuffles and "Broadcast" not in plan


def test_merge_on_read_with_few_changes_does_not_shuffle_base_table(
    spark, small_shop, tmp_path, explain
):
    shop = ShopData(spark, small_shop)
    store = TableStore(spark, str(tmp_path)).seed(shop.table_paths)
    changes_df = shop.orders.limit(3)
    store.commit_batch({ORDERS: changes_df.withColumn(VERSION, commit_version(1))}, 0)
    plan_above_scan = explain(store.read_table(ORDERS)).partition(
        "stored_orders.parquet"
    )[0]
    assert (
        "LeftAnti, BuildRight" in plan_above_scan and "Exchange" not in plan_above_scan
    )


@pytest.mark.parametrize("table", SHOP_TABLES, ids=lambda table: table.name)
def test_upsert_scans_stored_table_once_without_broadcast(
    spark, small_shop, as_if_large, explain, table
):
    shop = ShopData(spark, small_shop)
    plan = explain(
        upsert(shop.stored(table), with_line_version(shop.batch_lines), table)
    )
    assert plan.count(f"stored_{table.name}.parquet") == 1 and "Broadcast" not in plan


def test_state_reads_honour_the_broadcast_threshold(
    spark, small_shop, tmp_path, as_if_large, explain
):
    shop = ShopData(spark, small_shop)
    store = TableStore(spark, str(tmp_path)).seed(shop.table_paths)
    store.commit_batch(
        {ORDERS: shop.orders.limit(3).withColumn(VERSION, commit_version(1))}, 0
    )
    matched_df = store.snapshot().read_touched(
        ORDERS, CountedFrame.of(shop.orders.limit(3))
    )
    assert "Broadcast" not in explain(matched_df) + explain(store.read_table(ORDERS))


def test_rows_scanned_for_small_batch_stay_constant_as_table_grows(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    store = TableStore(spark, str(tmp_path))
    table = ORDERS.narrowed("order_ids")
    batch = CountedFrame.of(
        make_df(spark, [("O-0000005",), ("O-0070000",), ("O-9999999",)], table.schema)
    )

    def commit_and_count_scanned_rows(n_orders: int, batch_id: int) -> int:
        ids_df = spark.range(100_000 * batch_id, n_orders).selectExpr(
            "format_string('O-%07d', id) AS order_id"
        )
        store.commit_batch(
            {
                table: ids_df.repartition(1).withColumn(
                    VERSION, commit_version(batch_id)
                )
            },
            batch_id,
        )
        matched_df = store.snapshot().read_touched(table, batch)
        assert len(matched_df.collect()) == 2
        return (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert (
        commit_and_count_scanned_rows(100_000, 0)
        == commit_and_count_scanned_rows(1_000_000, 1)
        < 50_000
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (PaymentMatching, ["order_id,O-7", "msg_time,2025"]),
        (CustomerSessions, ["order_id,O-7", "last_at,2025"]),
    ],
)
def test_key_and_time_filters_are_pushed_down_to_state_scans(
    spark, tmp_path, explain, write_plans, job, pushed
):
    job_instance = job(TableStore(spark, str(tmp_path)))
    batches = [
        [make_message(n, order(f"O-{n}")) for n in range(200)],
        [make_message(200, order("O-7"), "2025-07-01T13:00")],
    ]
    for batch_id, batch in enumerate(batches):
        job_instance.commit(
            job_instance.prepare(make_df(spark, batch, ENVELOPE)), batch_id
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[[^\]]*", write_plans[-1]))
    assert all(f"GreaterThanOrEqual({bound}" in pushed_filters for bound in pushed)
