"""Test that the monthly revenue report keeps per-task memory bounded."""

import re

from orderflow.analytics.sales import net_category_revenue_by_month


def test_shuffle_partitions_scale_with_order_count(spark, explain):
    def get_partition_counts(n_orders: int) -> list[int]:
        ids = spark.range(n_orders).selectExpr("string(id) AS order_id", "id")
        orders = ids.selectExpr(
            "order_id", "timestamp_seconds(id) AS created_at", "'paid' AS status"
        )
        items = ids.selectExpr(
            "order_id", "string(id % 7) AS category", "1D AS line_total"
        )
        plan = explain(net_category_revenue_by_month(orders, items))
        assert "Broadcast" not in plan
        return [
            int(n)
            for n in re.findall(r"hashpartitioning\([^)]*order_id[^)]*, (\d+)\)", plan)
        ]

    min_partitions = spark.sparkContext.defaultParallelism
    assert get_partition_counts(15_000_000) == [max(41, min_partitions)] * 2
    assert get_partition_counts(150_000_000) == [max(401, min_partitions)] * 2
