"""Heavy-hitter detection for the customer and product keys in the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from orderflow.functions.columns import coalesce_zero
from orderflow.operators.ordered import top_per_group
from orderflow.operators.parse import accepted_orders
from orderflow.schema import LONG, STRING, Table, struct_of
from orderflow.sources.store import TableStore, Transaction
from orderflow.streaming.job import StreamJob
from orderflow.streaming.tallies import add_up

# The row with a null ``key_id`` holds the exact total count for its ``key_kind``.
COUNTERS = Table("key_counters", struct_of(key_kind=STRING, key_id=STRING, n=LONG))


class HotKeys(StreamJob):
    """Tracks frequent keys with ``capacity`` counters per key kind, regardless of key cardinality.

    Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): add the
    batch's counts, then subtract the largest evicted count from the remaining counters.
    A counter never overestimates, and underestimates by at most the total divided by ``capacity + 1``.
    Messages are not deduplicated, since redeliveries also contribute to traffic.
    """

    def __init__(self, store: TableStore, capacity: int = 500):
        super().__init__(store)
        self.capacity = capacity

    def prepare(self, messages: DataFrame) -> DataFrame:
        stack_expr = "stack(2, 'customer', array(customer.customer_id), 'product', items.product_id) AS (key_kind, ids)"
        ids_by_kind = accepted_orders(messages, fields=[]).selectExpr(stack_expr)
        return ids_by_kind.select("key_kind", explode("ids").alias("key_id"))

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        keys = ["key_kind", "key_id"]
        batch_counts = batch.groupingSets([keys, ["key_kind"]], *keys).agg(
            count("*").alias("n")
        )
        merged = add_up(transaction.read(COUNTERS), batch_counts, keys, "n")
        is_total, n = col("key_id").isNull(), col("n")
        cutoff_rank = self.capacity + 2
        top_counts = top_per_group(
            merged, ["key_kind"], [is_total.desc(), n.desc()], cutoff_rank
        )
        cutoff_count = F.max(when(col("place") == cutoff_rank, n)).over(
            Window.partitionBy("key_kind")
        )
        decremented = top_counts.withColumn(
            "n", when(is_total, n).otherwise(n - coalesce_zero(cutoff_count))
        )
        transaction.replace(COUNTERS, decremented.filter(n > 0))

    def result(self, min_share: float = 0.01) -> DataFrame:
        """Return all keys with at least ``min_share`` of their kind's traffic, plus any within the error bound."""
        error_bound = 1 / (self.capacity + 1)
        if min_share <= error_bound:
            raise ValueError(
                f"a capacity of {self.capacity} can miss keys with a share of {min_share}"
            )
        is_total = col("key_id").isNull()
        n_total = F.max(when(is_total, col("n"))).over(Window.partitionBy("key_kind"))
        counters = self.store.read_table(COUNTERS).withColumn("n_total", n_total)
        is_hot = ~is_total & (col("n") >= col("n_total") * (min_share - error_bound))
        return counters.filter(is_hot).withColumnRenamed("n", "n_estimated")
