"""Top-N products by order count in each sliding window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, expr, timestamp_micros

from orderflow.functions.utc import HOUR, period_number
from orderflow.operators.joins import union_all
from orderflow.operators.ordered import top_per_group
from orderflow.operators.parse import accepted_orders
from orderflow.schema import INT, LONG, STRING, TIMESTAMP, Table, struct_of
from orderflow.sources.store import TableStore, Transaction
from orderflow.streaming.job import StreamJob
from orderflow.streaming.tallies import touched_totals

PRODUCT_OCCURRENCES = Table(
    "listings",
    struct_of(order_id=STRING, product_id=STRING, slide_no=LONG),
    found_by=("order_id", "product_id"),
)
WINDOW_COUNTS = Table(
    "window_counts",
    struct_of(window_start=TIMESTAMP, product_id=STRING, n_orders=LONG),
    keys=("window_start", "product_id"),
)
TRENDING = Table(
    "trending_products",
    struct_of(window_start=TIMESTAMP, place=INT, product_id=STRING, n_orders=LONG),
    keys=("window_start",),
    grouped=True,
)


class TrendingProducts(StreamJob):
    """Maintains the top ``size`` products by distinct order count in sliding windows over creation time.

    A window starts every ``slide`` microseconds and spans ``n_slides`` slides (one day by default).
    Neither setting may change for an existing store. An order counts once per window and product,
    even if it is re-sent. Counts never decrease, so a batch only ranks the products whose counts
    increased against the previous top products of their windows.
    """

    def __init__(
        self, store: TableStore, size: int = 5, slide: int = 6 * HOUR, n_slides: int = 4
    ):
        super().__init__(store)
        self.size = size
        self.slide = slide
        self.n_slides = n_slides

    def prepare(self, messages: DataFrame) -> DataFrame:
        slide_no = period_number("created_at", self.slide).alias("slide_no")
        orders = accepted_orders(messages, ["created_at"])
        return orders.select(
            "order_id", explode("items.product_id").alias("product_id"), slide_no
        )

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        appended = transaction.append(
            PRODUCT_OCCURRENCES, batch.filter(col("slide_no").isNotNull()).distinct()
        )
        deltas = self._gains(
            transaction.before.read_touched(PRODUCT_OCCURRENCES, appended),
            appended.rows,
        )
        with touched_totals(transaction, WINDOW_COUNTS, deltas) as totals:
            updated_counts = transaction.supersede(WINDOW_COUNTS, totals)
        candidates = union_all(
            [updated_counts.rows, transaction.read_touched(TRENDING, updated_counts)]
        )
        counts = candidates.groupBy(*WINDOW_COUNTS.keys).agg(
            F.max("n_orders").alias("n_orders")
        )
        top_products = top_per_group(
            counts, ["window_start"], [desc("n_orders"), asc("product_id")], self.size
        )
        transaction.supersede(TRENDING, top_products)

    def result(self) -> DataFrame:
        return self.store.read_table(TRENDING)

    def _window_start(self) -> Column:
        return timestamp_micros(col("first_slide") * self.slide).alias("window_start")

    def _gains(self, existing: DataFrame, new: DataFrame) -> DataFrame:
        """Count the orders per window and product that appear in ``new`` but not in ``existing``.

        The set of slides collected per order is bounded by the time range, and almost always has one element.
        """

        def windows_sql(column: str) -> str:
            return f"flatten(transform(collect_set({column}), last -> sequence(last - {self.n_slides - 1}, last)))"

        return (
            union_all(
                [
                    existing.withColumnRenamed("slide_no", "known"),
                    new.withColumnRenamed("slide_no", "new"),
                ]
            )
            .groupBy("order_id", "product_id")
            .agg(
                expr(
                    f"array_except({windows_sql('new')}, {windows_sql('known')}) AS entered"
                )
            )
            .select("product_id", explode("entered").alias("first_slide"))
            .groupBy(self._window_start(), "product_id")
            .agg(count("*").alias("n_orders"))
        )
