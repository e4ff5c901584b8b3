"""Sessionize each customer's orders, with a default inactivity gap of 30 minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from orderflow.functions.utc import MINUTE, micros_between, period_number
from orderflow.operators.joins import union_all
from orderflow.operators.parse import accepted_orders
from orderflow.schema import LONG, STRING, TIMESTAMP, Table, struct_of
from orderflow.sources.scratch import CountedFrame, cached
from orderflow.sources.store import TableStore, Transaction
from orderflow.streaming.job import StreamJob

_SPAN = struct_of(customer_id=STRING, cell=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP)

ORDER_CELLS = Table(
    "order_cells",
    struct_of(_SPAN, order_id=STRING),
    found_by=("order_id", "customer_id"),
)
# A session is keyed by its first cell. A session merged into an earlier one remains as a tombstone with no orders.
SESSIONS = Table(
    "customer_sessions",
    struct_of(
        _SPAN,
        n_orders=LONG,
        parts=ArrayType(struct_of(earlier_cell=LONG, n_orders=LONG)),
    ),
    keys=("customer_id", "cell"),
    found_by=("customer_id",),
)


class CustomerSessions(StreamJob):
    """Maintains customer sessions incrementally. A late order can extend a session or merge two.

    Time is bucketed into cells of ``gap`` microseconds, so a cell is never split between sessions
    and only its first and last order times are needed. With the default gap, even the busiest
    customer has at most 48 cells a day rather than millions of events. The gap must not change
    for an existing store.

    An order re-sent with a new timestamp can appear in several cells but counts once per session.
    ``parts`` therefore holds order counts by ``earlier_cell``, the preceding cell of the same order.
    This is enough to merge sessions, so a batch rewrites only those within the gap of its orders.
    """

    def __init__(self, store: TableStore, gap: int = 30 * MINUTE):
        super().__init__(store)
        self.gap = gap

    def prepare(self, messages: DataFrame) -> DataFrame:
        events = accepted_orders(messages, ["created_at"]).select(
            "customer.customer_id", "order_id", "created_at"
        )
        return events.withColumn("cell", period_number("created_at", self.gap))

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        spans = (
            batch.filter(col("created_at").isNotNull())
            .groupBy("customer_id", "order_id", "cell")
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
            )
        )
        appended = transaction.append(ORDER_CELLS, spans)
        deltas = _cell_deltas(
            transaction.before.read_touched(ORDER_CELLS, appended), appended.rows
        )
        net_deltas = deltas.groupBy("customer_id", "cell", "earlier_cell").agg(
            *_span_bounds(), _order_count()
        )
        with cached(net_deltas) as cells:
            affected = self._within_reach(transaction, cells)
            existing_spans = affected.select(
                *_SPAN.names, col("cell").alias("former_cell"), inline("parts")
            )
            transaction.supersede(
                SESSIONS, _sessionize(union_all([existing_spans, cells.rows]), self.gap)
            )

    def result(self) -> DataFrame:
        sessions = self.store.read_table(SESSIONS).filter("n_orders > 0")
        return sessions.selectExpr(
            "customer_id",
            "first_at AS session_start",
            "last_at AS session_end",
            "n_orders",
        )

    def _within_reach(self, transaction: Transaction, cells: CountedFrame) -> DataFrame:
        """Return the sessions within the gap of these cells. Sessions only grow, so pruning by time is safe."""
        ranges = cells.rows.select(
            col("customer_id").alias("owner"),
            (unix_micros("first_at") - self.gap).alias("since"),
            (unix_micros("last_at") + self.gap).alias("until"),
        )
        start, end = (
            lit(micros).cast("long")
            for micros in ranges.agg(F.min("since"), F.max("until")).first()
        )
        sessions = transaction.read_touched(
            SESSIONS, cells, _overlaps(start, end)
        ).filter("n_orders > 0")
        return sessions.join(
            ranges,
            (col("customer_id") == col("owner")) & _overlaps("since", "until"),
            "left_semi",
        )


def _overlaps(start: Column | str, end: Column | str) -> Column:
    return (col("last_at") >= timestamp_micros(start)) & (
        col("first_at") <= timestamp_micros(end)
    )


def _order_count() -> Column:
    return F.sum("n_orders").alias("n_orders")


def _span_bounds() -> tuple[Column, Column]:
    return F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")


def _cell_deltas(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Return per-cell deltas that retract the ``existing`` order counts and add the counts recomputed with ``new``."""
    flagged = existing.withColumn("was_known", lit(True)).unionByName(
        new.withColumn("was_known", lit(False))
    )
    was_known = bool_or("was_known").alias("was_known")
    cells = flagged.groupBy("customer_id", "order_id", "cell").agg(
        *_span_bounds(), was_known
    )
    window = (
        Window.partitionBy("customer_id", "order_id")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_cell = cells.withColumns(
        {
            "earlier_now": F.max("cell").over(window),
            "earlier_then": F.max(when(col("was_known"), col("cell"))).over(window),
        }
    )
    stack_expr = "stack(2, earlier_now, 1, earlier_then, IF(was_known, -1, 0)) AS (earlier_cell, n_orders)"
    return with_previous_cell.selectExpr(*_SPAN.names, stack_expr).filter(
        "n_orders != 0"
    )


def _sessionize(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each customer's spans that are at most ``gap`` apart, and count distinct orders per session.

    A ``former_cell`` that no longer starts a session is returned as a tombstone with no orders.
    """
    window = Window.partitionBy("customer_id").orderBy("first_at", "earlier_cell")
    idle_time = micros_between(
        F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_at",
    )
    flagged = spans.withColumn("opens", coalesce(idle_time > gap, lit(True)))
    with_session_key = flagged.withColumn(
        "first_cell", F.max(when(col("opens"), col("cell"))).over(window)
    )
    sessions = (
        with_session_key.withColumn(
            "n_orders", expr("IF(earlier_cell >= first_cell, 0, n_orders)")
        )
        .groupBy("customer_id", "first_cell", "earlier_cell")
        .agg(
            *_span_bounds(),
            _order_count(),
            collect_set("former_cell").alias("former_cells"),
        )
        .groupBy("customer_id", "first_cell")
        .agg(
            *_span_bounds(),
            _order_count(),
            expr(
                "collect_list(IF(n_orders = 0, NULL, struct(earlier_cell, n_orders))) AS parts"
            ),
            expr(
                "array_union(array(first_cell), flatten(collect_list(former_cells))) AS cells"
            ),
        )
    )
    null_if_merged = {
        name: expr(f"IF(cell = first_cell, {name}, NULL)")
        for name in ("n_orders", "parts")
    }
    return sessions.withColumn("cell", explode("cells")).withColumns(null_if_merged)
