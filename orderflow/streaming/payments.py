"""Match placed orders to their payment or cancellation events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from orderflow.functions.utc import DAY, micros_between
from orderflow.operators.joins import union_all
from orderflow.operators.parse import accepted_orders, distinct_messages
from orderflow.schema import (
    CANCELLED,
    LONG,
    PAID,
    PLACED,
    POSITION,
    MESSAGE_METADATA,
    STRING,
    TIMESTAMP,
    Table,
    struct_of,
)
from orderflow.sources.scratch import cached
from orderflow.sources.store import TableStore, Transaction
from orderflow.streaming.job import StreamJob

STATUS_EVENTS = Table(
    "status_events",
    struct_of(MESSAGE_METADATA, order_id=STRING, status=STRING),
    found_by=("order_id",),
)
CLOCK = Table("clock", struct_of(micros=LONG, former_micros=LONG))
SETTLEMENTS = Table(
    "settlements",
    struct_of(
        order_id=STRING, placed_at=TIMESTAMP, outcome=STRING, settled_at=TIMESTAMP
    ),
    keys=("order_id",),
)


class PaymentMatching(StreamJob):
    """Tracks the outcome of every placed order: ``paid``, ``cancelled``, ``open`` or ``overdue``.

    An order is settled by its first payment or cancellation within ``term`` microseconds of being
    placed. Otherwise it becomes overdue once the event-time clock (the maximum message time) passes
    that deadline. Each batch recomputes its own orders and those that expire as the clock advances.
    Late messages are processed normally, so an overdue order can still become paid.
    """

    def __init__(self, store: TableStore, term: int = DAY):
        super().__init__(store)
        self.term = term

    def prepare(self, messages: DataFrame) -> DataFrame:
        return accepted_orders(messages, ["status"]).select(*STATUS_EVENTS.columns)

    def apply(self, batch: DataFrame, transaction: Transaction) -> None:
        new_events = transaction.append(STATUS_EVENTS, distinct_messages(batch)).rows
        previous_clock, clock = _advance_clock(transaction, new_events)
        is_newly_expired = self._is_past_term("msg_time", clock) & ~self._is_past_term(
            "msg_time", previous_clock
        )
        expired = transaction.before.read(STATUS_EVENTS).filter(
            (col("status") == PLACED) & is_newly_expired
        )
        affected_ids = new_events.select("order_id").unionByName(
            expired.select("order_id")
        )
        with cached(affected_ids) as cached_ids:
            events = transaction.read_touched(STATUS_EVENTS, cached_ids)
            with cached(events):
                transaction.supersede(SETTLEMENTS, self._settle(events, clock))

    def result(self) -> DataFrame:
        return self.store.read_table(SETTLEMENTS)

    def _is_past_term(self, placed_at_col: str, clock: int | None) -> Column:
        """Check whether the payment term has expired. Comparing the raw column to a constant allows data skipping."""
        return col(placed_at_col) < timestamp_micros(
            lit(clock).cast("long") - self.term
        )

    def _settle(self, events: DataFrame, clock: int | None) -> DataFrame:
        status = col("status")
        placements = (
            events.filter(status == PLACED)
            .groupBy("order_id")
            .agg(F.min("msg_time").alias("placed_at"))
        )
        is_settlement = status.isin(PAID, CANCELLED) & micros_between(
            "placed_at", "msg_time"
        ).between(0, self.term)
        matched = (
            events.join(placements, "order_id")
            .groupBy("order_id", "placed_at")
            .agg(
                F.min(
                    when(is_settlement, struct("msg_time", *POSITION, "status"))
                ).alias("settlement")
            )
        )
        unsettled_outcome = when(
            self._is_past_term("placed_at", clock), "overdue"
        ).otherwise("open")
        return matched.withColumns(
            {
                "outcome": coalesce("settlement.status", unsettled_outcome),
                "settled_at": col("settlement.msg_time"),
            }
        )


def _advance_clock(
    transaction: Transaction, events: DataFrame
) -> tuple[int | None, int | None]:
    """Update the maximum message time and return (previous, current) in microseconds; None before any message."""
    stored_clock = transaction.read(CLOCK).selectExpr(
        "micros", "micros AS former_micros"
    )
    times = union_all(
        [stored_clock, events.select(unix_micros("msg_time").alias("micros"))]
    )
    [clock] = transaction.replace(
        CLOCK, times.agg(*(F.max(name).alias(name) for name in CLOCK.columns))
    ).rows.collect()
    return clock.former_micros, clock.micros
