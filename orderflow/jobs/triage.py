"""Split a message history into typed orders and quarantined messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first, lit

from orderflow.jobs.load import validate_messages
from orderflow.operators.parse import KEPT, split_orders
from orderflow.schema import (
    DOCUMENT,
    LONG,
    POSITION,
    MESSAGE_METADATA,
    QUARANTINE,
    Table,
    struct_of,
)
from orderflow.sources.scratch import cached
from orderflow.sources.store import Snapshot, TableStore

VALID_ORDERS = Table(
    "kept_orders", struct_of(MESSAGE_METADATA, DOCUMENT, n_deliveries=LONG)
)
REJECTED_MESSAGES = Table(
    "rejected_messages", struct_of(QUARANTINE.schema, n_deliveries=LONG)
)


def triage_messages(messages: DataFrame, store: TableStore) -> Snapshot:
    """Deduplicate messages and write each to either the valid or the rejected table, with its delivery count.

    Valid orders become typed documents. Rejected messages keep their raw payload and get a rejection
    reason, so that they can be fixed and replayed.
    """
    deduplicated = messages.groupBy(*POSITION).agg(
        first("msg_time").alias("msg_time"),
        first("payload").alias("payload"),
        count("*").alias("n_deliveries"),
    )
    validated = validate_messages(deduplicated)
    with cached(validated), store.transaction() as transaction:
        valid, rejected = split_orders(validated)
        transaction.replace_all({VALID_ORDERS: valid, REJECTED_MESSAGES: rejected})
    return store.snapshot(transaction.commit_no)


def message_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return one row per triaged message, with its validation outcome."""
    valid = snapshot.read(VALID_ORDERS).withColumn("outcome", lit(KEPT))
    rejected = snapshot.read(REJECTED_MESSAGES).withColumnRenamed("reason", "outcome")
    columns = [*POSITION, "outcome", "order_id", "n_deliveries"]
    return valid.select(columns).unionByName(rejected.select(columns))
