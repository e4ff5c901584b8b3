"""A Parquet table store with atomic multi-table commits.

Plain Parquet supports neither row updates nor multi-table transactions. Every write therefore goes
to a new folder, a *segment*, and a small numbered commit file then lists the segments of all tables::

    root/orders/000007-3fa85f64/part-....parquet
    root/_commits/000007.json

Readers use the latest commit file and never see a partially written batch. A write adds only its
own rows; the latest version of each key is resolved at read time (merge-on-read) until ``compact``
rewrites the table as one segment. Nothing is overwritten or deleted.
A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from orderflow.functions.versions import commit_version
from orderflow.operators.joins import (
    fits_broadcast,
    null_safe_join,
    key_range_predicate,
    null_safe_semi_join,
)
from orderflow.operators.upsert import latest_by_key, merge_versions
from orderflow.schema import VERSION, Table
from orderflow.sources.folders import Folder
from orderflow.sources.parallel import write_concurrently
from orderflow.sources.scratch import CountedFrame, materialize

log = logging.getLogger(__name__)

# Up to this many stored rows per lookup row, a full scan is faster than computing the key ranges.
_ROWS_SCANNED_PER_LOOKUP = 50
_COMMITS = "_commits"


class Segment(NamedTuple):
    """A folder of data files containing one version per key."""

    path: str
    n_rows: int


@dataclass
class Snapshot:
    """All tables as of one commit, isolated from later ones. ``n_written`` is that commit's row count per table."""

    store: TableStore
    commit_no: int
    last_batch_id: int | None
    segments: dict[str, list[Segment]]
    n_written: dict[str, int]

    def includes(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Batches are committed in id order."""
        return self.last_batch_id is not None and batch_id <= self.last_batch_id

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self.read_versioned(table).drop(VERSION)

    def read_versioned(self, table: Table) -> DataFrame:
        return self._resolve(table, self.segments.get(table.name, []))

    def read_touched(
        self, table: Table, affected: CountedFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the current, versioned rows whose lookup keys appear in ``affected``.

        Range filters on the first lookup key are pushed down to the scan to skip files and pages.
        ``predicate`` is also pushed down, so if it matches any version of a key, it must match the latest.
        Key sets too large to broadcast are joined so that Spark's runtime filters can prune the scan.
        """
        segments = self.segments.get(table.name, [])
        df = (
            self._scan(table, segments)
            if predicate is None
            else self._scan(table, segments).filter(predicate)
        )
        n_stored = sum(segment.n_rows for segment in segments)
        keys_df = affected.rows.select(*table.lookup_keys)
        if n_stored > _ROWS_SCANNED_PER_LOOKUP * affected.n_rows:
            df = df.filter(key_range_predicate(affected.rows, table.lookup_keys[0]))
        if n_stored > affected.n_rows and not fits_broadcast(keys_df):
            df = null_safe_join(
                df, _runtime_filter_source(keys_df), table.lookup_keys, "left_semi"
            )
        else:
            df = null_safe_semi_join(df, keys_df, table.lookup_keys)
        return (
            latest_by_key(df, table.keys, table.grouped)
            if table.keys and len(segments) > 1
            else df
        )

    def _scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        spark = self.store.spark
        schema = table.stored_schema
        if not segments:
            return (
                spark.range(1)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return spark.read.schema(schema).parquet(
            *(self.store.locate(segment) for segment in segments)
        )

    def _resolve(self, table: Table, segments: list[Segment]) -> DataFrame:
        if not table.keys or len(segments) < 2:
            return self._scan(table, segments)
        if sum(segment.n_rows for segment in segments[1:]) > segments[0].n_rows:
            return latest_by_key(self._scan(table, segments), table.keys, table.grouped)
        return merge_versions(
            self._scan(table, segments[:1]), self._scan(table, segments[1:]), table
        )


class Transaction(Snapshot):
    """A pending commit that reads its own writes. ``before`` is the snapshot it started from."""

    def __init__(self, before: Snapshot, batch_id: int | None):
        last_batch_id = before.last_batch_id if batch_id is None else batch_id
        super().__init__(
            before.store, before.commit_no + 1, last_batch_id, dict(before.segments), {}
        )
        self.before = before
        self.tables: set[Table] = set()

    def append(self, table: Table, df: DataFrame) -> CountedFrame:
        """Append rows to a table and return them as read back from the new segment.

        For a keyed table this is an upsert, and ``df`` must contain only one version per key.
        """
        segment = self.store.write_segment(table, df, self.commit_no)
        return self._record(table, self.segments.get(table.name, []), segment)

    def replace(self, table: Table, df: DataFrame) -> CountedFrame:
        """Replace the table's entire contents with ``df``."""
        return self._record(
            table, [], self.store.write_segment(table, df, self.commit_no)
        )

    def supersede(self, table: Table, df: DataFrame) -> CountedFrame:
        """Upsert unversioned derived rows, versioning them by commit so they override those of earlier commits."""
        return self.append(
            table, df.withColumn(VERSION, commit_version(self.commit_no))
        )

    def clear(self, table: Table) -> None:
        """Truncate the table. Earlier snapshots are unaffected."""
        self.segments[table.name] = []

    def append_all(
        self, writes: Mapping[Table, DataFrame]
    ) -> dict[Table, CountedFrame]:
        """Append to multiple tables concurrently."""
        return write_concurrently(self.append, writes)

    def replace_all(
        self, writes: Mapping[Table, DataFrame]
    ) -> dict[Table, CountedFrame]:
        """Replace the contents of multiple tables concurrently."""
        return write_concurrently(self.replace, writes)

    def adopt(self, table: Table, path: str) -> None:
        """Register unpartitioned Parquet data in place as the table's contents. It must not change afterwards."""
        segment = Segment(Folder(self.store.spark, path).uri(), 0)
        self._record(
            table, [], segment._replace(n_rows=self._scan(table, [segment]).count())
        )

    def _record(
        self, table: Table, retained_segments: list[Segment], segment: Segment
    ) -> CountedFrame:
        new_segments = [segment] if segment.n_rows else []
        self.tables.add(table)
        self.segments[table.name] = retained_segments + new_segments
        self.n_written[table.name] = self.n_written.get(table.name, 0) + segment.n_rows
        return CountedFrame(self._scan(table, new_segments), segment.n_rows)


class TableStore:
    """A transactional store for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._newest_seen = -1

    def snapshot(self, commit_no: int | None = None) -> Snapshot:
        """Return the snapshot as of a commit, by default the latest. Commit numbers start at 0."""
        commit_no = self._newest_commit() if commit_no is None else commit_no
        if commit_no < 0:
            return Snapshot(self, commit_no, None, {}, {})
        manifest = json.loads(self._folder.read_text(_commit_file(commit_no)))
        tables = manifest["segments"].items()
        segments = {
            name: [Segment(entry["path"], entry["n_rows"]) for entry in entries]
            for name, entries in tables
        }
        return Snapshot(
            self, commit_no, manifest["last_batch_id"], segments, manifest["n_written"]
        )

    def read_table(self, table: Table) -> DataFrame:
        """Read one table's committed rows. Use ``snapshot`` for a consistent read across tables."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Commit all writes in the block atomically. Nothing is committed if the block raises."""
        transaction = Transaction(self.snapshot(), batch_id)
        yield transaction
        manifest = {
            "commit_no": transaction.commit_no,
            "batch_id": batch_id,
            "last_batch_id": transaction.last_batch_id,
            "n_written": transaction.n_written,
            "segments": {
                name: [seg._asdict() for seg in segments]
                for name, segments in transaction.segments.items()
            },
        }
        self._folder.publish_text(
            _commit_file(transaction.commit_no), json.dumps(manifest)
        )
        for name, n_rows in sorted(transaction.n_written.items()):
            log.info(
                "commit %d, batch %s: %d rows written to %s",
                transaction.commit_no,
                batch_id,
                n_rows,
                name,
            )

    def commit_batch(self, changes: Mapping[Table, DataFrame], batch_id: int) -> bool:
        """Apply a batch to multiple tables atomically. If it is already committed, skip it and return False."""
        if self.snapshot().includes(batch_id):
            return False
        with self.transaction(batch_id) as transaction:
            transaction.append_all(changes)
        return True

    def seed(self, paths: Mapping[Table, str]) -> TableStore:
        """Initialize the store from existing Parquet tables without copying them. No-op if it has any commits."""
        if self._newest_commit() < 0:
            with self.transaction() as transaction:
                for table, path in paths.items():
                    transaction.adopt(table, path)
        return self

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite each table as one segment sorted by key, so reads are plain scans and each key is in one file."""

        def read_range_partitioned(table: Table) -> DataFrame:
            df = transaction.read_versioned(table)
            return (
                df.repartitionByRange(*table.lookup_keys) if table.lookup_keys else df
            )

        with self.transaction() as transaction:
            transaction.replace_all(
                {table: read_range_partitioned(table) for table in tables}
            )

    def batch_log(self) -> DataFrame:
        """Return the number of rows written per commit and table: ``commit_no, batch_id, table_name, n_rows``."""
        paths = [f"{self.root}/{_COMMITS}/*.json"] if self._newest_commit() >= 0 else []
        commits = self.spark.read.schema(
            "commit_no long, batch_id long, n_written map<string,long>"
        ).json(paths)
        return commits.select(
            "commit_no", "batch_id", explode("n_written").alias("table_name", "n_rows")
        )

    def write_segment(self, table: Table, df: DataFrame, commit_no: int) -> Segment:
        """Write rows to a unique folder, so a retry never collides with files from an earlier attempt."""
        path = f"{table.name}/{commit_no:06d}-{uuid.uuid4().hex[:8]}"
        conformed = df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in table.stored_schema
            )
        )
        if table.lookup_keys:
            conformed = conformed.sortWithinPartitions(
                *dict.fromkeys(table.lookup_keys + table.keys)
            )
        observation = Observation()
        conformed.observe(observation, count("*").alias("n_rows")).write.parquet(
            f"{self.root}/{path}"
        )
        return Segment(path, observation.get["n_rows"])

    def locate(self, segment: Segment) -> str:
        """Resolve a segment's path. External segments have a full URI; managed ones are relative to the root."""
        return segment.path if ":/" in segment.path else f"{self.root}/{segment.path}"

    def _newest_commit(self) -> int:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        latest, step = self._newest_seen, 1
        while step:
            if self._folder.exists(_commit_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._newest_seen = latest
        return latest


def _runtime_filter_source(keys_df: DataFrame) -> DataFrame:
    """Materialize distinct keys and add an always-true predicate, as runtime filters require a filtered scan."""
    return materialize(keys_df.distinct(), "keys").filter(
        F.hash(*keys_df.columns) >= -(1 << 31)
    )


def _commit_file(commit_no: int) -> str:
    return f"{_COMMITS}/{commit_no:06d}.json"
