from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from orderflow.functions.versions import commit_version
from orderflow.schema import LONG, STRING, VERSION, Table, struct_of
from orderflow.sources.store import TableStore
from tests.builders import make_df, write_rows
from tests.compare import collect_sorted_tuples

COLUMNS = struct_of(key=LONG, value=STRING)
KEYED = Table("keyed", COLUMNS, keys=("key",))
GROUPED = Table("grouped", COLUMNS, keys=("key",), grouped=True)
PLAIN = Table("plain", COLUMNS)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def rows(spark):
    return (
        lambda version, *pairs: make_df(spark, pairs, COLUMNS)
        .withColumn(VERSION, commit_version(version))
        .coalesce(1)
    )


def test_new_store_is_empty(store):
    assert store.read_table(KEYED).schema == COLUMNS
    assert store.read_table(KEYED).isEmpty() and store.batch_log().isEmpty()


def test_merges_batches_according_to_table_type(store, rows):
    store.commit_batch(
        {
            KEYED: rows(5, (1, "a"), (2, "b")),
            GROUPED: rows(5, (1, "a"), (1, "b"), (2, "c")),
        },
        0,
    )
    store.commit_batch(
        {
            KEYED: rows(6, (1, None)),
            GROUPED: rows(6, (1, "d"), (1, "e")),
            PLAIN: rows(0, (1, "a")),
        },
        1,
    )
    store.commit_batch(
        {KEYED: rows(4, (2, "late"), (3, "late")), PLAIN: rows(0, (1, "a"))}, 2
    )
    assert collect_sorted_tuples(store.read_table(KEYED)) == [
        (1, None),
        (2, "b"),
        (3, "late"),
    ]
    assert collect_sorted_tuples(store.read_table(GROUPED)) == [
        (1, "d"),
        (1, "e"),
        (2, "c"),
    ]
    assert collect_sorted_tuples(store.read_table(PLAIN)) == [(1, "a"), (1, "a")]


def test_replayed_batch_is_skipped_and_snapshots_are_isolated(store, rows):
    assert store.commit_batch({PLAIN: rows(0, (1, "a"))}, 3)
    snapshot = store.snapshot()
    assert not store.commit_batch({PLAIN: rows(0, (1, "a"))}, 3)
    assert store.commit_batch({PLAIN: rows(0, (2, "b"), (3, "c"))}, 8)
    assert (
        collect_sorted_tuples(snapshot.read(PLAIN))
        == collect_sorted_tuples(store.snapshot(0).read(PLAIN))
        == [(1, "a")]
    )
    assert collect_sorted_tuples(store.batch_log()) == [
        (0, 3, "plain", 1),
        (1, 8, "plain", 2),
    ]


def test_failed_batch_rolls_back_and_can_be_retried(store, rows):
    store.commit_batch({KEYED: rows(0, (1, "a"))}, 0)
    with pytest.raises(RuntimeError), store.transaction(1) as transaction:
        transaction.append(KEYED, rows(9, (1, "lost")))
        assert collect_sorted_tuples(transaction.read(KEYED)) == [(1, "lost")]
        raise RuntimeError
    assert collect_sorted_tuples(store.read_table(KEYED)) == [(1, "a")]
    assert store.commit_batch({KEYED: rows(1, (1, "b"))}, 1)
    assert collect_sorted_tuples(store.read_table(KEYED)) == [(1, "b")]


def test_multi_table_commit_is_atomic(store, rows):
    failing_df = rows(0, (1, "a")).withColumn("value", raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        store.commit_batch({KEYED: rows(0, (1, "a")), PLAIN: failing_df}, 0)
    assert store.read_table(KEYED).isEmpty()


def test_detects_concurrent_write_conflict(spark, store, rows):
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.append(PLAIN, rows(0, (1, "slow")))
        TableStore(spark, store.root).commit_batch({PLAIN: rows(0, (2, "fast"))}, 0)
    assert collect_sorted_tuples(store.read_table(PLAIN)) == [(2, "fast")]


def test_compaction_merges_segments_and_preserves_rows(store, rows):
    for batch_id in range(10):
        batch_df = rows(batch_id, (batch_id % 4, str(batch_id)))
        store.commit_batch({KEYED: batch_df, PLAIN: batch_df}, batch_id)
    store.compact([KEYED, PLAIN])
    assert [segment.n_rows for segment in store.snapshot().segments["keyed"]] == [4]
    assert collect_sorted_tuples(store.read_table(KEYED)) == [
        (0, "8"),
        (1, "9"),
        (2, "6"),
        (3, "7"),
    ]
    assert store.read_table(PLAIN).count() == 10


def test_seed_data_is_read_in_place_and_superseded_by_any_version(
    store, rows, tmp_path
):
    seed_path = write_rows(
        tmp_path / "old table.parquet",
        [{"key": key, "value": "seed"} for key in range(3)],
        COLUMNS,
    )
    original_bytes = Path(seed_path).read_bytes()
    store.seed({KEYED: seed_path}).commit_batch(
        {KEYED: rows(-5, (1, "sent"), (7, "sent"))}, 0
    )
    expected = [(0, "seed"), (1, "sent"), (2, "seed"), (7, "sent")]
    assert (
        collect_sorted_tuples(store.seed({KEYED: seed_path}).read_table(KEYED))
        == expected
    )
    store.compact([KEYED])
    assert len(store.snapshot().segments["keyed"]) == 1
    store.commit_batch({KEYED: rows(-6, (1, "older than sent"))}, 1)
    assert collect_sorted_tuples(store.read_table(KEYED)) == expected
    assert Path(seed_path).read_bytes() == original_bytes
