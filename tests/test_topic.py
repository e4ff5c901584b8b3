import json
from unittest.mock import MagicMock, call

import pytest
from pyspark.sql.functions import col

from orderflow.operators.assemble import encode_orders, nest_orders
from orderflow.operators.parse import parse_orders
from orderflow.plans import sender
from orderflow.plans.sql import load_statements
from orderflow.schema import DOCUMENT, ITEM
from orderflow.sources.shop import ShopData
from orderflow.sources.topic import (
    from_kafka_records,
    kafka_read_options,
    publish_orders,
    read_messages,
    read_order_stream,
    replay_options,
)
from orderflow.streaming.archive import (
    archive_messages,
    deliveries_by_partition,
    log_deliveries,
    read_archive,
)
from tests.builders import Topic, make_df, make_message, utc
from tests.compare import assert_same_rows, collect_records, collect_sorted_tuples


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path / "topic")


def test_kafka_options_for_each_starting_position():
    assert kafka_read_options({"maxOffsetsPerTrigger": "9"}, "latest") == {
        "subscribe": "orders",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    assert "subscribe" not in kafka_read_options(
        {"subscribePattern": "shop-.*"}, "earliest"
    )
    assert (
        kafka_read_options({"subscribe": "sales"}, {0: 5, 1: 7})["startingOffsets"]
        == '{"sales": {"0": 5, "1": 7}}'
    )
    assert (
        kafka_read_options({}, utc("1970-01-01T00:00:02"))["startingTimestamp"]
        == "2000"
    )


def test_converts_kafka_records_to_message_envelopes(spark):
    schema = """key binary, value binary, topic string, partition int, offset long,
        timestamp timestamp, timestampType int"""
    kafka_df = make_df(
        spark, [(b"k", b"{}", "orders", 3, 9, utc("2025-07-01T12:00"), 0)], schema
    )
    assert collect_records(from_kafka_records(kafka_df)) == [
        make_message(9, {}, partition=3)
    ]


def test_rejects_unknown_starting_position(spark, topic):
    with pytest.raises(ValueError, match="newest"):
        read_order_stream(spark, "parquet", topic.options, "newest")


def test_replay_reads_source_in_place_when_it_has_enough_files(spark, topic, tmp_path):
    for offset in range(7):
        topic.send(make_message(offset, "a"))
    options = replay_options(spark, str(topic.folder), str(tmp_path / "state"))
    assert options == {"path": str(topic.folder), "maxFilesPerTrigger": "3"}


def test_kafka_writer_receives_keys_values_and_topic(spark, monkeypatch):
    encoded_df = encode_orders(make_df(spark, [{"order_id": "O-1"}], DOCUMENT))
    writer = MagicMock()
    monkeypatch.setattr(type(encoded_df), "write", writer)
    publish_orders(encoded_df, "kafka", {"kafka.bootstrap.servers": "broker:9092"})
    options = {"topic": "orders", "kafka.bootstrap.servers": "broker:9092"}
    assert (
        writer.mock_calls
        == call.format("kafka").options(**options).mode("append").save().call_list()
    )
    assert encoded_df.dtypes == [("key", "binary"), ("value", "binary")]


def test_non_finite_amounts_are_encoded_as_null(spark):
    items = [
        {"unit_price": float("nan"), "line_total": float("-inf")},
        {"unit_price": 2.5},
        None,
    ]
    [row] = collect_records(
        encode_orders(
            make_df(spark, [{"total_amount": float("inf"), "items": items}], DOCUMENT)
        )
    )
    payload = json.loads(row["value"])
    assert payload["total_amount"] is None
    assert payload["items"] == [
        dict.fromkeys(ITEM.names),
        dict.fromkeys(ITEM.names) | {"unit_price": 2.5},
        None,
    ]


def test_replay_splits_single_file_once_and_preserves_messages(spark, topic, tmp_path):
    messages = [make_message(offset, "a") for offset in range(9)]
    topic.send(*messages)
    first_options, second_options = (
        replay_options(spark, str(topic.folder), str(tmp_path / "state"))
        for _ in range(2)
    )
    replay_df = read_messages(spark, first_options["path"])
    assert first_options == second_options and len(replay_df.inputFiles()) == 3 * int(
        first_options["maxFilesPerTrigger"]
    )
    assert collect_records(replay_df.orderBy("msg_offset")) == messages


def test_offsets_are_contiguous_across_publishes(spark, tmp_path):
    encoded_df = make_df(
        spark, [(b"k", b"{}")] * 3, "key binary, value binary"
    ).coalesce(1)
    for _ in range(2):
        publish_orders(encoded_df, "parquet", {"path": str(tmp_path / "out")})
    assert collect_sorted_tuples(
        read_messages(spark, str(tmp_path / "out")).select("msg_offset")
    ) == [(n,) for n in range(6)]


def test_stored_orders_round_trip_through_topic(spark, small_shop, tmp_path):
    shop = ShopData(spark, small_shop)
    documents_df = nest_orders(shop.orders, shop.customers, shop.order_items)
    publish_orders(
        encode_orders(documents_df), "parquet", {"path": str(tmp_path / "out")}
    )
    parsed_df = parse_orders(spark.read.parquet(str(tmp_path / "out")))
    keyed_by_order_df = parsed_df.filter(
        col("msg_key").cast("string") == col("order_id")
    )
    assert_same_rows(keyed_by_order_df.select(*DOCUMENT.names), documents_df)
    exported = collect_records(sender.encode_orders(spark, small_shop))
    assert len(exported) == documents_df.count()
    assert all(
        json.loads(row["payload"])["order_id"] == row["order_id"] for row in exported
    )
