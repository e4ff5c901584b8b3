import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from orderflow.functions import keys
from orderflow.functions.money import (
    to_cents,
    has_line_total_mismatch,
    sum_amount,
    sum_cents,
)
from orderflow.functions.utc import format_iso, parse_iso, utc_day, utc_hour, utc_month
from tests.builders import make_df, utc
from tests.compare import collect_records, collect_sorted_tuples


def evaluate_column(spark, values, data_type, column):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [record["y"] for record in collect_records(df.select(column.alias("y")))]


def test_to_cents_matches_decimal_round_half_up(spark):
    rng = random.Random(1)
    amounts = [1.005, 2.675, -0.125, 0.004999, 999_999_999_999.99, 1e12, 9.9e15]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 13), rng.randint(0, 4))
        for _ in range(3000)
    ]
    expected = [
        int(Decimal(repr(amount)).scaleb(2).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate_column(spark, amounts, "double", to_cents("x")) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_cents_returns_null_for_invalid_amounts(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    amounts = [None, float("nan"), float("inf"), float("-inf"), 1e16, -1e16, 1e300]
    assert evaluate_column(spark, amounts, "double", to_cents("x")) == [None] * len(
        amounts
    )


def test_sum_amount_is_exact_and_null_without_valid_values(spark):
    df = make_df(
        spark,
        [("dimes", 0.1)] * 10 + [("dimes", None), ("none", float("nan"))],
        "k string, x double",
    )
    assert collect_sorted_tuples(df.groupBy("k").agg(sum_amount("x"))) == [
        ("dimes", 1.0),
        ("none", None),
    ]


def test_sum_cents_exceeds_long_range_without_overflow(spark):
    values = [10**18 - 1] * 50 + [-7]
    assert evaluate_column(spark, values, "long", sum_cents("x")) == [sum(values)]


def test_out_of_range_price_times_quantity_is_a_line_total_mismatch(spark):
    line_items = [
        (0.1, 3, 0.3),
        (0.1, 3, 0.31),
        (None, 3, 0.3),
        (9e15, 2_000_000_000, 1.0),
    ]
    df = make_df(
        spark, line_items, "unit_price double, quantity int, line_total double"
    )
    assert [row[0] for row in df.select(has_line_total_mismatch()).collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_parse_iso_returns_utc_timestamps(spark):
    cases = {
        "2025-07-01T10:15:30.250000+00:00": "2025-07-01T10:15:30.25",
        "2025-07-01T01:30:00+02:00": "2025-06-30T23:30",
        "2025-07-01T10:15:30.123456789Z": "2025-07-01T10:15:30.123456",
        "2025-03-09T02:30:00": "2025-03-09T02:30",
        "2025-07-01 10:15:30,5-0530": "2025-07-01T15:45:30.5",
        "2025-07-01T10:15+02": "2025-07-01T08:15",
        "2025-07-01": "2025-07-01T00:00",
        "20250701T100000Z": "2025-07-01T10:00",
        "20250701T101530,25-0130": "2025-07-01T11:45:30.25",
        "2025-07-01T10Z": "2025-07-01T10:00",
        "2025-W27-2T1015": "2025-07-01T10:15",
        "2020W537": "2021-01-03T00:00",
        "2026-W01-1": "2025-12-29T00:00",
        "2024-366T23": "2024-12-31T23:00",
    }
    assert evaluate_column(spark, cases, "string", parse_iso("x")) == [
        utc(expected) for expected in cases.values()
    ]


def test_parse_iso_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "now",
        "2025",
        "10:15",
        "03/07/2025 10:15",
        "2025-02-30T10:00:00Z",
        "2025-13-41T25:00:00+00:00",
    ]
    inputs += ["2025-07-01T10:15:30 Europe/Paris", "2025-07-01T10:15:30Z\n"]
    inputs += [
        "2025-366",
        "2025-000",
        "2025-W53-1",
        "2025-W00-7",
        "2025-0701",
        "20251301",
        "2025-07-01T1",
        "1751364000",
    ]
    assert evaluate_column(spark, inputs, "string", parse_iso("x")) == [None] * len(
        inputs
    )


def test_utc_functions_ignore_session_time_zone(spark):
    starts = ["2025-03-09", "2025-11-02", "2025-06-30T20:00", "1969-12-31T20:00"]
    timestamps = [
        utc(start) + timedelta(minutes=30 * n, microseconds=n % 3)
        for start in starts
        for n in range(16)
    ]

    def evaluate(func):
        return evaluate_column(spark, timestamps, "timestamp", func("x"))

    assert evaluate(format_iso) == [ts.isoformat() for ts in timestamps]
    assert evaluate(utc_hour) == [
        ts.replace(minute=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate(utc_day) == [ts.date() for ts in timestamps]
    assert evaluate(utc_month) == [date(ts.year, ts.month, 1) for ts in timestamps]


def test_ids_are_zero_padded_without_truncation(spark):
    numbers = [7, 12_345_678, None]
    order_id = keys.order_id("x", lit(utc("2025-03-01T00:10")))
    assert evaluate_column(spark, numbers, "long", order_id) == [
        "ORD-20250301-000007",
        "ORD-20250301-12345678",
        None,
    ]
    assert evaluate_column(spark, numbers, "long", keys.customer_id("x")) == [
        "C-00007",
        "C-12345678",
        None,
    ]
    assert evaluate_column(spark, [42, None], "long", keys.email("x")) == [
        "user42@example.com",
        None,
    ]
