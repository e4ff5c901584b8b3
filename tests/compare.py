"""Helpers for comparing DataFrames with each other and with reference SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        (tuple(record.values()) for record in collect_records(df)), key=_sort_key
    )


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort by non-float columns first, so rounding errors cannot reorder rows."""
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    keys = {
        field.name: table[field.name]
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    }
    for field in table.schema:
        if pa.types.is_list(field.type) and pa.types.is_string(field.type.value_type):
            keys[field.name] = pc.binary_join(
                table[field.name].cast(pa.list_(pa.string())), "\0"
            )
    indices = pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    return pa.table(columns, table.column_names).take(indices)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"
    for name, left, right in zip(
        actual.column_names,
        _normalize_table(actual).columns,
        _normalize_table(expected).columns,
    ):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{name}: {left.type} != {right.type}"
        if not left.equals(right):
            for index, (left_value, right_value) in enumerate(
                zip(left.to_pylist(), right.to_pylist())
            ):
                assert is_close(
                    left_value, right_value
                ), f"{name} in row {index}: {left_value!r} != {right_value!r}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, folder))
