"""Small expression helpers shared by the other modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit

from orderflow.schema import CANCELLED


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this loses no precision to a double cast."""
    return call_function("div", dividend, lit(divisor))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark sorts above infinity); null for null input."""
    return F.abs(value) < float("inf")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def is_cancelled() -> Column:
    """Check whether ``status`` exactly equals ``CANCELLED``; false for a null status."""
    return col("status").eqNullSafe(CANCELLED)
