"""Exact money arithmetic.

Amounts are transmitted and stored as doubles. Floating-point sums depend on row order, so all
arithmetic is done in integer cents and converted back to an amount only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, try_multiply, when

from orderflow.functions.columns import as_column, int_div

# Below this magnitude, double precision is much finer than one cent.
_FAST_PATH_MAX_AMOUNT = 1e12
_SUM_SPLIT_BASE = 1_000_000_000


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half-up; null for NaN and magnitudes of 1e16 or more.

    Nearly all amounts are whole cents already and only need scaling. The rest fall back to a
    decimal cast, which is about ten times slower.
    """
    amount = as_column(amount)
    scaled = rint(amount * 100)
    use_fast_path = (scaled / 100 == amount) & (F.abs(amount) < _FAST_PATH_MAX_AMOUNT)
    rounded = (amount.try_cast("decimal(18,2)") * 100).cast("long")
    return when(use_fast_path, scaled.try_cast("long")).otherwise(rounded)


def sum_cents(cents: Column | str) -> Column:
    """Sum a column of cents exactly, as a decimal; null if there are no non-null values.

    The high and low digits are summed as two separate longs. This is as fast as a plain sum and
    avoids the overflow that extremely large amounts would cause in a single long.
    """
    cents = as_column(cents)
    high_sum = F.sum(int_div(cents, _SUM_SPLIT_BASE)).cast("decimal(19,0)")
    return high_sum * _SUM_SPLIT_BASE + F.sum(cents % _SUM_SPLIT_BASE)


def to_amount(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return as_column(cents).cast("double") / 100


def sum_amount(amount: Column | str) -> Column:
    """Sum a column of amounts, exact to the cent; null if there are no non-null values."""
    return to_amount(sum_cents(to_cents(amount)))


def ratio(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total`` as an unrounded double; null if ``total`` is 0."""
    return try_divide(as_column(part).cast("double"), as_column(total).cast("double"))


def line_cents(unit_price: Column | str, quantity: Column | str) -> Column:
    """Compute an order line's total in cents, as a decimal wide enough for any price and quantity."""
    return to_cents(unit_price).cast("decimal(18,0)") * as_column(quantity)


def has_line_total_mismatch() -> Column:
    """Check whether ``line_total`` differs from ``unit_price * quantity``; false if any of them is missing."""
    price = to_cents("unit_price")
    total = to_cents("line_total")
    quantity = col("quantity")
    is_complete = price.isNotNull() & total.isNotNull() & quantity.isNotNull()
    return is_complete & ~try_multiply(price, quantity).eqNullSafe(total)
