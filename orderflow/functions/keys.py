"""Public identifiers that a producer derives from its internal sequence numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, translate, when

from orderflow.functions.columns import as_column
from orderflow.functions.utc import utc_day

# The formats that consumers expect. Numbers are zero-padded and never truncated.
ORDER_ID_FORMAT = "ORD-%s-%06d"
CUSTOMER_ID_FORMAT = "C-%05d"
EMAIL_FORMAT = "user%d@example.com"


def order_id(order_no: Column | str, created_at: Column | str) -> Column:
    """Build an order id from the UTC creation date and order number; null if either is null."""
    day = translate(utc_day(created_at).cast("string"), "-", "")
    has_inputs = as_column(order_no).isNotNull() & as_column(created_at).isNotNull()
    return when(has_inputs, format_string(ORDER_ID_FORMAT, day, order_no))


def customer_id(customer_no: Column | str) -> Column:
    return when(
        as_column(customer_no).isNotNull(),
        format_string(CUSTOMER_ID_FORMAT, customer_no),
    )


def email(customer_no: Column | str) -> Column:
    return when(
        as_column(customer_no).isNotNull(), format_string(EMAIL_FORMAT, customer_no)
    )
