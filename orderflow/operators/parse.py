"""Parse raw messages into typed order documents.

Each transformation processes messages independently, so it supports both batch and streaming input.
Unused columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    from_json,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from orderflow.functions.utc import parse_iso
from orderflow.schema import (
    CUSTOMER,
    HEADER,
    ITEM,
    POSITION,
    STRING,
    TIMESTAMP,
    struct_of,
)

KEPT = "kept"
MALFORMED_JSON = "malformed_json"
NO_ITEMS = "no_items"
NULL_KEY = "null_key"

ALL_FIELDS = (*HEADER.names, *CUSTOMER.names, *ITEM.names)
_KEY_FIELDS = ("order_id", "customer_id", "product_id")

# The parser populates this field when any part of a message fails to parse.
_CORRUPT_RECORD = "_flaw"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Patterns for well-formed JSON: a string literal, and the next numeric literal with its preceding text.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
NEXT_JSON_NUMBER = (
    rf'\G(?<kept>(?:[^"\d-]++|{JSON_STRING})*+)(?<number>[\d-][\d.eE+-]*+)'
)
# Delimits a number while it is parsed as a string. This Unicode noncharacter is reserved for internal use.
_SENTINEL = "\ufdd0"


def distinct_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by topic position. Apply after parsing to shuffle only the required columns."""
    return messages_df.dropDuplicates(list(POSITION))


def decode_payload(messages_df: DataFrame) -> DataFrame:
    """Add ``text``: the payload decoded as UTF-8, or null if it is not valid UTF-8."""
    return messages_df.withColumn(
        "text", try_validate_utf8(col("payload").cast("string"))
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is a well-formed JSON object, regardless of its field values."""
    parsed = from_json(text, f"{_CORRUPT_RECORD} string", _STRICT_JSON)
    return parsed.eqNullSafe(struct(lit(None).cast("string").alias(_CORRUPT_RECORD)))


def _wire_schema(part: StructType, fields: Collection[str]) -> StructType:
    """Prune an order sub-schema to the requested fields and keys, with timestamps as their serialized strings."""
    selected = [
        field for field in part if field.name in fields or field.name in _KEY_FIELDS
    ]
    return struct_of(
        **{
            field.name: STRING if field.dataType == TIMESTAMP else field.dataType
            for field in selected
        }
    )


def _parse_items_individually(text: Column, item_schema: StructType) -> Column:
    """Parse ``items`` per element, so a non-object element becomes null without nulling the whole array."""
    raw_items = from_json(text, "items array<string>")["items"]
    # Mask leading braces in strings so that only object elements start with a brace.
    masked_items = from_json(
        regexp_replace(text, r'"(?:\{|\\u007[bB])', '"_'), "items array<string>"
    )["items"]

    def parse_item(raw_item: Column, masked_item: Column) -> Column:
        return when(
            masked_item.startswith("{"), from_json(raw_item, item_schema, _STRICT_JSON)
        )

    return zip_with(raw_items, masked_items, parse_item)


def _text_fields(part: StructType, fields: Collection[str]) -> StructType:
    return StructType(
        [
            field
            for field in _wire_schema(part, fields)
            if part[field.name].dataType == STRING
        ]
    )


def _preserve_number_literals(
    order: Column, text: Column, fields: Collection[str]
) -> Column:
    """Restore numeric literals that Spark normalizes in string fields (``1.50`` to ``1.5``), to avoid id collisions.

    A message is reparsed, with its numbers quoted, only if one of its string values starts like a JSON value.
    """
    header_schema, customer_schema, item_schema = (
        _text_fields(part, fields) for part in (HEADER, CUSTOMER, ITEM)
    )

    def restore_fields(parsed: Column, reparsed: Column, names: list[str]) -> Column:
        restored = parsed
        for name in names:
            unquoted = regexp_replace(
                reparsed[name], f'"?{_SENTINEL}([^{_SENTINEL}]*){_SENTINEL}"?', "$1"
            )
            restored = restored.withField(
                name,
                when(reparsed[name] != parsed[name], unquoted).otherwise(parsed[name]),
            )
        return restored

    def restore_order(reparsed: Column) -> Column:
        reparsed_items = transform(
            reparsed["items"], lambda raw_item: from_json(raw_item, item_schema)
        )
        items = zip_with(
            order["items"],
            reparsed_items,
            lambda item, reparsed_item: restore_fields(
                item, reparsed_item, item_schema.names
            ),
        )
        customer = restore_fields(
            order["customer"], reparsed["customer"], customer_schema.names
        )
        return (
            restore_fields(order, reparsed, header_schema.names)
            .withField("customer", customer)
            .withField("items", items)
        )

    quoted = regexp_replace(
        text, NEXT_JSON_NUMBER, f'${{kept}}"{_SENTINEL}${{number}}{_SENTINEL}"'
    )
    reparsed_order = from_json(
        quoted,
        struct_of(
            struct_of(customer=customer_schema, items=ArrayType(STRING)), header_schema
        ),
    )
    parts = (
        (order, header_schema),
        (order["customer"], customer_schema),
        (order["items"], item_schema),
    )
    values = concat_ws(
        "\n", lit(""), *(part[name] for part, schema in parts for name in schema.names)
    )
    needs_reparse = values.rlike(r'\n(?:[-\d\[{"]|Infinity)')
    return when(
        needs_reparse, transform(array(reparsed_order), restore_order)[0]
    ).otherwise(order)


def parse_json(
    decoded_df: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Add ``order``: ``text`` parsed with the message schema, or null if it is not a JSON object.

    A field with a type mismatch becomes null without affecting the others. Spark flags both type
    mismatches and malformed JSON as corrupt, so the few flagged records are revalidated.

    The struct is emitted by a single-row generator. With a plain projection, Catalyst would inline the
    parse into every downstream filter on its fields and evaluate it several times per message.
    """
    text = col("text")
    header_schema, customer_schema, item_schema = (
        _wire_schema(part, fields) for part in (HEADER, CUSTOMER, ITEM)
    )
    schema = struct_of(
        header_schema,
        customer=customer_schema,
        items=ArrayType(item_schema),
        **{_CORRUPT_RECORD: STRING},
    )

    def recover_if_corrupt(order: Column) -> Column:
        repaired = order.withField(
            "items",
            coalesce(order["items"], _parse_items_individually(text, item_schema)),
        )
        return when(order[_CORRUPT_RECORD].isNull(), order).when(
            is_json_object(text), repaired
        )

    parsed = transform(array(from_json(text, schema, _STRICT_JSON)), recover_if_corrupt)
    restored = transform(
        parsed, lambda order: _preserve_number_literals(order, text, fields)
    )
    return decoded_df.withColumn("order", explode(restored))


def expand_order(parsed_df: DataFrame) -> DataFrame:
    """Replace ``text`` and ``order`` with ``is_object`` and the order's fields."""
    return parsed_df.selectExpr(
        "*", "`order` IS NOT NULL AS is_object", "`order`.*"
    ).drop("text", "order", _CORRUPT_RECORD)


def parse_created_at(documents_df: DataFrame) -> DataFrame:
    """Parse ``created_at`` from an ISO-8601 string into a timestamp, or null if it is invalid."""
    return documents_df.withColumn("created_at", parse_iso("created_at"))


def parse_orders(
    messages_df: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Add ``is_object``, the header columns, ``customer`` and ``items``. No message is dropped.

    Catalyst cannot prune the schema of this permissive parse, so pass ``fields`` when only some header,
    customer or item fields are needed. The order, customer and product ids are always parsed.
    """
    documents_df = expand_order(parse_json(decode_payload(messages_df), fields))
    return parse_created_at(documents_df) if "created_at" in fields else documents_df


def with_outcome(documents_df: DataFrame) -> DataFrame:
    """Add ``outcome``: ``kept`` for a valid message, otherwise its first validation failure."""
    has_null_key = (
        col("order_id").isNull()
        | col("customer.customer_id").isNull()
        | exists("items", lambda item: item["product_id"].isNull())
    )
    outcome = (
        when(~col("is_object"), MALFORMED_JSON)
        .when(col("items").isNull() | (size("items") == 0), NO_ITEMS)
        .when(has_null_key, NULL_KEY)
        .otherwise(KEPT)
    )
    return documents_df.withColumn("outcome", outcome)


def split_orders(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_outcome`` into valid orders and rejected messages with a ``reason``."""
    is_valid = col("outcome") == KEPT
    valid_df = validated_df.filter(is_valid).drop("payload", "is_object", "outcome")
    return valid_df, validated_df.filter(~is_valid).withColumnRenamed(
        "outcome", "reason"
    )


def accepted_orders(
    messages_df: DataFrame, fields: Collection[str] = ALL_FIELDS
) -> DataFrame:
    """Parse messages and return the valid order documents. Redelivered messages are not deduplicated."""
    valid_df, _ = split_orders(with_outcome(parse_orders(messages_df, fields)))
    return valid_df
