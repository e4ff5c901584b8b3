"""Test message parsing. The malformed payloads are synthetic."""

import json

import pytest
from orderflow.operators.flatten import flatten_orders
from orderflow.operators.parse import parse_orders, with_outcome
from orderflow.schema import ENVELOPE
from tests.builders import make_customer, make_df, make_item, make_message, order, utc
from tests.compare import collect_records, collect_sorted_tuples


def messages(spark, *payloads):
    return make_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        ENVELOPE,
    )


def parse_payloads(spark, *payloads):
    return collect_records(
        with_outcome(parse_orders(messages(spark, *payloads))).orderBy("msg_offset")
    )


def test_non_object_payloads_are_malformed_with_null_fields(spark):
    valid_json = json.dumps(order())
    payloads = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "ping",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:40],
        b"\xff\xfe",
    ]
    payloads += [
        valid_json.encode().replace(b"EUR", b"\xa4"),
        valid_json.replace("EUR", "E\nR"),
        valid_json.replace('EUR"', "\\q"),
    ]
    for row in parse_payloads(spark, *payloads):
        assert (row["outcome"], row["is_object"]) == ("malformed_json", False)
        assert (row["order_id"], row["items"]) == (None, None)


def test_outcome_is_first_matching_rejection_reason(spark):
    without_items = [
        {},
        order(items=[]),
        order(None, items=None),
        order(items=make_item()),
        order(items="P-1"),
    ]
    without_key = [
        order(None),
        order(customer=None),
        order(customer="C-1"),
        order(customer=make_customer(None)),
    ]
    without_key += [
        order(items=[make_item(), invalid_item])
        for invalid_item in (
            None,
            5,
            [make_item()],
            json.dumps(make_item()),
            make_item(None),
        )
    ]
    outcomes = [
        row["outcome"] for row in parse_payloads(spark, *without_items, *without_key)
    ]
    assert outcomes == ["no_items"] * len(without_items) + ["null_key"] * len(
        without_key
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    items = [
        make_item() | {"quantity": invalid_quantity, "unit_price": "1.5"}
        for invalid_quantity in ("2", 2.0, 3_000_000_000, {"n": 1}, [1], True)
    ]
    [row] = parse_payloads(
        spark,
        order(
            total_amount="NaN",
            created_at="soon",
            customer=make_customer(age="old"),
            items=items,
        ),
    )
    assert (row["outcome"], row["total_amount"], row["created_at"]) == (
        "kept",
        None,
        None,
    )
    assert row["customer"] == make_customer(age=None)
    assert row["items"] == [make_item() | {"quantity": None, "unit_price": None}] * len(
        items
    )


def test_values_are_cast_but_not_normalized(spark):
    [row] = parse_payloads(
        spark,
        order(
            17,
            status=" Paid\t",
            channel=True,
            currency="",
            total_amount=12,
            Payment_Method="x",
        ),
    )
    values = [
        row[name]
        for name in (
            "order_id",
            "status",
            "channel",
            "currency",
            "total_amount",
            "payment_method",
        )
    ]
    assert values == ["17", " Paid\t", "true", "", 12.0, "card"]
    assert row["created_at"] == utc("2025-07-01T10:00")


@pytest.mark.parametrize(
    "sent", ["1.50", "1e3", "12345678.5", "-0", "1E999", '[1.50,"2.50",{"n":1e3}]']
)
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, sent):
    status = 'Size 1.50, "2": \ufdd03\ufdd0'
    documents = [
        order("?", status=status),
        order(customer=make_customer("?")),
        order(items=[7, make_item() | {"category": "?"}]),
    ]
    first, second, third = parse_payloads(
        spark, *(json.dumps(document).replace('"?"', sent) for document in documents)
    )
    assert (
        first["order_id"],
        first["status"],
        first["total_amount"],
        first["items"],
    ) == (sent, status, 10.0, [make_item()])
    assert second["customer"] == make_customer(sent)
    assert third["items"] == [None, make_item() | {"category": sent}]


@pytest.mark.parametrize("brace", ["{", r"\u007B"])
def test_string_item_parses_as_null_alongside_item_with_duplicate_key(spark, brace):
    items_json = (
        r'[{"product_id": "A", "product_id": "B"}, "'
        + brace
        + r'\"product_id\":\"Z\"}"]'
    )
    [row] = parse_payloads(
        spark, json.dumps(order(items="?")).replace('"?"', items_json)
    )
    assert (row["outcome"], row["items"][0]["product_id"], row["items"][1]) == (
        "null_key",
        "B",
        None,
    )


def test_flatten_orders_preserves_all_items_and_positions(spark):
    documents = parse_orders(
        messages(
            spark,
            order(items=[make_item("P-1"), 5, None, make_item("P-1", 2)]),
            order(items=[]),
        )
    )
    lines = flatten_orders(documents).select(
        "item_pos", "product_id", "quantity", "customer_country"
    )
    assert collect_sorted_tuples(lines) == [
        (0, "P-1", 1, "PL"),
        (1, None, None, "PL"),
        (2, None, None, "PL"),
        (3, "P-1", 2, "PL"),
    ]
