"""Test data builders. All people, addresses and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.schema import CUSTOMERS, ENVELOPE, ORDER_ITEMS, ORDERS
from orderflow.sources import shop
from orderflow.sources.topic import read_order_stream

SCHEMAS = {
    "order_messages": ENVELOPE,
    "batch_lines": shop.BATCH_LINES,
    "stored_customers": CUSTOMERS.schema,
    "stored_orders": ORDERS.schema,
    "stored_order_items": ORDER_ITEMS.schema,
    "product_catalog": shop.CATALOG,
    "shoppers": shop.SHOPPERS,
    "checkouts": shop.CHECKOUTS,
    "checkout_lines": shop.CHECKOUT_LINES,
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_item(
    product_id="P-1", quantity=1, unit_price=10.0, category="Kitchen"
) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": category,
        "quantity": quantity,
        "unit_price": unit_price,
        "line_total": round(unit_price * quantity, 2),
    }


def make_customer(customer_id="C-1", **fields) -> dict:
    defaults = {
        "full_name": "Ida Müller",
        "email": "ida@shop.example",
        "country": "PL",
        "device": "web",
    }
    return {
        "customer_id": customer_id,
        **defaults,
        "segment": "new",
        "age": 30,
        **fields,
    }


def order(order_id="O-1", **fields) -> dict:
    defaults = {
        "created_at": "2025-07-01T10:00:00+00:00",
        "currency": "EUR",
        "status": "placed",
        "channel": "web",
    }
    details = {
        "payment_method": "card",
        "total_amount": 10.0,
        "customer": make_customer(),
        "items": [make_item()],
    }
    return {"order_id": order_id, **defaults, **details, **fields}


def make_message(
    offset: int,
    payload: dict | str | bytes | None,
    sent_at="2025-07-01T12:00",
    partition=0,
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    data = text.encode() if isinstance(text, str) else text
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": utc(sent_at),
        "payload": data,
    }


def write_rows(path: Path, rows: list[dict], schema: StructType) -> str:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write a shop dataset with the given rows, leaving all other tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


class Topic:
    """A file-backed topic in which each ``send`` produces one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.options = {"path": str(folder), "maxFilesPerTrigger": "1"}

    def send(self, *messages: dict) -> DataFrame:
        """Append messages and return the topic as a streaming DataFrame."""
        # Spark ignores hidden files, so writing then renaming keeps a running stream from reading a partial file.
        name = f"{uuid.uuid4().hex}.parquet"
        Path(write_rows(self.folder / f".{name}", list(messages), ENVELOPE)).rename(
            self.folder / name
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return read_order_stream(self.spark, "parquet", self.options)


class EdgeCaseGenerator(random.Random):
    """Generates random data with frequent invalid values, using small domains to force key collisions."""

    PRODUCTS = [
        "P-1",
        "P-1",
        "P-2",
        "P-3",
        "P-4",
        "P-10",
        "p-1",
        "P-1 ",
        "",
        "P-～",
        "P-\U0001f600",
    ]
    BROKEN = [
        None,
        b"",
        b" ",
        b"null",
        b"[]",
        b"7",
        b"ping",
        b'{"order_id":"O-1","items":[{',
        b"\x1f\x8b\xff",
        b"{}",
    ]

    def maybe(self, value, *edge_cases):
        return value if self.random() < 0.88 else self.choice([None, *edge_cases])

    def code(self, *valid_codes: str):
        value = self.choice(valid_codes)
        return self.maybe(value, "", value.upper(), f"{value} ")

    def amount(self, finite: bool = False):
        non_finite = [] if finite else [float("nan"), float("inf")]
        value = self.choice(
            [5.0, 9.99, 10.0, 19.98, 20.0, round(self.uniform(1, 300), 2)]
        )
        return self.maybe(
            value, 0.0, -4.5, 1.005, 2.675, -0.125, 1e16, 3e12, *non_finite
        )

    def moment(self, start: str, days: int) -> datetime:
        minutes = self.choice([0, 0, 3, 5, 30, 31, 60, 359, 360, 1439])
        return utc(start) + timedelta(
            self.randrange(days), minutes=minutes, microseconds=self.choice([0, 0, 1])
        )

    def customer_id(self) -> str:
        first, second = (f"C-{self.randrange(40)}" for _ in range(2))
        return self.choice(["C-1", first, self.choice([second, "C-1 ", "c-1", ""])])

    def person(self, customer_id) -> dict:
        email = f"user{self.randrange(90)}@shop.example"
        return {
            "customer_id": customer_id,
            "full_name": self.maybe("Zoë", "Zoë", 'Al "7"\t\\', "N" * 40_000),
            "email": self.choice(
                [
                    None,
                    None,
                    "none@unknown.example",
                    self.maybe(email, f" {email.upper()}", ""),
                ]
            ),
            "country": self.code("PL", "UK", "GB"),
            "device": self.code("web"),
            "segment": self.code("new", "returning"),
            "age": self.maybe(self.choice([18, 29, 30, 75]), -1, 76),
        }

    def header(self, order_id, created_at: datetime, finite: bool = False) -> dict:
        return {
            "order_id": order_id,
            "created_at": self.maybe(created_at),
            "currency": self.code("EUR"),
            "status": self.code("placed", "paid", "cancelled"),
            "channel": self.code("web", "mobile"),
            "payment_method": self.code("card", "cod"),
            "total_amount": self.amount(finite),
        }

    def line(self, product_id, finite: bool = False) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.code("Kettle"),
            "category": self.code("Café", "Café", "Toys"),
            "quantity": self.maybe(self.choice([1, 1, 1, 2]), 0, -1, 2_147_483_647),
            "unit_price": self.amount(finite),
            "line_total": self.amount(finite),
        }

    def payload(self) -> bytes | None:
        if self.random() < 0.08:
            return self.choice(self.BROKEN)
        document = self.header(
            self.maybe(f"O-{self.randrange(250, 330)}", 7, ""),
            self.moment("2025-07-13", 2),
            True,
        )
        if created_at := document["created_at"]:
            shifted = created_at.astimezone(timezone(timedelta(hours=-5)))
            naive = created_at.replace(tzinfo=None)
            document["created_at"] = self.maybe(
                self.choice([created_at, shifted, naive]).isoformat(), "2025", "soon"
            )
        items = [
            self.line(self.choice(self.PRODUCTS), True)
            for _ in range(self.randint(1, 4))
        ]
        items[0]["quantity"] = self.maybe(items[0]["quantity"], "2", 2.0, {"n": 2})
        items[-1] = self.maybe(
            items[-1], 5, {}, items[-1] | {"gift": {"fee": -1.5e3}, "unit_price": "1.5"}
        )
        document["customer"] = self.maybe(self.person(self.customer_id()), "guest")
        document["items"] = self.maybe(items, [], {})
        document |= self.choice(
            [
                {},
                {},
                {"note": 'say "a": 1, \\'},
                {"tags 2": [1, None]},
                {"Status": True},
            ]
        )
        return json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        ).encode()

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def messages(self, n: int) -> list[dict]:
        offsets = self.sample(range(n + 20), n)
        rows = [
            {"msg_partition": self.choice([0, 0, 1, 5]), "msg_offset": offset}
            for offset in offsets
        ]
        for row in rows:
            first_day = f"2025-07-{5 + 4 * row['msg_offset'] // n:02d}"
            row |= {"msg_time": self.moment(first_day, 2), "payload": self.payload()}
        return self.with_copies(rows)


def write_edge_case_shop(folder: Path, seed: int = 0) -> str:
    """Write a small dataset of nulls, duplicates, ties, near-identical keys, malformed messages and extreme amounts."""
    gen = EdgeCaseGenerator(seed)
    products = sorted(set(gen.PRODUCTS))
    lines = []
    for arrival_no in gen.sample(range(10_000), 120):
        person = gen.person(gen.maybe(gen.customer_id()))
        header = (
            gen.header(
                gen.maybe(f"O-{gen.randrange(280, 320)}"), gen.moment("2025-07-01", 2)
            )
            | person
        )
        header |= {
            "batch_id": gen.choice([2, 3, 7]),
            "arrival_no": arrival_no,
            "customer_country": person["country"],
        }
        for item_pos in range(gen.randint(1, 3)):
            lines.append(
                header
                | gen.line(gen.maybe(gen.choice(products)))
                | {"item_pos": item_pos}
            )
    date_ranges = [("2025-04-25", 70), ("2025-06-30", 1)]
    return write_shop(
        folder,
        order_messages=gen.messages(300),
        batch_lines=gen.with_copies(lines),
        stored_customers=[
            gen.person(customer_id)
            for customer_id in ["", *(f"C-{n}" for n in range(1, 60, 2))]
        ],
        stored_orders=[
            gen.header(f"O-{n}", gen.moment(*gen.choice(date_ranges)))
            | {"customer_id": gen.maybe(gen.customer_id())}
            for n in range(300)
        ],
        stored_order_items=[
            gen.line(product_id) | {"order_id": f"O-{n}"}
            for n in range(5, 305)
            for product_id in gen.choice(
                [["P-1"], gen.sample(products, gen.choice([1, 2, 3, 7]))]
            )
        ],
        product_catalog=[
            gen.line(product_id) for product_id in [*products[:-2], "P-unsold"]
        ],
        shoppers=[
            gen.person(None) | {"customer_no": customer_no}
            for customer_no in [*range(1, 9), 1_234_567]
        ],
        checkouts=[
            gen.header(None, None)
            | {"order_no": order_no, "created_at": gen.moment("2025-07-15", 2)}
            | {"customer_no": gen.maybe(gen.randrange(12), 1_234_567)}
            for order_no in [*range(50), 12_345_678]
        ],
        checkout_lines=gen.with_copies(
            [
                gen.line(gen.maybe(gen.choice(gen.PRODUCTS)))
                | {"order_no": order_no, "line_no": line_no}
                for order_no in [*range(3, 53), 12_345_678]
                for line_no in gen.sample(range(1, 13), gen.randint(1, 4))
            ]
        ),
    )
