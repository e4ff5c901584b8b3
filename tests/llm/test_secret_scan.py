"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from orderflow.llm import queries
from orderflow.llm.secret_scan import PATTERN_KINDS, find_secrets, redact, scan_secrets
from tests.compare import collect_records
from tests.llm.texts import collect_column, make_corpus

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        (text[start:end], target)
        for kind, start, end, target, _ in find_secrets(text, 0.5)
        if kind == "literal"
    ]


def test_detects_pattern_spans_regardless_of_context():
    rng = random.Random(1)
    parts = ["token", "API_KEY", "PassWd", "ſecret", "=", ":", " ", '"', "'", "\n"]
    parts += [
        "AKIA",
        "0123ABCD",
        "0a1b2c3d4e5f",
        "é\U0001f600",
        "+",
        "$x",
        "<",
        ">",
        "{",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert [
            span[:3] for span in find_secrets(text, 0.5) if span[0] in PATTERN_KINDS
        ] == pattern_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "a = \"Zk8!qw\"\nb = a + 'Lm2#'\ndb.password = b",
            [("Zk8!qw", "db.password"), ("Lm2#", "db.password")],
        ),
        ('v = "old-Value1"\nv = "new-Value2"\npwd = v', [("new-Value2", "pwd")]),
        ('RAW=x9Yq!27zz\nexport DB_PASS="${RAW}"', [("x9Yq!27zz", "DB_PASS")]),
        (
            'k = "Qw3"\nk += "rTy7"\nconfig["privateKey"] = f"{k}"',
            [("Qw3", "privateKey"), ("rTy7", "privateKey")],
        ),
        ('It\'s here: {"clientSecret": "#aB3$dE6"}', [("#aB3$dE6", "clientSecret")]),
        ('signing_key: str = "m4de-Up-v4lue"', [("m4de-Up-v4lue", "signing_key")]),
        (
            "pwd := `m4de-Up`; 'passphrase' => 'an0ther-One'",
            [("m4de-Up", "pwd"), ("an0ther-One", "passphrase")],
        ),
        ("<password>m4de!Up</password>", [("m4de!Up", "password")]),
        ("postgres://shop:m4de-Up@db.example/shop", [("m4de-Up", "url.password")]),
        ('dsn = "Server=db;Pwd=m4de!Up;"', [("m4de!Up", "Pwd")]),
        (
            'title = "Zk8!qwLm2#"\npassword_file = "/etc/shop1.pw"\npublic_key = "Zk8!qwLm2#"',
            [],
        ),
        ('pwd = read_input("m4de-Up")\npwd == "m4de-Up"\npwd != "m4de-Up"', []),
        (
            'pwd = "********"\npwd = "${UNKNOWN_1}"\npwd = "<fill in 1>"\nThe key: patience.',
            [],
        ),
        ('token = "m4deUpValue"', []),
    ],
)
def test_detects_literals_propagated_to_sensitive_names(text, expected):
    assert literals(text) == expected


def test_long_constant_chains_take_linear_time():
    assignment_chain = "\n".join(f"v{i + 1} = v{i} + v{i}" for i in range(20_000))
    assert literals('="' * 20_000 + "a=" * 20_000) == []
    assert literals(f'v0 = "x7"\n{assignment_chain}\npwd = v20000') == [("x7", "pwd")]


def test_redact_merges_overlapping_spans(spark):
    docs = scan_secrets(
        make_corpus(
            spark,
            [f"\U0001f600 token={'ab12' * 8} and pwd='m4de-Up'.", "plain", "", None],
        )
    )
    redacted = docs.withColumn("text", redact(col("text"), col("secrets"), "#"))
    assert collect_column(redacted, "text") == [
        "\U0001f600 # and pwd='#'.",
        "plain",
        "",
        None,
    ]


def test_query_matches_regex_reference(spark, medium_corpus):
    texts = collect_column(
        queries.read_table(spark, medium_corpus, "documents"), "text"
    )
    for row in collect_records(queries.secret_spans(spark, medium_corpus)):
        spans = [
            ":".join(map(str, span)) for span in pattern_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in PATTERN_KINDS
        )
        assert set(spans) <= set(row["spans"].split(","))
