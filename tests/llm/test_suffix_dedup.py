import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import queries
from orderflow.llm.suffix_dedup import remove_repeats
from orderflow.llm.suffix_sort import multikey_quicksort
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import DOCUMENTS, TextGenerator, collect_column, make_corpus


def brute_force(texts, min_length):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            {
                "spans": spans,
                "kept": bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            }
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=1, max_size=80))
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    keys = np.array(strings, np.uint64)
    ranks = multikey_quicksort(
        lambda rows, depths: keys[rows, depths + 1], 3, keys[:, 0]
    )
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 4 << 20), (100, 6000), (37, 9000)]
)
def test_remove_repeats_matches_brute_force(spark, length, bucket_bytes):
    generator = TextGenerator(1, "ba kö mi 語 ren \U0001f600")
    passage = generator.text(40)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 900, generator.text(9000)]
    for _ in range(60):
        texts.append(
            f"{generator.text(generator.randint(0, 30))} {generator.edited(passage, generator.randint(0, 2))}"
        )
        texts.append(generator.edited(generator.choice(texts[7:]), 2))
    texts += [texts[6][30_000:], passage[:20], passage[20:45]]
    result = remove_repeats(
        make_corpus(spark, texts), length, bucket_bytes=bucket_bytes
    )
    assert collect_column(result, "deduped") == brute_force(texts, length)


def test_handles_hot_tokens_from_small_alphabet(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab\0", [8, 8, 1], k=rng.randrange(400))) for _ in range(40)
    ]
    assert collect_column(
        remove_repeats(make_corpus(spark, texts), 14, 1, 1500), "deduped"
    ) == brute_force(texts, 14)


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    text = TextGenerator(3).text(50)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (None, text.upper()),
        (0, text.upper()),
    ]
    result = remove_repeats(make_df(spark, rows, DOCUMENTS)).selectExpr(
        "doc_id", "length(deduped.kept) > 0"
    )
    assert collect_sorted_tuples(result) == [
        (None, True),
        (0, False),
        (1, True),
        (1, True),
        (2, False),
        (2, False),
    ]


def test_query_matches_brute_force(spark, medium_corpus):
    texts = collect_column(
        queries.read_table(spark, medium_corpus, "documents"), "text"
    )
    expected = []
    for doc_id, (text, result) in enumerate(zip(texts, brute_force(texts, 100))):
        n_bytes = len(text.encode())
        kept_bytes = result["kept"]
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(result["spans"]),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, medium_corpus))
        == expected
    )
