import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from orderflow.llm import queries
from orderflow.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import DOCUMENTS, TextGenerator, collect_column, make_corpus


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in nodes]


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\ttwo",
        "É a b C\x1cd e",
        "a b c d",
        "a a a a a b",
        TextGenerator(1).text(70_000),
    ]
    actual = collect_column(
        group_near_duplicates(make_corpus(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    ("distance", "max_variants"), [(3, 1 << 22), (3, 20_000), (2, 100), (0, 1000)]
)
def test_link_fingerprints_yields_same_components_as_brute_force(
    spark, distance, max_variants
):
    rng = random.Random(2)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(150):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    nodes = sorted({value - 2**64 * (value >> 63) for value in values})
    close_pairs = [
        pair
        for pair in itertools.combinations(nodes, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    edges = link_fingerprints(
        make_df(spark, [(node,) for node in nodes], "node long"), distance, max_variants
    )
    assert components(nodes, collect_sorted_tuples(edges)) == components(
        nodes, close_pairs
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    first = TextGenerator(3).text(80)
    second = TextGenerator(4).text(80)
    rows = [
        (5, first),
        (3, first.upper()),
        (3, first.upper()),
        (None, first),
        (None, second),
        (8, None),
        (7, ""),
    ]
    deduped = drop_near_duplicates(make_df(spark, rows, DOCUMENTS)).select(
        "doc_id", "component_id", "component_rows"
    )
    assert collect_sorted_tuples(deduped) == [(None, None, 1), (3, 3, 4), (7, 7, 2)]


def test_query_matches_brute_force(spark, medium_corpus, as_if_large):
    fingerprints = list(
        map(
            fingerprint,
            collect_column(
                queries.read_table(spark, medium_corpus, "documents"), "text"
            ),
        )
    )
    doc_ids = range(len(fingerprints))
    pairs = itertools.combinations(doc_ids, 2)
    close_pairs = [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    expected = list(
        zip(
            doc_ids,
            (f"{value:016x}" for value in fingerprints),
            components(doc_ids, close_pairs),
        )
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, medium_corpus))
        == expected
    )
