import re

import pytest

from orderflow.llm import queries
from orderflow.llm.decontamination import find_benchmark_items, mark_contaminated
from tests.builders import make_df
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.llm.texts import BENCHMARK, TextGenerator, collect_column, make_corpus


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force(texts, items):
    benchmark_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    containments = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in benchmark_shingles
    )
    return [row for row in containments if row[2] >= 0.8]


@pytest.mark.parametrize("block_bytes", [8 << 20, 6000])
def test_finds_benchmark_items_across_item_and_document_sizes(spark, block_bytes):
    generator = TextGenerator(1)
    passages = [
        generator.text(size)
        for size in (5, 6, 9, 14, 20, 37, 70, 400)
        for _ in range(2)
    ]
    items = list(enumerate([*passages, passages[5], None, "", generator.text(4)]))
    texts = [None, "", *passages]
    for passage in passages:
        words = passage.split()
        texts += [
            f"{generator.text(size)}. {passage.title()}! {generator.text(size)}"
            for size in (3, 4000)
        ]
        texts.append(
            f"{generator.text(50)} {generator.edited(passage, 1)} {generator.text(50)}"
        )
        texts.append(
            " ".join(
                words[len(words) // 2 :]
                + generator.words(900)
                + words[: len(words) // 2 + 2]
            )
        )
    benchmark = make_df(spark, items + items[:3], BENCHMARK)
    matches = find_benchmark_items(
        make_corpus(spark, texts), benchmark, block_bytes=block_bytes
    )
    assert collect_sorted_tuples(matches.drop("text_key")) == brute_force(texts, items)


def test_containment_threshold_is_inclusive(spark):
    docs = make_corpus(spark, ["x a b c d e f g h x", "x a b c d e f g x x", None])
    marked = mark_contaminated(
        docs, make_df(spark, [(None, "a b c d e f g h i")], BENCHMARK)
    )
    expected = [(0, True, 1, 0.8), (1, False, 0, 0.0), (2, False, 0, 0.0)]
    assert (
        collect_sorted_tuples(
            marked.select("doc_id", "contaminated", "n_items", "containment")
        )
        == expected
    )


@pytest.mark.parametrize("items", [[], [(1, None), (2, "a b")]])
def test_no_contamination_without_usable_benchmark_items(spark, items):
    marked = mark_contaminated(
        make_corpus(spark, ["a b c d e f"]), make_df(spark, items, BENCHMARK)
    )
    assert collect_column(marked, "contaminated") == [False]


def test_query_matches_sql_shingle_join(spark, medium_corpus):
    marked = queries.benchmark_contamination(spark, medium_corpus)
    assert_matches_sql(marked, queries.BENCHMARK_CONTAMINATION_SQL, medium_corpus)
    assert any(collect_column(marked, "contaminated"))
