import math
import random
from collections import Counter
from fractions import Fraction

import pytest
import xxhash

from orderflow.llm import line_dedup, queries
from orderflow.llm.line_dedup import dedupe_lines
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import DOCUMENTS, TextGenerator, collect_column, make_corpus


def brute_force(texts, threshold=0.8):
    seen, deduped_texts = [], []
    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            words = set(line.encode().split())
            if not words or not any(
                len(words & other) / len(words | other) >= threshold for other in seen
            ):
                kept_lines.append(line)
            seen.append(words)
        deduped_texts.append(None if text is None else "\n".join(kept_lines))
    return deduped_texts


@pytest.mark.parametrize(
    ("threshold", "n_counters"), [(0.8, 1 << 20), (0.5, 7), (1.0, 64)]
)
def test_dedupe_lines_matches_brute_force(spark, as_if_large, threshold, n_counters):
    generator = TextGenerator(1)
    lines = [
        generator.text(size)
        for size in (1, 2, 3, 4, 5, 9, 10, 20, 45, 400)
        for _ in range(5)
    ]
    for _ in range(700):
        lines.append(generator.edited(generator.choice(lines), generator.randint(0, 3)))
    random.Random(2).shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    assert collect_column(
        dedupe_lines(make_corpus(spark, texts), threshold, n_counters), "text"
    ) == brute_force(texts, threshold)


def test_salting_hot_tokens_preserves_matches(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "40"})
    monkeypatch.setattr(line_dedup, "_CELL_LINES", 20)
    monkeypatch.setattr(line_dedup, "_SAMPLED_SHARE", 1.0)
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(3, 9))) for _ in range(500)
    ]
    assert collect_column(
        dedupe_lines(make_corpus(spark, texts)), "text"
    ) == brute_force(texts)


def test_dedupe_lines_handles_edge_cases(spark):
    rows = [
        (1, "a b c d\n\n \t"),
        (2, "a b c d e\n\nA b c d\nd\tc  b a a\r"),
        (3, "a b c d e f"),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, "twice\ntwice"),
        (6, "twice\ntwice"),
        (None, "first of all"),
        (0, "first of all\nown"),
    ]
    result = dedupe_lines(make_df(spark, rows, DOCUMENTS)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert collect_sorted_tuples(result) == [
        (None, "first of all", 1, 0),
        (0, "own", 2, 1),
        (1, "a b c d\n\n \t", 3, 0),
        (2, "\nA b c d", 4, 2),
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, "", 1, 0),
        (6, "twice", 2, 1),
        (6, "twice", 2, 1),
    ]


@pytest.fixture
def steps(monkeypatch):
    """Record the number of rows written by each step of the operator and print its query plan."""
    row_counts = {}
    original_settle = line_dedup.settle

    def settle_spy(df, label):
        df.explain()
        materialized = original_settle(df, label)
        row_counts[label] = row_counts.get(label, 0) + materialized.count()
        return materialized

    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    return row_counts


def test_fetches_only_candidate_lines(spark, as_if_large, steps):
    generator = TextGenerator(5)
    lines = [generator.text(30) for _ in range(300)]
    whitespace_variants = [
        line.replace(" ", 2 * separator)
        for line, separator in zip(lines, " \t\x0b\x0c\r")
    ]
    texts = [
        "\n".join(lines),
        "\n".join(lines[100:]),
        "\n".join([*whitespace_variants, "\x0b\x0c\r"]),
    ]
    assert collect_column(dedupe_lines(make_corpus(spark, texts)), "text") == [
        texts[0],
        "",
        "\x0b\x0c\r",
    ]
    assert steps["line-sketches"] == len(lines) + len(whitespace_variants)
    assert steps["candidate-lines"] == 2 * len(whitespace_variants)


def test_resolves_large_near_duplicate_cluster_before_join_without_python_udfs(
    spark, steps, capsys
):
    generator = TextGenerator(3)
    line = generator.text(60)
    result = dedupe_lines(
        make_corpus(spark, [line, *(generator.edited(line, 2) for _ in range(3000))])
    )
    result.explain()
    assert sum(collect_column(result, "n_removed_lines")) == 3000
    assert steps["suspects"] < 3000
    plans = capsys.readouterr().out
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))
    assert "AS levels" not in plans, "the counters would be copied into every row"


def test_word_counts_are_partially_aggregated_before_union(spark, steps, capsys):
    line_dedup._build_frequency_sketch(
        make_corpus(spark, ["a b a", "b\nc"]).select(*line_dedup.key_columns(), "text"),
        64,
    )
    plan_fragment = (
        capsys.readouterr().out.partition("Union")[2].partition("Generate explode")[0]
    )
    assert "partial_count" in plan_fragment and steps == {"word-counters": 1}


def test_bloom_filter_prunes_non_candidate_texts_before_shuffle(
    spark, as_if_large, steps, capsys
):
    generator = TextGenerator(6)
    texts = [generator.text(100) for _ in range(1500)]
    docs = line_dedup.settle(
        make_corpus(spark, [*texts, generator.edited(texts[7], 2)]), "docs"
    )
    original_conf = spark.conf.getAll
    assert collect_column(dedupe_lines(docs), "text") == [*texts, ""]
    assert any(
        "might_contain" in plan_line and "text#" in plan_line
        for plan_line in capsys.readouterr().out.splitlines()
    )
    assert spark.conf.getAll == original_conf


def test_parity_bitmap_covers_every_token_of_short_and_long_lines(spark):
    rng = random.Random(7)
    rows, expected = [], []
    for size in (1, 15, 16, 17, 63, 64, 65, 300):
        tokens, bitmap = [rng.getrandbits(55) for _ in range(size)], 0
        for token in tokens:
            bitmap ^= (token & 1) << (token >> 32) % 64
        rows.append((tokens,))
        expected.append(bitmap)
    actual = (
        make_df(spark, rows, "tokens array<long>")
        .select(line_dedup._parity_bitmap("{token} & 1L"))
        .collect()
    )
    assert sorted(bitmap % (1 << 64) for (bitmap,) in actual) == sorted(expected)


def test_removes_exact_duplicates_before_tokenization(spark, steps, capsys):
    assert collect_column(
        dedupe_lines(make_corpus(spark, ["a b\nc", " a b\t\nc\nd"])), "text"
    ) == ["a b\nc", "d"]
    plan = next(
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "copy_no" in plan
    )
    downstream, _, upstream = plan.partition("copy_no")
    assert "array_distinct" in downstream and "lambdafunction" not in upstream
    assert steps["line-sketches"] == 3


def test_skips_reverification_when_all_candidates_are_later_and_already_matched(
    spark, steps
):
    generator = TextGenerator(8)
    lines = [generator.text(30) for _ in range(20)]
    reversed_lines = [" ".join(reversed(line.split())) for line in lines]
    assert collect_column(
        dedupe_lines(make_corpus(spark, lines + reversed_lines)), "text"
    ) == lines + [""] * len(lines)
    assert steps["likely-lines"] == 0


@pytest.mark.parametrize(
    "threshold", ["1/10", "1/2", "2/3", "3/4", "4/5", "8/9", "99/100", "1"]
)
def test_prefilter_accepts_max_difference_within_threshold(spark, threshold):
    exact_threshold = Fraction(threshold)
    df = make_df(
        spark,
        [(size, size // exact_threshold - size) for size in range(1, 400)],
        "size int, n_added int",
    )
    assert df.where(
        ~line_dedup._JaccardThreshold(float(exact_threshold)).may_differ_by(
            df["n_added"], df["size"]
        )
    ).isEmpty()


@pytest.mark.parametrize("n_counters", [1, 4, 256])
def test_frequency_sketch_has_levels_for_zero_and_nonzero_counters(spark, n_counters):
    words = TextGenerator(9).text(200).split()
    counts = Counter(
        xxhash.xxh64_intdigest(word.encode(), 42) % n_counters for word in words
    )
    texts = make_corpus(spark, [" ".join(words)]).select(
        *line_dedup.key_columns(), "text"
    )
    (levels,) = (
        spark.range(1)
        .select(line_dedup._build_frequency_sketch(texts, n_counters).levels)
        .first()
    )
    assert levels == [
        math.floor(4 * math.log2(counts[i] + 1)) for i in range(n_counters)
    ]


def test_query_matches_brute_force(spark, small_corpus):
    texts = collect_column(queries.read_table(spark, small_corpus, "documents"), "text")
    assert collect_column(
        queries.deduplicated_lines(spark, small_corpus), "text"
    ) == brute_force(texts)
