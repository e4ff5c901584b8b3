"""Tests for rule-based quality filtering. All junk text is synthetic."""

import re
from collections import Counter

from orderflow.llm import queries
from orderflow.llm.quality_rules import (
    DEFAULT_RULES,
    TextStats,
    apply_rules,
    profile_rules,
)
from tests.compare import collect_sorted_tuples
from tests.llm.texts import TextGenerator, collect_column, make_corpus

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines,
        len(repeated_positions),
    )


def test_measures_match_brute_force_on_edge_cases(spark):
    texts = [None, "", " \n \n", "a a a a a", "a a a a a a", "x\nx\r\nx\n\n\n"]
    texts += ["é \U0001f600\x1c <#>\x0b$", "a b c d e f a b c d e"]
    result = apply_rules(make_corpus(spark, texts), measures=MEASURES).select(
        "doc_id", *MEASURES
    )
    assert collect_sorted_tuples(result) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_default_rule_rejects_junk_and_accepts_prose():
    generator = TextGenerator(1)
    junk_by_rule = {
        "too_few_words": generator.text(9),
        "repeated_phrases": f"{generator.text(8)} " * 3,
        "odd_word_length": "x" * 400 + " y",
        "many_symbols": " | ".join(generator.words(30)),
        "repeated_lines": "home\n" * 9,
        "shouting": generator.text(30).upper(),
        "few_letters": " ".join(map(str, range(100, 130))),
        "stutter": " ".join(f"{word} {word}" for word in generator.words(20)),
        "bullet_list": "\n".join(f"• {generator.text(5)}" for _ in range(6)),
        "teaser_list": "\n".join(f"{generator.text(5)}…" for _ in range(6)),
    }
    prose_stats = TextStats(
        "\n".join(f"{generator.text(25).capitalize()}." for _ in range(4)).encode()
    )
    for name, rejects in DEFAULT_RULES.items():
        assert rejects(TextStats(junk_by_rule[name].encode())) and not rejects(
            prose_stats
        ), name


def test_word_count_and_repeat_ratio_pass_at_exact_thresholds(spark):
    def make_text_with_repeat(n_filler_words):
        return " ".join(
            [
                "aa bb cc dd ee",
                *(f"word{i}x" for i in range(n_filler_words)),
                "aa bb cc dd ee",
            ]
        )

    texts = [
        "aa bb cc dd ee ff gg hh ii jj",
        "aa bb cc dd ee ff gg hh ii",
        make_text_with_repeat(40),
        make_text_with_repeat(39),
    ]
    assert collect_column(apply_rules(make_corpus(spark, texts)), "rejected_by") == [
        None,
        "too_few_words",
        None,
        "repeated_phrases",
    ]


def test_rules_are_ordered_by_rejections_per_cost_and_short_circuit(spark):
    rules = {
        "slow": lambda stats: sum(range(300_000)) > 0 and stats.n_words % 2 == 0,
        "never": lambda stats: sum(range(300_000)) < 0,
        "fast": lambda stats: stats.n_words % 2 == 0,
    }
    docs = make_corpus(spark, ["w " * size for size in range(40)])
    profiles = profile_rules(docs, rules, 1000)
    rates = [(profile.name, round(profile.rejection_rate, 1)) for profile in profiles]
    assert rates == [("fast", 0.5), ("slow", 0.5), ("never", 0)]
    assert (
        collect_column(apply_rules(docs, rules), "rejected_by") == ["fast", None] * 20
    )


def test_query_matches_brute_force_and_agrees_with_labels(spark, medium_corpus):
    result = queries.quality_verdicts(spark, medium_corpus)
    texts = collect_column(
        queries.read_table(spark, medium_corpus, "documents"), "text"
    )
    assert collect_sorted_tuples(result.select("doc_id", *MEASURES)) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]
    labelled = (
        result.join(queries.read_table(spark, medium_corpus, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert not (labelled.base_failed & labelled.kept).any()
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.97
