"""Tests for the language, quality and toxicity classifiers. All languages, junk text and insults are synthetic."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from orderflow.llm import queries
from orderflow.llm.compression_quality import fit_quality_model, score_quality
from orderflow.llm.language import (
    fit_language_model,
    forward_backward,
    identify_languages,
)
from orderflow.llm.recurrent import ForwardPass, init_parameters
from orderflow.llm.toxicity import fit_toxicity_model, score_toxicity
from orderflow.llm.training import sample_by_table
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    DOCUMENTS,
    LABELS,
    TextGenerator,
    collect_column,
    make_corpus,
)


def held_out(spark, folder, query, table):
    ground_truth = queries.read_table(spark, folder, table)
    return (
        query(spark, folder)
        .where("held_out")
        .join(ground_truth, "doc_id")
        .toArrow()
        .to_pandas()
    )


def test_sample_is_bounded_balanced_and_reweighted(spark):
    docs = make_corpus(
        spark, [f"text {i:04d}" for i in range(1000)] + ["text 0000"] * 50
    )
    labels = make_df(
        spark,
        [(i, int(i >= 900)) for i in range(1000)] * 2 + [(None, 1), (3, None), (4, 7)],
        LABELS,
    )
    sample = sample_by_table(docs, labels, "quality", 100, 1 << 20)
    assert (
        len(set(sample.texts)) == len(sample) == 100 and 35 <= sample.labels.sum() <= 65
    )
    assert [
        sample.weights[sample.labels == label].sum() for label in (0, 1)
    ] == pytest.approx([900, 100])
    assert len(sample_by_table(docs, labels, "quality", 100, 95)) == 10


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 2])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual_marginals, actual_transition_counts = forward_backward(
        scores, lengths, transitions
    )
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_transition_counts, transition_counts
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark):
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "zhe pry wüx gna ej ц"),
    }

    def make_text(lang, words_per_half):
        return f"{generators[lang].text(words_per_half)} ok {generators[lang].text(words_per_half)}"

    rows = [
        (doc_id, make_text(lang, 30), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 30)
    ]
    model = fit_language_model(
        make_df(spark, rows + [(98, "no label", None), (99, "123", "cc")], DOCUMENTS)
    )
    assert (
        model.languages == ["aa", "bb"]
        and model.transitions[0, 0] > model.transitions[0, 1]
    )
    first = make_text("aa", 5)
    second = make_text("bb", 16)
    predictions = identify_languages(
        make_corpus(
            spark, [f"{first}, {second}", "12 + 3!", None, make_text("aa", 15_000)]
        ),
        model,
    )
    assert collect_column(predictions, "lang_pred") == ["bb", "und", "und", "aa"]
    assert collect_column(predictions, "lang_score") == pytest.approx(
        [0.75, 0, 0, 1], abs=0.02
    )
    assert collect_column(predictions, "lang_spans")[0] == [
        {"start": 0, "end": len(first), "lang": "aa"},
        {"start": len(first) + 2, "end": len(first) + 2 + len(second), "lang": "bb"},
    ]


def test_language_model_is_accurate_on_holdout(spark, medium_corpus):
    predictions = held_out(
        spark, medium_corpus, queries.document_languages, "documents"
    )
    assert (
        predictions.lang == predictions.lang_pred
    ).mean() >= 0.98 and predictions.score.between(0, 1).all()
    assert set(predictions.doc_id) == {
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }


def test_quality_score_uses_full_text(spark):
    generator = TextGenerator(3)

    def make_junk(n_words):
        return "$$$ ".join(generator.words(n_words))

    docs = make_corpus(
        spark, [generator.text(200) if i % 2 else make_junk(200) for i in range(120)]
    )
    model = fit_quality_model(
        docs, make_df(spark, [(i, i % 2) for i in range(120)], LABELS)
    )
    texts = [
        generator.text(40),
        generator.text(30_000),
        make_junk(40),
        generator.text(1000) + make_junk(20_000),
    ]
    scores = collect_column(
        score_quality(make_corpus(spark, texts), model), "quality_score"
    )
    assert [round(score) for score in scores] == [1, 1, 0, 0]


def test_quality_model_is_accurate_and_calibrated_on_holdout(spark, large_corpus):
    predictions = held_out(spark, large_corpus, queries.quality_scores, "labels")
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() >= 0.85
    assert predictions.score.mean() == pytest.approx(
        predictions.quality.mean(), abs=0.03
    )
    assert predictions.predicted.eq(predictions.score >= 0.3).all()


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    parameters = {
        name: rng.normal(size=values.shape)
        for name, values in init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    gradients, grad_inputs = ForwardPass(parameters, inputs, training=True).gradients(
        grad_logits
    )
    for values, gradient in [
        (inputs, grad_inputs),
        *((parameters[name], gradients[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(parameters, inputs).logits @ grad_logits
            values[index] += 1e-7
            after = ForwardPass(parameters, inputs).logits @ grad_logits
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)
            values[index] -= 1e-7


def test_detects_single_insult_anywhere_in_long_text(spark):
    generator = TextGenerator(5)
    insults = ["grumblewort", "snarkpox", "vilefen"]

    def make_text(n_words, insult_pos=None):
        words = generator.words(n_words)
        return " ".join(
            words
            if insult_pos is None
            else [*words[:insult_pos], generator.choice(insults), *words[insult_pos:]]
        )

    docs = make_corpus(
        spark,
        [
            make_text(120, generator.randrange(120) if i % 4 == 0 else None)
            for i in range(400)
        ],
    )
    model = fit_toxicity_model(
        docs, make_df(spark, [(i, None, int(i % 4 == 0)) for i in range(400)], LABELS)
    )
    positions = [0, 15, 16, 23, 24, 9999, 20_000]
    texts = [
        *(make_text(20_000, pos) for pos in positions),
        make_text(20_000),
        make_text(2),
        None,
    ]
    scored = score_toxicity(make_corpus(spark, texts), model)
    assert [score >= 0.3 for score in collect_column(scored, "toxicity_score")] == [
        True
    ] * len(positions) + [False] * 3
    assert collect_column(scored, "worst_word_no")[: len(positions)] == pytest.approx(
        positions, abs=2
    )


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, large_corpus):
    predictions = held_out(spark, large_corpus, queries.toxicity_scores, "labels")
    positive_rates = predictions.predicted.groupby(predictions.toxic).mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.quality_scores, queries.toxicity_scores],
)
def test_no_leakage_from_holdout_labels_or_source_column(
    spark, small_corpus, tmp_path, query
):
    baseline = query(spark, small_corpus)
    is_held_out = col("doc_id").isin(
        [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                baseline.where("held_out").select("doc_id")
            )
        ]
    )
    docs, labels = (
        queries.read_table(spark, small_corpus, name)
        for name in ("documents", "labels")
    )
    altered_columns = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    docs.withColumns(altered_columns).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_column(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_column(baseline, "score"), abs=1e-4
    )
