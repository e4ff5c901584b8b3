"""Contract tests for every operator and pipeline stage on malformed and edge-case input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orderflow.llm.compression_quality import fit_quality_model, score_quality
from orderflow.llm.decontamination import mark_contaminated
from orderflow.llm.language import fit_language_model, identify_languages
from orderflow.llm.line_dedup import dedupe_lines
from orderflow.llm.mixing import assign_cyclic_weights, mix_sources
from orderflow.llm.quality_rules import apply_rules
from orderflow.llm.secret_scan import scan_secrets
from orderflow.llm.simhash import group_near_duplicates
from orderflow.llm.suffix_dedup import remove_repeats
from orderflow.llm.toxicity import fit_toxicity_model, score_toxicity
from orderflow.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import collect_records, collect_sorted_tuples
from tests.llm.texts import BENCHMARK, DOCUMENTS, LABELS, TextGenerator

PASSAGE = TextGenerator(1).text(40)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "text_key",
    "docs",
    "found",
    "kept",
    "line",
    "label",
    "size",
    "node",
    "count",
    "items",
    "score",
    "a.`b",
]


def labels(docs):
    return make_df(
        docs.sparkSession,
        [(1, 1, 0), (1, 0, 1), (2, 0, 1), (3, None, None), (4, 1, 0), (None, 1, 1)],
        LABELS,
    )


OPERATORS = {
    "decontamination": lambda docs: mark_contaminated(
        docs, make_df(docs.sparkSession, [(1, PASSAGE)], BENCHMARK)
    ),
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))),
    "language": lambda docs: identify_languages(
        docs, fit_language_model(docs, n_steps=5)
    ),
    "simhash": group_near_duplicates,
    "compression": lambda docs: score_quality(
        docs, fit_quality_model(docs, labels(docs))
    ),
    "rules": apply_rules,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, labels(docs), n_steps=5)
    ),
    "lines": dedupe_lines,
    "suffixes": remove_repeats,
    "secrets": scan_secrets,
}
EXPECTED_FOR_NULL_TEXT = {
    "decontamination": {"contaminated": False, "n_items": 0, "containment": 0.0},
    "mixing": {"size": 0, "source_size": 0, "target": 0.0, "copies": 0},
    "language": {"lang_pred": "und", "lang_score": 0.0, "lang_spans": []},
    "simhash": {
        "fingerprint": 0,
        "component_id": None,
        "component_rows": 2,
        "is_representative": True,
    },
    "compression": {"quality_score": 0.5},
    "rules": {"kept": False, "rejected_by": "too_few_words"},
    "toxicity": {"toxicity_score": 0.0, "worst_word_no": None},
    "lines": {"text": None, "n_lines": 0, "n_removed_lines": 0},
    "suffixes": {"deduped": {"spans": [], "kept": b""}},
    "secrets": {"secrets": []},
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    generator = TextGenerator(2)
    rows = [(1, PASSAGE, "aa", "s", 1)] * 2 + [
        (1, generator.text(30), "bb"),
        (None, generator.text(30), "aa", ""),
    ]
    rows += [
        (2, None, "aa", "s"),
        (3, ""),
        (4, " \n\t"),
        (None, None),
        (5, "\0\U0001f600İ"),
    ]
    rows += [(-(2**63), "x" * 300_000), (2**63 - 1, generator.text(150_000), "bb", "s")]
    invalid_utf8 = spark.sql("SELECT 6L, string(X'61FF20C328'), 'aa', 's', 5L")
    docs = make_df(spark, rows, DOCUMENTS).union(invalid_utf8)
    return materialize(
        docs.select(
            "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        ).coalesce(2),
        "odd",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    output_columns = EXPECTED_FOR_NULL_TEXT[name].keys()
    assert sorted(result.columns) == sorted({*odd_docs.columns, *output_columns})
    assert collect_sorted_tuples(
        result.drop("text", *output_columns)
    ) == collect_sorted_tuples(odd_docs.drop("text", *output_columns))
    row, duplicate_row = collect_records(result.filter("n_chars = 1"))
    assert row == duplicate_row and "mine" not in [
        row[column] for column in output_columns
    ]


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty", "all_null"])
def test_operators_handle_empty_and_all_null_input(spark, name, n_rows):
    result = OPERATORS[name](make_df(spark, [{}] * n_rows, DOCUMENTS).coalesce(1))
    assert (
        collect_records(result.select(*EXPECTED_FOR_NULL_TEXT[name]))
        == [EXPECTED_FOR_NULL_TEXT[name]] * n_rows
    )


EXPECTED_ROW_COUNTS = {
    "quality_rules": 5,
    "line_dedup": 12,
    "simhash_near_dedup": 8,
    "benchmark_decontamination": 10,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_passthrough_columns_and_handle_empty_input(
    spark, odd_docs, tmp_path, name, stage
):
    make_df(spark, [(1, PASSAGE)], BENCHMARK).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = stage(spark, odd_docs, str(tmp_path))
    rows = collect_records(result.drop("text"))
    assert result.drop("copy_no").columns == odd_docs.columns
    assert rows and len(rows) == EXPECTED_ROW_COUNTS.get(name, len(rows))
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}
    assert stage(spark, odd_docs.limit(0), str(tmp_path)).isEmpty()
