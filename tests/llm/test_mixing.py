import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from orderflow.llm import queries
from orderflow.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import DOCUMENTS

WEIGHTS = "source string, weight double"


def make_sized_documents(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return make_df(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(doc_specs)
        ],
        DOCUMENTS,
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents(
        spark, dict.fromkeys(["b", None, "\U0001f600", "～", "B", ""], [1, 1])
    )
    expected = {"": 5, "B": 2, "b": 1, "～": 5, "\U0001f600": 2, None: 1}
    assert (
        dict(collect_sorted_tuples(assign_cyclic_weights(docs, (5, 2, 1)))) == expected
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, as_if_large):
    """Source ``a`` is capped at 30 of 1,300 words. Its excess raises ``b`` from 325 to 847, above its cap of 810."""
    docs = make_sized_documents(
        spark, {"a": [4, 6], "b": [10] * 27, None: [10] * 102 + [0]}
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    by_source = mixed.groupBy("source", "source_size", F.round("target", 6))
    totals = by_source.agg(F.sum(expr("size * copies")), F.max("copies"))
    assert collect_sorted_tuples(totals) == [
        (None, 1020, 460.0, 460, 1),
        ("a", 10, 30.0, 30, 3),
        ("b", 270, 810.0, 810, 3),
    ]
    assert collect_sorted_tuples(
        explode_copies(mixed).where("doc_id = 0").select("copy_no")
    ) == [(1,), (2,), (3,)]


def test_sample_has_fixed_size_and_respects_odds(spark):
    docs = make_sized_documents(spark, {"a": [5] * 6000, "unlisted": [5] * 2000})
    odds = when(col("doc_id") % 2 == 0, 9).otherwise(1)
    mixed = (
        mix_sources(docs, make_df(spark, [("a", 1.0)], WEIGHTS), share=9 / 8, odds=odds)
        .toArrow()
        .to_pandas()
    )
    source_a = mixed[mixed.source == "a"]
    assert (
        set(source_a.copies) == {1, 2}
        and mixed.copies.sum() == source_a.copies.sum() == 9000
    )
    assert list(source_a.groupby(source_a.doc_id % 2).copies.mean()) == pytest.approx(
        [1.75, 1.25], abs=0.03
    )


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    docs = make_sized_documents(spark, {"a": [100], "b": [100]})
    mixed = mix_sources(docs, make_df(spark, [("a", 1.7), ("b", 0.3)], WEIGHTS))
    assert collect_sorted_tuples(mixed.select("source", "copies")) == [
        ("a", 2),
        ("b", 0),
    ]


def test_query_meets_targets_regardless_of_partitioning(
    spark, medium_corpus, configure
):
    baseline = queries.source_mix(spark, medium_corpus)
    mixed = baseline.toArrow().to_pandas()
    sources = mixed.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), size=("source_size", "max")
    )
    assert sources.target.sum() == pytest.approx(mixed["size"].sum())
    assert (sources.target <= 3 * sources["size"]).all() and (
        mixed.taken <= 3 * mixed["size"]
    ).all()
    assert np.allclose(sources.taken, sources.target, rtol=0.01)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(baseline, queries.source_mix(spark, medium_corpus))
