from pyspark.sql.functions import col, expr, lit

from orderflow.llm.corpus import key_columns, join_distinct_doc_results, settle
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import DOCUMENTS


def test_join_returns_one_row_per_matched_document_and_shuffles_each_side_once(
    spark, as_if_large, capsys
):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "unlisted"),
        (2, "a"),
        (None, "b"),
        (None, "b"),
        (None, None),
        (3, "unlisted"),
    ]
    docs = make_df(spark, rows, DOCUMENTS).withColumns(
        {"key": lit("mine"), "tags": expr("map('a', 1)")}
    )
    doc_results = (
        docs.filter("NOT text <=> 'unlisted'")
        .select(*key_columns(), lit(7).alias("n"))
        .distinct()
    )
    joined = join_distinct_doc_results(
        docs, settle(doc_results, "listed"), {"n_chars": col("found.n")}
    )
    joined.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert joined.columns == docs.columns
    assert collect_sorted_tuples(joined.select("doc_id", "text")) == [
        (None, None),
        (None, "b"),
        (1, "a"),
        (2, "a"),
    ]
    assert set(collect_sorted_tuples(joined.select("n_chars", "key", "tags.a"))) == {
        (7, "mine", 1)
    }
