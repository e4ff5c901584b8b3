from collections import defaultdict

import corpus_pipeline
from tests.builders import make_df
from tests.compare import collect_records
from tests.llm.texts import BENCHMARK, DOCUMENTS, TextGenerator


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator(1)
    footer = generator.text(12)
    question = generator.text(30)
    clean_texts = {doc_id: generator.text(100) for doc_id in range(6)}
    long_doc_words = generator.words(6000)
    clean_texts[6] = " ".join(long_doc_words)
    texts = clean_texts | {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{footer}",
        # Document 6 with different line breaks, so only SimHash detects it as a duplicate.
        7: "\n".join(
            " ".join(long_doc_words[start : start + 60]) for start in range(0, 6000, 60)
        ),
        8: generator.text(50).upper(),
        9: f"{generator.text(200)} {question} {generator.text(200)}",
        10: clean_texts[2],
        11: None,
    }
    rows = [
        (doc_id, text, "aa", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    make_df(spark, rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [(0, question)], BENCHMARK).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    copies_by_doc_id = defaultdict(list)
    for row in collect_records(corpus_pipeline.run(spark, str(tmp_path))):
        assert row["n_chars"] == len(row["text"])
        copies_by_doc_id[row["doc_id"]].append(row["text"])
    assert copies_by_doc_id == {
        doc_id: [text] for doc_id, text in (clean_texts | {0: texts[0]}).items()
    }
