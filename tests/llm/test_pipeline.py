"""Test the corpus pipeline on synthetic documents with cases targeting each stage. The credential is fake."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import frame, values
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns
from wattloom.sources.scratch import materialize

CLEAN_DOCS = [
    (n, generate_text(n, 200, lang), lang, f"src{n % 3}", 1)
    for n, lang in enumerate(["en", "de", "fr"] * 10)
]
LONG_TEXT = generate_text(30, 100_000)


@pytest.fixture(scope="module")
def planted(corpus_dir) -> list[tuple]:
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    return [
        *CLEAN_DOCS,
        CLEAN_DOCS[1],
        (30, LONG_TEXT, None, None, None),
        (None, generate_text(31), "en", "src0", 1),
        (32, f"{generate_text(32)} password: correct-horse", "en", "src0", 1),
        (40, None, "en", "src0", None),
        (41, "", "en", "src0", 0),
        (42, "404 – 500", "en", "src0", 9),
        (50, CLEAN_DOCS[0][1].upper(), "en", "src1", 1),
        (51, f"{LONG_TEXT} ed", "en", "src1", 1),
        (60, f"{generate_text(60, 200)} {benchmark_text}", "en", "src0", 1),
    ]


def test_each_stage_removes_only_its_target_cases(spark, corpus_dir, planted):
    docs = frame(spark, planted, DOCUMENTS_SCHEMA)
    stage_outputs = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stage_outputs[name] = materialize(
            stage(spark, with_conflicting_columns(docs), corpus_dir)
        )

    expected_ids = [None, *range(31), 32]
    assert values(stage_outputs["language_id"], "doc_id") == [
        None,
        0,
        1,
        *expected_ids[2:],
        50,
        51,
        60,
    ]
    assert values(stage_outputs["language_id"].filter("doc_id = 30"), "lang") == ["en"]
    assert values(stage_outputs["near_dedup"], "doc_id") == [*expected_ids, 60]
    assert values(stage_outputs["decontamination"], "doc_id") == expected_ids
    redacted_docs = {
        doc_id: (text, n_chars)
        for doc_id, text, n_chars in values(
            stage_outputs["secret_scan"], "doc_id", "text", "n_chars"
        )
    }
    expected_texts = {
        doc_id: text.replace("correct-horse", "[REDACTED]")
        for doc_id, text, *_ in planted
        if doc_id in expected_ids
    }
    assert redacted_docs == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert sum(values(stage_outputs["mixing"], "n_tokens")) == sum(
        len(text.split()) for text in expected_texts.values()
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).collect() == []
