"""End-to-end tests for the built-in queries on a full corpus."""

import base64
import hashlib
import re

import duckdb
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import TABLES
from wattloom.llm import queries
from wattloom.llm.__main__ import main
from wattloom.sqlfiles import render_sql

ALL_QUERIES = [
    queries.archived_pages,
    queries.document_languages,
    queries.balanced_mixture,
    queries.document_secrets,
    queries.near_duplicate_documents,
    queries.document_licenses,
    queries.benchmark_contamination,
    queries.document_toxicity,
]


def join_corpus_table(df, corpus_dir: str, table_name: str) -> pd.DataFrame:
    table = pd.read_parquet(f"{corpus_dir}/{table_name}.parquet")
    joined = df.toPandas().merge(table, on=table.columns[0])
    assert len(joined) == len(table)
    return joined


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_contamination_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            render_sql("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


def test_archived_pages_round_trip_with_full_payload(spark, corpus_dir):
    pages = join_corpus_table(
        queries.archived_pages(spark, corpus_dir), corpus_dir, "pages"
    )
    payloads = pages.html.fillna("").str.encode("utf-8")
    assert list(pages.payload_bytes) == list(map(len, payloads))
    assert list(map(base64.b32decode, pages.payload_digest)) == [
        hashlib.sha1(payload).digest() for payload in payloads
    ]
    first_ids = pages.groupby(payloads).page_id.transform("min")
    assert list(pages.refers_to.fillna(pages.page_id)) == list(first_ids)
    assert (
        list(pages.record_type == "revisit")
        == list(pages.page_id != first_ids)
        == list(pages.refers_to.notna())
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    result = join_corpus_table(
        queries.document_languages(spark, corpus_dir), corpus_dir, "documents"
    )
    held_out = result[result.held_out & result.text.notna()]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert result.score.between(0, 1).all() and set(
        result[result.text.isna()].lang_pred
    ) == {"und"}


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    result = join_corpus_table(
        queries.document_toxicity(spark, large_dir), large_dir, "labels"
    ).query("held_out")
    assert result.query("toxic == 1").predicted.mean() >= 0.9
    assert result.query("predicted == 1").toxic.mean() >= 0.9


def test_license_is_detected_exactly_when_notice_is_present(spark, corpus_dir):
    result = join_corpus_table(
        queries.document_licenses(spark, corpus_dir), corpus_dir, "documents"
    )
    assert list(result.license.notna()) == list(
        result.text.str.contains("[Ll]icense|rights reserved", na=False)
    )


def test_secret_spans_have_correct_offsets(spark, corpus_dir):
    result = join_corpus_table(
        queries.document_secrets(spark, corpus_dir), corpus_dir, "documents"
    )
    assert result.n_assign.sum() == result.text.str.count('token = "').sum() > 0
    for row in result.itertuples():
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans):
            prefix = 'token = "' if kind == "assign" else ""
            assert re.fullmatch(
                prefix + "(?:[0-9a-f]{32,}|AKIA[0-9A-Z]+)",
                row.text[int(start) : int(end)],
            )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These are fake credentials.
    text = f"🙂 Token = '{'0f' * 16}' passwd:short api_key=AKIA{'X' * 12}"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.document_secrets(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:43,hex:11:43,assign:58:82,access:66:82"
    assert row[:5] == (1, 2, 1, 1, hashlib.sha256(row.spans.encode()).hexdigest())


def test_query_runs_from_cli(spark, corpus_dir, tmp_path):
    main(
        [
            "near_duplicate_documents",
            "--data",
            corpus_dir,
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    result = join_corpus_table(
        spark.read.parquet(str(tmp_path / "groups")), corpus_dir, "documents"
    )
    assert result.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        result.component_id
        <= result.groupby(result.text.fillna("")).doc_id.transform("min")
    ).all()
