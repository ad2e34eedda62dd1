"""Predefined corpus queries, each taking a SparkSession and a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, for some queries, ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) or ``labels`` (doc_id, toxic), each stored as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wattloom.llm.decontamination import compute_benchmark_overlap
from wattloom.llm.documents import is_held_out, read_corpus_table
from wattloom.llm.language import fit_language_model, identify_language
from wattloom.llm.licenses import scan_licenses
from wattloom.llm.mixing import mix
from wattloom.llm.recipes import BALANCED_RECIPE, domain_language_source_levels
from wattloom.llm.secrets import RULES, find_secrets, infer_formats, label_tokens
from wattloom.llm.simhash import find_near_duplicate_groups
from wattloom.llm.toxicity import fit_toxicity, score_toxicity
from wattloom.llm.warc import read_records, write_archive
from wattloom.sources.scratch import materialize, create_scratch_folder


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through a WARC archive, resolving each revisit to its response's payload size and page id."""
    archive_dir = create_scratch_folder(spark, "archive")
    write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records_with_size = read_records(spark, archive_dir).withColumn(
        "stored_bytes", length("payload").cast("long")
    )
    records = materialize(records_with_size.drop("payload"))
    response_lookup = records.filter("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "stored_bytes AS payload_bytes",
    )
    revisits = records.filter("record_type = 'revisit'").join(
        response_lookup.distinct(), "refers_to_record", "left"
    )
    responses = records.filter("record_type = 'response'").withColumn(
        "payload_bytes", col("stored_bytes")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 20% held-out split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return docs.withColumn("verdict", identify_language("text", model)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("verdict.language").alias("lang_pred"),
        "verdict.score",
        "verdict.ambiguous",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and hash the ids of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with the balanced recipe, returning each once per epoch in which it is selected."""
    return mix(
        read_corpus_table(spark, data_dir, "documents"),
        domain_language_source_levels(),
        BALANCED_RECIPE,
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with their format scores and a digest of the rule matches.

    Rule spans cover the full match, so an assignment's span starts at the variable name.
    """

    def to_match_span(span: Column, index: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "end", "bits"))
        return struct(span.match_start.alias("start"), index.alias("place"), *fields)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = docs.select(
        "doc_id", find_secrets("text", infer_formats(label_tokens(docs))).alias("found")
    )
    return scanned.withColumn(
        "found", sort_array(transform("found", to_match_span))
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        col("found.bits").alias("format_bits"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licences in each document and return them with the matching passages."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, excluding held-out labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
