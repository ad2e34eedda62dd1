"""Build a training mixture from raw documents in five stages, each consuming the previous stage's full output.

Every stage takes a SparkSession, the documents DataFrame and the corpus directory. It reads the nullable columns
doc_id, text, lang, source and n_chars, and drops all others. Every stage except the last returns exactly those
columns. Empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.documents import DOCUMENT_COLUMNS, read_corpus_table
from wattloom.llm.language import fit_language_model, identify_language
from wattloom.llm.mixing import mix
from wattloom.llm.recipes import BALANCED_RECIPE, domain_language_source_levels
from wattloom.llm.secrets import infer_formats, label_tokens, redact_secrets
from wattloom.llm.simhash import drop_near_duplicates
from wattloom.sources.scratch import materialize, materialized


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters (including null and empty texts) or whose language is ambiguous.

    The model is trained on the documents' existing labels, and its prediction fills a null ``lang``. Texts are
    classified without truncation, and duplicate rows get the same result.
    """
    classified_df = docs.select(
        *DOCUMENT_COLUMNS,
        identify_language("text", fit_language_model(docs)).alias("verdict")
    )
    accepted_df = classified_df.filter(~col("verdict.rejected"))
    return accepted_df.withColumn("lang", coalesce("lang", "verdict.language")).drop(
        "verdict"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of near-duplicates.

    Documents are linked when their SimHashes over three-word shingles are within a Hamming distance of two.
    Duplicate rows are kept once, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with 13-word benchmark passages.

    Each row is evaluated independently on its full text, so null and empty texts are kept and duplicate rows get
    the same result.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    formats = infer_formats(label_tokens(docs))
    redacted_df = docs.select(*DOCUMENT_COLUMNS).withColumn(
        "text", redact_secrets("text", formats)
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample with the balanced recipe, returning one row per selected document and epoch with its token contribution.

    Null and empty texts are never sampled, a null language or source becomes "unknown", and duplicate rows count
    separately.
    """
    return mix(
        docs.select(*DOCUMENT_COLUMNS), domain_language_source_levels(), BALANCED_RECIPE
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mixture.

    Each stage's output is materialized in the shared directory and deleted once the next stage's output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(last_stage(spark, docs, sf_dir))
