"""Materialization of intermediate results in the shared checkpoint folder, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattloom.operators.merge import union_by_name
from wattloom.session import is_local
from wattloom.sources.files import ManagedFolder, escape_glob

# Unlike Spark's default codec (Snappy), zstd also compresses non-repetitive strings such as hex keys.
COMPRESSION = "zstd"

# Parquet v2 data pages use delta encoding for strings and timestamps.
ENCODING = {"parquet.writer.version": "v2"}


def get_shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session without one falls back on a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), prefix)
    folder.delete_on_exit()
    return folder.path


def write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to the empty ``folder`` and read them back with ``reader``, which defaults to their own session."""
    rows.write.mode("append").options(**ENCODING).parquet(
        folder, compression=COMPRESSION
    )
    return (
        (reader or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(escape_glob(folder))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to avoid recomputation. The files are kept until the application exits."""
    return write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_together(results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`materialize` several DataFrames in one query plan, so that shared scans and shuffles run only once."""
    combined_df = materialize(
        union_by_name(
            df.withColumn("_result", lit(name)) for name, df in results.items()
        )
    )
    return {
        name: combined_df.filter(col("_result") == name).select(*df.columns)
        for name, df in results.items()
    }


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits.

    Micro-batches of a stateful stream need a separate ``reader`` session, as theirs has adaptive query execution disabled.
    """
    folder = ManagedFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "rows"
    )
    try:
        yield write_and_read_back(rows, folder.path, reader)
    finally:
        folder.delete()
