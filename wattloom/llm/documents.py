"""Shared helpers for document tables: reading them, building row keys and applying Arrow UDFs to text columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Vectorised code uses tens of bytes of memory per byte of text, so batches are processed in chunks of this size.
_CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64

# Each task holds several off-heap copies of a batch, so Spark's default batch size uses too much memory for text.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split excluded from training. False for a null id."""
    return coalesce(crc32(col(id_col).cast("string")) % 5 == 0, lit(False))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key that distinguishes texts with the same id. It sorts by id, nulls last."""
    return struct(
        col(id_col).isNull().alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("content"),
    )


def sanitize_text(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive size-bounded slices of ``texts``. Texts are never split, so a long one can exceed the bound."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    chunk_ids = np.cumsum(sizes) // _CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts.slice(start, end - start)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to arrays of whole texts as an Arrow UDF of ``return_type``. Nulls are passed as empty strings.

    Also sets a small Arrow batch byte limit on the session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # Marked non-deterministic only to stop the optimiser from duplicating the UDF call in filters on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
