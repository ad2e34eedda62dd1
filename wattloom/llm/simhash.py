"""Near-duplicate detection using 64-bit SimHash fingerprints and exact, tiled Hamming distance comparisons.

Fingerprints are deduplicated first, so identical copies are compared only once. Distinct fingerprints are grouped
into tiles by popcount, and two tiles are compared (XOR and bit count) only if their popcounts differ by at most the
radius. That filter alone would still leave a third of all pairs, so fingerprints are also bucketed by each of
``radius + 1`` bit bands, and tiles are built per bucket. Any pair within the radius matches on at least one band.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wattloom.llm.components import connected_components
from wattloom.llm.documents import map_texts, row_key
from wattloom.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in encoded
            ],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, text, "long")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates, returning one (id, fingerprint, component_id) row per row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in each
    connected component. ``tile_size`` bounds memory use per comparison and does not affect the result.

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are hashed in full.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    fingerprints = materialize(
        docs.select(
            col(id_col).alias("id"), simhash(text_col, shingle_words).alias("node")
        )
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    components = connected_components(
        link_fingerprints(nodes.selectExpr("node AS fingerprint"), radius, tile_size)
    )
    component_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("linked_id"))
    )
    labelled_nodes = nodes.join(
        components.join(component_ids, "component"), "node", "left"
    )
    groups = materialize(
        labelled_nodes.select(
            "node", coalesce("linked_id", "first_id").alias("component_id")
        )
    )
    return fingerprints.join(groups, "node").select(
        col("id").alias(id_col), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`find_near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content, and identical
    rows are reduced to one.
    """
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    texts = keyed.select("key", col("row")[text_col].alias("text"))
    groups = find_near_duplicate_groups(
        texts, shingle_words=shingle_words, radius=radius, id_col="key"
    )
    key_counts = groups.groupBy(
        "key", (col("key") == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    unique_rows = keyed.join(duplicate_keys, "key", "left_anti").select("row.*")
    tied_keys = materialize(duplicate_keys.filter("stays"))
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated_rows = (
        keyed.join(tied_keys, "key", "left_semi")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return unique_rows.union(deduplicated_rows.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (a, b) over distinct ``fingerprints`` with the same connectivity as all pairs within ``radius``."""
    return pair_tiles(fingerprints, radius, tile_size).mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def pair_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return candidate tile pairs (left, right) that may contain near duplicates among the distinct ``fingerprints``.

    Buckets larger than ``tile_size`` are hash-partitioned into shards. Each shard pair has its own join key, which
    distributes the comparisons for a skewed bucket across the cluster.
    """
    band_bounds = pairwise(64 * band // (radius + 1) for band in range(radius + 2))
    bands = [
        shiftrightunsigned(shiftleft("fingerprint", low), 64 - high + low)
        for low, high in band_bounds
    ]
    bucket_cols = ["band", "bits"]
    banded = fingerprints.select(
        "fingerprint", posexplode(array(*bands)).alias(*bucket_cols)
    )
    bucket_sizes = (
        banded.groupBy(*bucket_cols).agg(count("*").alias("size")).filter("size > 1")
    )
    sharded = banded.join(materialize(bucket_sizes), bucket_cols).withColumn(
        "shards", ceil(col("size") / tile_size)
    )
    tiles = sharded.groupBy(
        *bucket_cols,
        "shards",
        pmod(xxhash64("fingerprint"), "shards").alias("shard"),
        bit_count("fingerprint").alias("ones"),
    ).agg(collect_list("fingerprint").alias("tile"))

    replicated = tiles.withColumn(
        "partner", explode(sequence(lit(0), col("shards") - 1))
    )
    left = (
        replicated.withColumn("gap", explode(sequence(lit(0), lit(radius))))
        .filter("gap > 0 OR shard < partner OR (shard = partner AND size(tile) > 1)")
        .selectExpr(
            *bucket_cols,
            "ones + gap AS ones",
            "shard AS left_shard",
            "partner AS right_shard",
            "tile AS left",
        )
    )
    right = replicated.selectExpr(
        *bucket_cols,
        "ones",
        "partner AS left_shard",
        "shard AS right_shard",
        "tile AS right",
    )
    return left.join(right, [*bucket_cols, "ones", "left_shard", "right_shard"]).select(
        "left", "right"
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            if len(rows):
                edges.append(_to_star_edges(np.stack([left[rows], right[columns]])))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` (shape 2 x N) to one star per connected component, leaving fewer edges than nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
