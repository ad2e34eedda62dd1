"""Prefilter a table to rows with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from wattloom.sources.scratch import materialize


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row with a duplicate key, plus rare false positives from hash collisions.

    Only eight-byte hashes are counted, which makes this a cheap prefilter for expensive work on duplicates.
    The hashes are materialized before the join so that Spark knows their size. If they are too large to
    broadcast, it can then apply skew join handling, which it skips when a join input is an aggregation.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter(col("count") > 1).drop("count")
    )
    return hashed.join(duplicate_hashes, "_key_hash", "left_semi").drop("_key_hash")
