"""Upserts and change detection for keyed rows. All comparisons are null-safe."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from wattloom.operators.placement import range_partition

# Maximum number of 64-bit words in a Bloom filter over keys, which bounds the broadcast size.
_FILTER_WORDS = 1 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _null_safe_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    return reduce(
        and_,
        (
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key has no match in ``right``."""
    return left.alias("kept").join(
        right.select(*keys).alias("other"),
        _null_safe_join_condition(keys, "kept", "other"),
        "left_anti",
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key has a match in ``right``."""
    return left.alias("kept").join(
        right.select(*keys).alias("other"),
        _null_safe_join_condition(keys, "kept", "other"),
        "left_semi",
    )


def build_key_lookup(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows matching a row of ``keys`` on all key columns.

    Min/max bounds on string columns enable file skipping, and a Bloom filter drops most non-matching rows before the
    shuffle for the exact join. With many millions of keys the false positive rate rises, which only affects speed.
    """
    string_columns = [name for name, dtype in keys.dtypes if dtype == "string"]
    ranges = keys.select(
        [
            struct(F.min(name), F.max(name), bool_or(isnull(name)))
            for name in string_columns
        ]
    ).first()
    in_range = lit(True)
    for name, (min_value, max_value, has_null) in zip(string_columns, ranges or ()):
        in_range &= col(name).between(min_value, max_value) | (
            isnull(name) & lit(bool(has_null))
        )

    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"{hash_sql} & {_FILTER_WORDS - 1}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        may_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return semi_join(
            df.filter(in_range).join(bloom_filter, may_match, "left_semi"),
            keys,
            keys.columns,
        )

    return filter_by_keys


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing any stored rows with the same key.

    The result has the columns of ``incoming``: other stored columns are dropped, and new ones are null in stored rows.
    Incoming rows are not shuffled. Only their keys are range-partitioned with the stored rows, and the retained rows
    keep that partitioning. Pass the approximate combined row count as ``size`` to bound the partition size.
    """
    combined = union_by_name(
        [
            stored.withColumn("_is_new", lit(False)),
            incoming.select(*keys, lit(True).alias("_is_new")),
        ]
    )
    is_replaced = bool_or("_is_new").over(Window.partitionBy(*keys))
    retained = (
        range_partition(combined, keys, size)
        .withColumn("_is_replaced", is_replaced)
        .filter(~col("_is_replaced"))
    )
    return union_by_name([incoming, retained]).select(*incoming.columns)


def find_changed_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Return the rows of ``new`` that were inserted or updated relative to ``old``.

    Full rows are returned side by side in the structs ``old`` (null for inserts) and ``new``.
    Both sides are range-partitioned by key. Pass their approximate combined row count as ``size`` to bound partitions.
    """
    combined = union_by_name(
        [
            old.select(*new.columns).withColumn("_is_old", lit(True)),
            new.withColumn("_is_old", lit(False)),
        ]
    )
    row = struct(*new.columns)
    is_old = col("_is_old")
    return (
        range_partition(combined, keys, size)
        .withColumn(
            "_old", collect_list(when(is_old, row)).over(Window.partitionBy(*keys))
        )
        .filter(~is_old)
        .select(row.alias("new"), explode_outer("_old").alias("old"))
        .filter(~col("new").eqNullSafe(col("old")))
    )
