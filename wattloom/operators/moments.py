"""Mean and standard deviation over a trailing window, in constant time per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)


def with_trailing_moments(
    df: DataFrame, keys: Sequence[str], step: Column, value_col: str, window_size: int
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_mean`` and ``trailing_stddev`` of ``value_col`` over the preceding steps.

    ``step`` is an integer index that is unique within a key, and the window covers the ``window_size``
    steps before the current row. Spark would recompute a sliding frame for every row. With steps split
    into blocks of ``window_size``, a window is the tail of one block plus the head of the next. Both are
    running aggregates, and they are combined without subtracting sums, so a constant series has a
    standard deviation of exactly zero. No task processes more than two blocks of a key at once.
    """
    indexed = df.withColumns(
        {"_home": floor(step / window_size), "_offset": pmod(step, lit(window_size))}
    )
    exploded = indexed.withColumn("_block", explode(array("_home", col("_home") + 1)))
    in_own_block = col("_block") == col("_home")
    window = Window.partitionBy("_block", *keys)
    parts = {
        "_head": (
            when(in_own_block, col(value_col)),
            window.orderBy("_offset").rangeBetween(Window.unboundedPreceding, -1),
        ),
        "_tail": (when(~in_own_block, col(value_col)), window.orderBy(desc("_offset"))),
    }
    for name, (values, frame) in parts.items():
        stats = {"n": F.count(values), "mean": avg(values), "variance": var_pop(values)}
        running_stats = [
            zeroifnull(stat.over(frame)).alias(stat_name)
            for stat_name, stat in stats.items()
        ]
        exploded = exploded.withColumn(name, struct(*running_stats))

    head, tail = col("_head"), col("_tail")
    count = head.n + tail.n
    between_sum_squares = (
        try_divide(head.n * tail.n, count) * (head["mean"] - tail["mean"]) ** 2
    )
    total_sum_squares = (
        head.n * head.variance + tail.n * tail.variance + between_sum_squares
    )
    return exploded.filter(in_own_block).select(
        *df.columns,
        count.alias("trailing_count"),
        try_divide(head.n * head["mean"] + tail.n * tail["mean"], count).alias(
            "trailing_mean"
        ),
        sqrt(try_divide(total_sum_squares, count - 1)).alias("trailing_stddev"),
    )
