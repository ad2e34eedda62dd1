"""Skew-tolerant window operations over each key's time-ordered rows.

A window partitioned by key alone sorts a hot key in a single task. These operators split each key's
timeline into slices, process the slices in parallel, and then reconcile across slice boundaries
using at most two rows per slice. Results don't depend on the slice length ``span``: a shorter span
spreads a hot key over more tasks, and a longer one leaves fewer rows for the second pass. ``span`` is
a duration, or the name of a column of whole seconds that may vary by key, as added by :func:`with_spans`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from wattloom.functions.times import SECOND, period_index
from wattloom.operators.filters import filter_not_null

DEFAULT_SPAN = timedelta(hours=6)
SPAN_COLUMN = "span_seconds"
_SPAN_ENTRIES = 1 << 20

Span = timedelta | str


def with_spans(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rows_per_slice: int = 250_000,
) -> DataFrame:
    """Add :data:`SPAN_COLUMN`, sized per key to limit slices of ``reference_df`` to about ``rows_per_slice`` rows.

    Only hot keys get a span shorter than the default, down to one second. Those spans must be broadcast,
    since a shuffle join would be skewed by the same keys. They are looked up by hash bucket, which bounds the
    broadcast size, at the cost of a rare collision giving another key a short span too.
    """
    slices = filter_not_null(reference_df, *keys, time_col).groupBy(
        *keys, period_index(col(time_col), DEFAULT_SPAN)
    )
    slice_stats = slices.agg(
        count("*").alias("rows"),
        (F.max(time_col) - F.min(time_col)).cast("long").alias("seconds"),
    )
    span = greatest(
        F.min(floor((col("seconds") + 1) * rows_per_slice / col("rows"))), lit(1)
    )
    bucket = pmod(xxhash64(*keys), lit(_SPAN_ENTRIES)).alias("_entry")
    spans = broadcast(
        slice_stats.filter(col("rows") > rows_per_slice)
        .groupBy(bucket)
        .agg(span.alias(SPAN_COLUMN))
    )
    joined = df.select("*", bucket).join(spans, "_entry", "left").drop("_entry")
    return joined.fillna({SPAN_COLUMN: DEFAULT_SPAN // SECOND})


def _slice_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, span: Span
) -> tuple[DataFrame, WindowSpec]:
    seconds = col(span) if isinstance(span, str) else span // SECOND
    sliced = df.withColumn(
        "_slice", floor(period_index(col(time_col), SECOND) / seconds)
    )
    return sliced, Window.partitionBy("_slice", *keys).orderBy(time_col)


def _value_changed(value_col: str, window: WindowSpec) -> Column:
    return ~col(value_col).eqNullSafe(lag(value_col).over(window))


def _with_next_in_slice(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    span: Span,
) -> DataFrame:
    sliced, slice_window = _slice_by_time(df, keys, time_col, span)
    row = struct(*columns)
    return sliced.withColumns(
        {
            "next": lead(row).over(slice_window),
            "_opening": first(row).over(slice_window),
        }
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    keep: Column,
    span: Span = DEFAULT_SPAN,
) -> DataFrame:
    """Return the rows matching ``keep``, with ``columns`` of the key's next row in the struct ``next``.

    ``next`` is null for a key's last row, and ``keep`` may reference it. Timestamps must be non-null
    and unique within a key.
    """
    sliced = _with_next_in_slice(df, keys, time_col, columns, span)
    is_slice_end = col("next").isNull()
    boundary_window = Window.partitionBy(
        *keys, when(~is_slice_end, col("_slice"))
    ).orderBy("_slice")
    return (
        sliced.filter(is_slice_end | keep)
        .withColumn("next", coalesce("next", lead("_opening").over(boundary_window)))
        .filter(keep)
        .drop("_slice", "_opening")
    )


def with_next_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    max_gap: timedelta,
    span: Span = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``next`` to every row as in :func:`with_next`, or null if the next row is more than ``max_gap`` later.

    Only the last row of each slice is shuffled a second time. ``columns`` must include ``time_col``.
    """
    sliced = _with_next_in_slice(df, keys, time_col, columns, span)
    is_slice_end = col("next").isNull()
    next_slice_first = lead("_opening").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    linked = sliced.filter(~is_slice_end).unionByName(
        sliced.filter(is_slice_end).withColumn("next", next_slice_first)
    )
    next_within_gap = when(
        col("next")[time_col] <= col(time_col) + max_gap, col("next")
    )
    return linked.withColumn("next", next_within_gap).drop("_slice", "_opening")


def equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    first_row_columns: Sequence[str] = (),
    min_length: int = 1,
    span: Span = DEFAULT_SPAN,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` consecutive rows of a key with equal ``value_col``.

    The result has the keys, ``value_col``, ``run_start``, ``run_end``, ``run_length``, the ``first_row_columns``
    of the run's first row and ``next_start``, the timestamp of the row after the run. Timestamps must
    be non-null and unique within a key.
    """
    sliced, slice_window = _slice_by_time(df, keys, time_col, span)
    segments = (
        sliced.withColumns(
            {
                "_piece": count_if(_value_changed(value_col, slice_window)).over(
                    slice_window
                ),
                "_opens_slice": row_number().over(slice_window) == 1,
                "_next_time": lead(time_col).over(slice_window),
            }
        )
        .groupBy("_slice", *keys, "_piece", value_col)
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            count("*").alias("run_length"),
            max_by("_next_time", time_col).alias("next_start"),
            bool_or("_opens_slice").alias("_opens_slice"),
            *[min_by(column, time_col).alias(column) for column in first_row_columns],
        )
    )

    # A segment in the interior of a slice is already a complete run. Segments at slice boundaries go
    # into one group per key, where adjacent segments with the same value are merged.
    at_boundary = col("_opens_slice") | col("next_start").isNull()
    group_window = Window.partitionBy(*keys, "_group").orderBy("run_start")
    return (
        segments.filter(at_boundary | (col("run_length") >= min_length))
        .withColumn("_group", when(~at_boundary, col("_slice")))
        .withColumns(
            {
                "_run": count_if(
                    _value_changed(value_col, group_window) | ~col("_opens_slice")
                ).over(group_window),
                "next_start": coalesce(
                    "next_start", lead("run_start").over(group_window)
                ),
            }
        )
        .groupBy(*keys, "_group", "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            max_by("next_start", "run_start").alias("next_start"),
            *[
                min_by(column, "run_start").alias(column)
                for column in first_row_columns
            ],
        )
        .filter(col("run_length") >= min_length)
        .drop("_group", "_run")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount: Column,
    output_col: str,
    span: Span = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` per key up to and including each row's timestamp.

    Keys and timestamps must not be null.
    """
    sliced, slice_window = _slice_by_time(
        df.withColumn("_amount", amount), keys, time_col, span
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumn("_amount", F.sum("_amount").over(preceding_window))
    )
    # The offset row holds the total of all earlier slices. Its timestamp is null, so it sorts first in its slice.
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumn(output_col, F.sum("_amount").over(slice_window))
        .filter(col(time_col).isNotNull())
        .drop("_slice", "_amount")
    )


def with_trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: timedelta,
    output_col: str,
    span: Span = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``output_col``, the key's row count in the window ``(t - period, t]``, where ``t`` is the row's timestamp.

    Each row emits +1 at its timestamp and -1 ``period`` later, so a running total replaces the sliding frame.
    """
    deltas = df.withColumn("_step", explode(lit([1, -1])))
    is_increment = col("_step") == 1
    deltas = deltas.withColumn(
        time_col, when(is_increment, col(time_col)).otherwise(col(time_col) + period)
    )
    return (
        with_running_total(deltas, keys, time_col, col("_step"), output_col, span)
        .filter(is_increment)
        .drop("_step")
    )


def streak_number(keys: Sequence[str], time_col: str, step: timedelta) -> Column:
    """Return a gaps-and-islands group id shared by a key's consecutive rows that are exactly ``step`` apart.

    Expects rows already aggregated to one per key and step, so the time range bounds each window partition.
    """
    return period_index(col(time_col), step) - row_number().over(
        Window.partitionBy(*keys).orderBy(time_col)
    )
