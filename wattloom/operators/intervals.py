"""Bucket timestamps by boundaries, and merge time spans into sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    size,
    when,
)

from wattloom.functions.times import to_utc_date, period_index


def with_boundary_count(
    df: DataFrame,
    time_col: str,
    boundaries: DataFrame,
    output_col: str,
    *,
    inclusive: bool
) -> DataFrame:
    """Add ``output_col``, the number of ``boundaries`` before ``time_col``, or 0 if the time is null.

    ``boundaries`` has one timestamp column, such as a scheduled job's start times, and its size grows
    with the date range rather than the data volume. Duplicate boundaries all count, and a boundary equal
    to ``time_col`` counts if ``inclusive``. This is an as-of join rewritten as an equi-join: each row
    joins only to the calendar entry for its date.
    """
    boundary = col(boundaries.columns[0])
    date_window = Window.orderBy("_marked_date")
    next_boundary_date = lead("_marked_date").over(date_window)
    boundary_dates = (
        boundaries.filter(boundary.isNotNull())
        .groupBy(to_utc_date(boundary).alias("_marked_date"))
        .agg(collect_list(boundary).alias("_marks"))
        .withColumns(
            {
                "_marks_so_far": F.sum(size("_marks")).over(date_window),
                "_until": coalesce(date_sub(next_boundary_date, 1), "_marked_date"),
            }
        )
    )
    calendar = boundary_dates.select(
        explode(sequence("_marked_date", "_until")).alias("_date"),
        "_marks",
        "_marks_so_far",
    )
    last_date = boundaries.agg(to_utc_date(F.max(boundary))).scalar()
    row_date = to_utc_date(col(time_col))
    later_boundaries = F.filter(
        "_marks", lambda ts: ts > col(time_col) if inclusive else ts >= col(time_col)
    )
    return (
        df.withColumn(
            "_date", when(row_date > last_date, last_date).otherwise(row_date)
        )
        .join(broadcast(calendar), "_date", "left")
        .select(
            *df.columns,
            coalesce(col("_marks_so_far") - size(later_boundaries), lit(0)).alias(
                output_col
            )
        )
    )


def activity_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate rows to ``session_start``, ``session_end`` and ``row_count`` per key and ``max_gap`` tumbling window.

    Timestamps in one window always belong to the same session, so a hot key is reduced to one row
    per window before the shuffle.
    """
    return (
        df.groupBy(*keys, period_index(col(time_col), max_gap).alias("_period"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("row_count"),
        )
        .drop("_period")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, summing their row counts.

    Takes and returns the schema of :func:`activity_spans`, so existing sessions can be extended.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_session",
            count_if(col("session_start") > max_prev_end + max_gap).over(window),
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_session")
    )
