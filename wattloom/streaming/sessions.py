"""Sessionize each device's readings into periods of continuous reporting.

Spark's session windows don't support update mode and are finalized at the watermark. Here a late row
must still extend a session or merge two, so sessions are stored in a table and merged on each batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.times import HOUR, WEEK, at, to_utc_date, floor_time
from wattloom.operators.filters import filter_not_null
from wattloom.operators.intervals import activity_spans, merge_spans
from wattloom.sources.scratch import materialized
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import start


def week_start(time_column: str) -> Column:
    """Return the Monday of the week containing ``time_column``."""
    return to_utc_date(floor_time(col(time_column), WEEK))


def sessionize_readings(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group ``readings`` into per-device sessions whose consecutive timestamps are at most ``max_gap`` apart."""
    spans = activity_spans(
        filter_not_null(readings, "device_id", "timestamp"),
        ["device_id"],
        "timestamp",
        max_gap,
    )
    return merge_spans(spans, ["device_id"], max_gap)


def find_overlapping_files(
    table: Table,
    start_column: str,
    end_column: str,
    sessions: DataFrame,
    margin: timedelta,
) -> list[str]:
    """Return the files containing an interval within ``margin`` of one of the same device's ``sessions``.

    ``table`` is partitioned by the week in which each interval ends. The scan is filtered to the time range that the
    sessions cover in each week, so an outlier from a reset clock doesn't cause years of data to be read.
    """
    range_start = col("session_start") - margin
    range_end = col("session_end") + margin
    device_ranges = sessions.select(
        col("device_id").alias("_device"),
        range_start.alias("_first"),
        range_end.alias("_last"),
    )
    weekly_ranges = (
        sessions.groupBy(week_start("session_start"))
        .agg(F.min(range_start), F.max(range_end))
        .collect()
    )
    if not weekly_ranges:
        return []

    def overlaps(lower_bound: Column, upper_bound: Column) -> Column:
        return (col(start_column) <= upper_bound) & (col(end_column) >= lower_bound)

    min_date = min(lower_bound for _, lower_bound, _ in weekly_ranges).date()
    weeks = table.partitions_from(
        (min_date - timedelta(min_date.weekday())).isoformat()
    )
    candidates_df = table.read_with_files(weeks).filter(
        _any_of([overlaps(*map(at, bounds)) for _, *bounds in weekly_ranges])
    )
    join_condition = (col("device_id") == col("_device")) & overlaps(
        col("_first"), col("_last")
    )
    return table.files_of(
        candidates_df.join(device_ranges, join_condition, "left_semi")
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine ``conditions`` with OR as a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def merge_sessions(
    sessions_table: Table, readings: DataFrame, batch_id: int, max_gap: timedelta
) -> None:
    """Merge a batch into the stored sessions, rewriting only the files that contain an affected session.

    Rewritten rows are tagged with ``batch_id`` so that a replayed batch is detected and not counted twice.
    """

    def add_storage_columns(sessions: DataFrame) -> DataFrame:
        return sessions.withColumns(
            {
                "stream_batch": lit(batch_id).cast("long"),
                "end_week": week_start("session_end"),
            }
        )

    with materialized(
        add_storage_columns(sessionize_readings(readings, max_gap)),
        sessions_table.spark,
    ) as new_sessions:
        sessions_table.create_if_absent(new_sessions.schema)
        affected_files = find_overlapping_files(
            sessions_table, "session_start", "session_end", new_sessions, max_gap
        )
        existing_sessions = sessions_table.read_files(affected_files)
        if existing_sessions.filter(col("stream_batch") == batch_id).isEmpty():
            sessions_table.replace_files(
                add_storage_columns(
                    merge_spans(
                        existing_sessions.unionByName(new_sessions),
                        ["device_id"],
                        max_gap,
                    )
                ),
                affected_files,
            )


def start_sessions_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    *,
    max_gap: timedelta = HOUR
) -> StreamingQuery:
    """Start a stream that maintains each device's reporting sessions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_sessions(warehouse.sessions, batch_df, batch_id, max_gap)

    return start("sessions", readings, warehouse, process_batch, trigger_interval)
