"""Finalized hourly device aggregates for consumers that can't handle updates.

Spark's state holds one row per open hour, regardless of fleet size, and the readings for those hours
are buffered in a table. When the watermark, which trails the max event time by the allowed lateness,
passes the end of an hour, Spark emits that hour, and the sink deduplicates and aggregates its readings.
Rejected readings are stored separately, and dates whose hours have all closed are dropped from the buffer.

A reading ingested after its hour's allowed lateness is late even if the watermark lags behind. So
as long as loads arrive in order, the result doesn't depend on micro-batch boundaries.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.times import (
    EPOCH,
    HOUR,
    SLOT,
    to_zoned_timestamp,
    at,
    to_utc_date,
    floor_time,
)
from wattloom.models.events import LOOKBACK, clean_events, repartition_for_dedup
from wattloom.models.rollups import DEVICE_HOUR_KEY, hourly_energy
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.schemas import READING_COLUMNS
from wattloom.session import run_concurrently
from wattloom.sources.scratch import materialized
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import start

# An event time further than this ahead of ingestion indicates clock skew, and must not advance the watermark.
MAX_CLOCK_LEAD = SLOT


def _timestamp_rejection_reason(allowed_lateness: timedelta) -> Column:
    """Return a reading's rejection reason based only on its own timestamps, or null if they are valid."""
    event_time = col("timestamp")
    ingested_at = col("ingested_at")
    return (
        when(event_time.isNull(), "no_timestamp")
        .when(event_time < floor_time(ingested_at - allowed_lateness, HOUR), "late")
        .when(event_time > ingested_at + MAX_CLOCK_LEAD, "future")
    )


def get_closed_hours(
    readings: DataFrame, allowed_lateness: timedelta = LOOKBACK
) -> DataFrame:
    """Emit each ``closed_hour`` that has readings once in append mode, ``allowed_lateness`` after it ends."""
    return (
        readings.filter(_timestamp_rejection_reason(allowed_lateness).isNull())
        .withColumn("instant", to_zoned_timestamp(col("timestamp")))
        .withWatermark(
            "instant", f"{(allowed_lateness + MAX_CLOCK_LEAD).total_seconds()} seconds"
        )
        .groupBy(window("instant", "1 hour"))
        .agg(floor_time(F.min("timestamp"), HOUR).alias("closed_hour"))
        .select("closed_hour")
    )


def _max_event_time_key(batch_id: int) -> str:
    """Return one of three rotating metadata keys, so a replayed batch can still read the previous two values."""
    return f"newest_time_{batch_id % 3}"


def _publish_closed_hours(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: int,
    since: datetime,
    until: datetime,
) -> None:
    """Aggregate and publish the hours in ``[since, until)`` from the pending readings and the current batch."""
    closed_table = warehouse.closed_hours
    pending_table = warehouse.open_readings
    event_time = col("timestamp")
    pending_df = pending_table.read(
        pending_table.partitions_from(since.date().isoformat())
    ).filter(col("stream_batch") < batch_id)
    ready_df = (
        union_by_name([pending_df, batch_df])
        .filter((event_time >= at(since)) & (event_time < at(until)))
        .select(*READING_COLUMNS)
    )
    with materialized(
        hourly_energy(clean_events(repartition_for_dedup(ready_df)))
    ) as hourly_df:
        closed_table.append(
            closed_table.missing(
                hourly_df,
                DEVICE_HOUR_KEY,
                closed_table.partitions_of(hourly_df),
                col("event_hour") >= at(since),
            )
        )


def _update_pending_readings(
    pending_table: Table, pending_df: DataFrame, batch_id: int, open_from: datetime
) -> None:
    """Append a batch's readings idempotently and drop dates before ``open_from``, which even a replay won't need."""
    if pending_table.read().filter(col("stream_batch") == batch_id).isEmpty():
        expired_partitions = pending_table.partitions() - pending_table.partitions_from(
            open_from.date().isoformat()
        )
        pending_table.replace_partitions(
            pending_df, expired_partitions, size=pending_df.count()
        )


def _store(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: int,
    allowed_lateness: timedelta,
) -> None:
    closed_table = warehouse.closed_hours
    pending_table = warehouse.open_readings
    event_time = col("timestamp")
    rejection_reason = _timestamp_rejection_reason(allowed_lateness)

    def get_max_event_time(as_of_batch_id: int) -> datetime:
        stored_time = closed_table.note(_max_event_time_key(as_of_batch_id))
        return datetime.fromisoformat(stored_time) if stored_time else EPOCH

    # Event times in batch N advance the watermark for batch N+1, which closes hours. From batch N+2
    # onward, readings for those hours are late.
    open_from = (
        get_max_event_time(batch_id - 2) - allowed_lateness - MAX_CLOCK_LEAD
    ).replace(minute=0, second=0, microsecond=0)
    max_event_time_expr = greatest(
        F.max(when(rejection_reason.isNull(), event_time)),
        at(get_max_event_time(batch_id - 1)),
    )
    audit_columns = {
        "reason": coalesce(rejection_reason, when(event_time < at(open_from), "late")),
        "stream_batch": lit(batch_id),
    }

    with materialized(batch_df, warehouse.spark) as df:
        max_event_time, closed_until = df.agg(
            max_event_time_expr, greatest(F.max("closed_hour") + HOUR, at(open_from))
        ).first()
        readings = (
            df.filter(isnull("closed_hour"))
            .drop("closed_hour")
            .withColumns(audit_columns)
        )
        valid_df = (
            readings.filter(isnull("reason"))
            .drop("reason")
            .withColumn("event_date", to_utc_date(event_time))
        )
        pending_table.create_if_absent(valid_df.schema)
        if closed_until > open_from or not closed_table.exists():
            _publish_closed_hours(
                warehouse, valid_df, batch_id, open_from, closed_until
            )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.late_readings.replace_partitions(
                filter_not_null(readings, "reason"), [str(batch_id)]
            ),
            lambda: _update_pending_readings(
                pending_table,
                valid_df.filter(event_time >= at(closed_until)),
                batch_id,
                open_from,
            ),
        )
    closed_table.set_note(_max_event_time_key(batch_id), max_event_time.isoformat())


def start_closed_hours_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    *,
    allowed_lateness: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Start a stream that appends each closed device-hour exactly once and stores rejected readings separately."""
    combined_df = union_by_name(
        [
            readings.select(*READING_COLUMNS),
            get_closed_hours(readings, allowed_lateness),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _store(warehouse, batch_df, batch_id, allowed_lateness)

    return start(
        "closed_hours", combined_df, warehouse, process_batch, trigger_interval
    )
