"""Streaming alerts for in-service devices that have stopped reporting.

The state consists of each device's last report and the alerts closed by a report. A new report closes the device's open
reporting gap. A late report splits only the closed alert that it falls within. Only the alerts for open gaps, at most
one per device, are recomputed as time advances.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, least, lit, when, year
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.times import at, to_naive_utc
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.quality.suite import MAX_EVENT_AGE
from wattloom.schemas import COUNT, DATE, TEXT, TIME, build_schema
from wattloom.sources.scratch import materialized
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import start
from wattloom.streaming.sessions import (
    find_overlapping_files,
    sessionize_readings,
    week_start,
)

_ALERT_OUTPUT_FIELDS = {
    "device_id": TEXT,
    "building_id": TEXT,
    "silent_since": TIME,
    "raised_at": TIME,
    "cleared_at": TIME,
}
_ALERTS_SCHEMA = build_schema(
    **_ALERT_OUTPUT_FIELDS, alert_state=TEXT, returned_at=TIME, return_week=DATE
)
_LAST_REPORTS_SCHEMA = build_schema(
    device_id=TEXT, silent_since=TIME, report_year=COUNT
)


@dataclass(frozen=True)
class _MonitoringConfig:
    """The devices to monitor, the monitoring period and the maximum allowed reporting gap."""

    registry: DataFrame
    since: datetime
    now: datetime
    max_silence: timedelta

    def alerts(self, gaps: DataFrame) -> DataFrame:
        """Build alerts for ``gaps`` (device_id, silent_since, returned_at) exceeding ``max_silence`` while in service."""
        returned_at = col("returned_at")
        retired_at = col("retired_at")
        silent_since = greatest("silent_since", "installed_at", at(self.since))
        gap_end = coalesce(returned_at, at(self.now))
        is_retired = retired_at <= gap_end
        raised_at = silent_since + self.max_silence
        alert_state = (
            when(is_retired, "retired")
            .when(returned_at.isNull(), "standing")
            .otherwise("cleared")
        )
        return (
            gaps.join(self.registry, "device_id")
            .filter(raised_at < least(retired_at, gap_end))
            .select(
                "device_id",
                "building_id",
                silent_since.alias("silent_since"),
                raised_at.alias("raised_at"),
                when(is_retired, retired_at).otherwise(returned_at).alias("cleared_at"),
                alert_state.alias("alert_state"),
                returned_at,
                week_start("returned_at").alias("return_week"),
            )
        )


def _split_silences(gaps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Split ``gaps`` around ``sessions`` and return the resulting closed gaps. A null bound means unbounded."""
    gap_start = col("silent_since")
    gap_end = col("returned_at")
    is_outside_gap = coalesce(
        (col("session_end") <= gap_start) | (col("session_start") >= gap_end),
        lit(False),
    )
    boundaries = union_by_name(
        [
            gaps.join(sessions, "device_id").filter(~is_outside_gap),
            gaps.withColumn("session_start", gap_end),
        ]
    )
    previous_session_end = lag("session_end").over(
        Window.partitionBy(*gaps.columns).orderBy("session_start")
    )
    return filter_not_null(boundaries, "session_start").select(
        "device_id",
        greatest(gap_start, previous_session_end).alias("silent_since"),
        col("session_start").alias("returned_at"),
    )


def _get_open_silences(devices: DataFrame, last_reports_table: Table) -> DataFrame:
    last_reports = (
        devices.select("device_id")
        .distinct()
        .join(last_reports_table.read(), "device_id", "left")
    )
    return last_reports.select(
        "device_id", "silent_since", lit(None).cast(TIME).alias("returned_at")
    )


def _update_alerts_and_last_reports(
    warehouse: Warehouse, sessions: DataFrame, config: _MonitoringConfig
) -> None:
    """Write the alerts that ``sessions`` close or split, then upsert the last reports. Both steps are idempotent."""
    alerts_table = warehouse.silence_alerts
    last_reports_table = warehouse.last_reports
    affected_files = find_overlapping_files(
        alerts_table, "silent_since", "returned_at", sessions, timedelta(0)
    )
    open_gaps = _get_open_silences(sessions, last_reports_table)
    gaps = open_gaps.unionByName(
        alerts_table.read_files(affected_files).select(*open_gaps.columns)
    )
    alerts_table.replace_files(
        config.alerts(_split_silences(gaps, sessions)).distinct(), affected_files
    )

    reports = union_by_name(
        [open_gaps, sessions.withColumnRenamed("session_end", "silent_since")]
    )
    last_reports = reports.groupBy("device_id").agg(
        F.max("silent_since").alias("silent_since")
    )
    last_reports_table.upsert(
        last_reports.withColumn("report_year", year("silent_since").cast(COUNT)),
        ["device_id"],
    )


def _get_observed_time_range(
    alerts_table: Table, *timestamps: datetime | None
) -> list[datetime]:
    """Extend the stored time range with ``timestamps`` and return ``[min, max]``, or ``[]`` if none was ever seen."""
    observed_times = [
        *(alerts_table.note("watched") or ()),
        *(to_naive_utc(ts).isoformat() for ts in timestamps if ts),
    ]
    alerts_table.set_note(
        "watched", observed_times and [min(observed_times), max(observed_times)]
    )
    return list(map(datetime.fromisoformat, alerts_table.note("watched")))


def _report_time() -> Column:
    """Return the event time capped at the ingestion time, so that clock skew can't hide a reporting gap."""
    return when(col("timestamp").isNotNull(), least("timestamp", "ingested_at"))


def start_silence_alerts_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    registry: DataFrame,
    trigger_interval: timedelta | None = None,
    *,
    since: datetime | None = None,
    clock: Callable[[], datetime] | None = None,
    max_silence: timedelta = MAX_EVENT_AGE,
) -> StreamingQuery:
    """Maintain one alert per reporting gap longer than ``max_silence`` while a registered device is in service.

    An alert is ``standing``, ``cleared`` by a report, or closed as ``retired``; it is retracted if late rows fill its
    gap. A gap starts at the device's last report, its installation or ``since``, whichever is latest. ``since``
    defaults to the earliest ingestion time, and the latest one serves as the current time. Live jobs should pass a
    ``clock``, which also advances the time on every trigger, so that a fleet-wide outage still raises alerts.
    """
    alerts_table = warehouse.silence_alerts
    if clock:
        heartbeats = warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        readings = union_by_name([readings, heartbeats.select("value")])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        alerts_table.create_if_absent(_ALERTS_SCHEMA)
        warehouse.last_reports.create_if_absent(_LAST_REPORTS_SCHEMA)
        min_ingested_at, max_ingested_at = batch_df.agg(
            F.min("ingested_at"), F.max("ingested_at")
        ).first()
        if not (
            time_range := _get_observed_time_range(
                alerts_table, min_ingested_at, max_ingested_at, clock and clock()
            )
        ):
            return
        config = _MonitoringConfig(
            registry, since or time_range[0], time_range[1], max_silence
        )
        if max_ingested_at:
            batch_sessions = sessionize_readings(
                batch_df.withColumn("timestamp", _report_time()), max_silence
            )
            with materialized(batch_sessions, warehouse.spark) as sessions:
                _update_alerts_and_last_reports(warehouse, sessions, config)
        alerts_table.replace_partitions(
            config.alerts(_get_open_silences(registry, warehouse.last_reports)), [None]
        )

    return start("silence_alerts", readings, warehouse, process_batch, trigger_interval)


def read_silence_alerts(warehouse: Warehouse) -> DataFrame:
    """Read all stored alerts, both open and closed."""
    return warehouse.silence_alerts.read().select(*_ALERT_OUTPUT_FIELDS, "alert_state")
