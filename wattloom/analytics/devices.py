"""Device health reports computed from device timelines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, try_divide, when

from wattloom.functions.cleaning import STATUSES, UNKNOWN
from wattloom.functions.times import (
    HOUR,
    MINUTE,
    SLOT,
    seconds_between,
    whole_units_between,
)
from wattloom.operators.filters import filter_not_null
from wattloom.operators.sequences import (
    SPAN_COLUMN,
    equal_value_runs,
    with_next,
    with_next_within,
    with_trailing_count,
)

_DEVICE = ["device_id"]
_TIME = "event_timestamp"
_STATUS = "status_normalized"


def compute_daily_availability(
    timelines: DataFrame, max_duration: timedelta = SLOT
) -> DataFrame:
    """Compute seconds in each status and availability, online / (online + offline), per device and day.

    A status lasts until the next event, capped at ``max_duration`` so that reporting gaps are not counted.
    """
    event_time = col(_TIME)
    duration = seconds_between(
        event_time, coalesce(col("next")[_TIME], event_time + max_duration)
    )
    status_totals = [
        F.sum(when(col(_STATUS) == status, col("seconds")).otherwise(0))
        .cast("double")
        .alias(f"{status}_seconds")
        for status in STATUSES
    ]
    return (
        with_next_within(timelines, _DEVICE, _TIME, [_TIME], max_duration, SPAN_COLUMN)
        .withColumn("seconds", duration)
        .groupBy("device_id", "event_date")
        .agg(*status_totals)
        .withColumn(
            "availability",
            try_divide(
                "online_seconds", col("online_seconds") + col("offline_seconds")
            ),
        )
    )


def detect_flapping(
    timelines: DataFrame, period: timedelta = 6 * HOUR, min_transitions: int = 8
) -> DataFrame:
    """Return devices with at least ``min_transitions`` online/offline transitions within ``period``."""
    known_status_events = timelines.filter(col(_STATUS) != UNKNOWN)
    next_status_differs = col("next")[_STATUS] != col(_STATUS)
    before_transitions = with_next(
        known_status_events,
        _DEVICE,
        _TIME,
        [_TIME, _STATUS],
        next_status_differs,
        SPAN_COLUMN,
    )
    transitions = before_transitions.select(
        "device_id", SPAN_COLUMN, col("next")[_TIME].alias("flipped_at")
    )
    return (
        with_trailing_count(
            transitions, _DEVICE, "flipped_at", period, "burst", SPAN_COLUMN
        )
        .groupBy("device_id")
        .agg(
            F.max("burst").alias("max_burst"),
            F.min(struct(-col("burst"), "flipped_at"))["flipped_at"].alias(
                "max_burst_at"
            ),
            count("*").alias("total_flips"),
        )
        .filter(col("max_burst") >= min_transitions)
    )


def find_reporting_gaps(
    timelines: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Return gaps over ``gap_threshold`` between a device's consecutive events, with the status before and after."""
    start, end = col(_TIME), col("next")[_TIME]
    is_gap = end - start > gap_threshold
    return with_next(
        timelines, _DEVICE, _TIME, [_TIME, _STATUS], is_gap, SPAN_COLUMN
    ).select(
        "device_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        whole_units_between(start, end, MINUTE).alias("gap_minutes"),
        col(_STATUS).alias("status_before"),
        col("next")[_STATUS].alias("status_after"),
    )


def detect_stuck_meters(timelines: DataFrame, min_events: int = 8) -> DataFrame:
    """Return runs of consecutive identical energy values per device. Null values don't break a run."""
    energy_col = "energy_consumption_kwh"
    metered_events = filter_not_null(timelines, energy_col)
    runs = equal_value_runs(
        metered_events,
        _DEVICE,
        _TIME,
        energy_col,
        min_length=min_events,
        span=SPAN_COLUMN,
    )
    return runs.select(
        "device_id",
        "run_start",
        "run_end",
        col("run_length").alias("events"),
        col(energy_col).alias("energy_kwh"),
    )


def detect_building_changes(timelines: DataFrame) -> DataFrame:
    """Return one row per change in a device's building. Events with a null ``building_id`` are ignored."""
    building_id = col("building_id")
    next_event = col("next")
    events_with_building = filter_not_null(timelines, "building_id")
    next_building_differs = next_event.building_id != building_id
    return with_next(
        events_with_building,
        _DEVICE,
        _TIME,
        [_TIME, "building_id"],
        next_building_differs,
        SPAN_COLUMN,
    ).select(
        "device_id",
        next_event[_TIME].alias("moved_at"),
        building_id.alias("from_building_id"),
        next_event.building_id.alias("to_building_id"),
        col(_TIME).alias("last_seen_before"),
    )
