"""Fleet status reports: building outages and point-in-time queries on the status history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from wattloom.functions.cleaning import OFFLINE
from wattloom.functions.times import HOUR, SLOT, TICK, to_utc_date, floor_time
from wattloom.models.rollups import DEVICE_KEY
from wattloom.models.runs import run_count, distinct_start_times
from wattloom.operators.filters import filter_not_null
from wattloom.operators.intervals import with_boundary_count
from wattloom.operators.ranking import GREATEST, first_per_key
from wattloom.operators.sequences import streak_number
from wattloom.sources.scratch import materialize


def detect_outages(
    events: DataFrame, min_devices: int = 2, min_offline_ratio: float = 0.5
) -> DataFrame:
    """Detect building outages by grouping consecutive slots that meet both offline thresholds.

    At least ``min_devices`` devices and ``min_offline_ratio`` of the reporting devices must be offline.
    """
    building_slot_key = ["building_id", "slot"]
    device_slots = materialize(
        filter_not_null(events, *DEVICE_KEY, "event_timestamp")
        .groupBy(*DEVICE_KEY, floor_time(col("event_timestamp"), SLOT).alias("slot"))
        .agg(bool_or(col("status_normalized") == OFFLINE).alias("is_offline"))
    )
    outage_slots = (
        device_slots.groupBy(*building_slot_key)
        .agg(count_if("is_offline").alias("offline"), count("*").alias("reporting"))
        .filter(
            (col("offline") >= min_devices)
            & (col("offline") >= col("reporting") * min_offline_ratio)
        )
        .withColumn("outage", streak_number(["building_id"], "slot", SLOT))
    )
    return (
        device_slots.filter("is_offline")
        .join(outage_slots, building_slot_key)
        .groupBy("building_id", "outage")
        .agg(
            F.min("slot").alias("outage_start"),
            (F.max("slot") + SLOT).alias("outage_end"),
            F.max("offline").alias("peak_offline_devices"),
            count_distinct("device_id").alias("affected_devices"),
        )
        .drop("outage")
    )


def count_daily_statuses(
    history: DataFrame,
    first_date: date,
    last_date: date,
    time_of_day: timedelta = 12 * HOUR,
) -> DataFrame:
    """Count devices in the history by building and status as of ``time_of_day`` on each date.

    If an invalid history has overlapping versions of a device, the one with the latest ``valid_from`` is used.
    """
    range_start = greatest(
        lit(first_date),
        date_add(to_utc_date(col("valid_from") - (time_of_day + TICK)), 1),
    )
    range_end = least(
        lit(last_date), to_utc_date(col("valid_to") - (time_of_day + TICK))
    )
    active_versions = history.filter(range_start <= range_end).withColumn(
        "status_date", explode(sequence(range_start, range_end))
    )
    return (
        first_per_key(
            active_versions, ["device_id", "status_date"], {"valid_from": GREATEST}
        )
        .groupBy("status_date", "building_id", "status_normalized")
        .agg(count("*").alias("devices"))
    )


def aggregate_energy_by_recorded_status(
    events: DataFrame, changes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Aggregate event counts and energy by building, recorded status as of event time, and reported status.

    The recorded status in ``changes`` only changes at the start times in ``runs``. Events are therefore
    pre-aggregated per device and run, which turns the as-of join into an equi-join.
    """
    aggregations = [
        F.sum("events").alias("events"),
        F.sum("energy_kwh").alias("energy_kwh"),
    ]
    run_totals = (
        with_boundary_count(
            events,
            "event_timestamp",
            distinct_start_times(runs),
            "run_no",
            inclusive=True,
        )
        .groupBy(
            *DEVICE_KEY, "run_no", col("status_normalized").alias("reported_status")
        )
        .agg(
            count("*").alias("events"),
            F.sum("energy_consumption_kwh").alias("energy_kwh"),
        )
    )
    next_run = lead("run_no").over(Window.partitionBy("device_id").orderBy("run_no"))
    recorded_statuses = changes.withColumn(
        "last_run", coalesce(next_run - 1, run_count(runs))
    ).select(
        "device_id",
        explode(sequence("run_no", "last_run")).alias("run_no"),
        col("status_normalized").alias("recorded_status"),
    )
    joined_df = run_totals.join(recorded_statuses, ["device_id", "run_no"], "left")
    return joined_df.groupBy("building_id", "recorded_status", "reported_status").agg(
        *aggregations
    )
