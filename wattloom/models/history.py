"""Full rebuilds of device status history (SCD Type 2), by snapshot time and by event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from wattloom.models.events import to_events
from wattloom.models.runs import numbered_runs, run_count, with_first_run
from wattloom.models.status import LATEST_READING_PRECEDENCE, to_states
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import build_key_lookup
from wattloom.operators.ranking import to_sort_orders, first_per_key
from wattloom.operators.sequences import SPAN_COLUMN, equal_value_runs
from wattloom.sources.scratch import materialize


def compute_state_changes(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the state changes that a snapshot at the start of each run would have recorded, with their ``run_no``.

    To avoid one pass per run, the readings are reduced once to the top-ranked new reading per device and
    run. That reading becomes the device's state only if it outranks those from all earlier runs.
    """
    run_readings = with_first_run(filter_not_null(readings, "device_id"), runs).filter(
        col("run_no") <= run_count(runs)
    )
    # Ranking sorts a task's entire input, so use an aggregate to prefilter to the readings with the latest timestamp.
    latest_timestamps = materialize(
        run_readings.groupBy("device_id", "run_no").agg(
            F.max("timestamp").alias("timestamp")
        )
    )
    latest_per_run = first_per_key(
        build_key_lookup(latest_timestamps)(run_readings),
        ["device_id", "run_no"],
        LATEST_READING_PRECEDENCE,
    )
    precedence_window = Window.partitionBy("device_id").orderBy(
        *to_sort_orders(LATEST_READING_PRECEDENCE)
    )
    state_readings = latest_per_run.withColumn(
        "is_state", col("run_no") == F.min("run_no").over(precedence_window)
    ).filter("is_state")
    states = to_states(to_events(state_readings, col("run_no")), "run_no")
    status = col("status_normalized")
    is_change = ~status.eqNullSafe(
        lag(status).over(Window.partitionBy("device_id").orderBy("run_no"))
    )
    return (
        states.withColumn("is_change", is_change).filter("is_change").drop("is_change")
    )


def replay_snapshots(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from :func:`compute_state_changes`, starting from an empty history."""
    next_start = lead("started_at").over(
        Window.partitionBy("device_id").orderBy("run_no")
    )
    changes = compute_state_changes(readings, runs).join(numbered_runs(runs), "run_no")
    return changes.select(
        "device_id",
        "building_id",
        "status_normalized",
        "observed_at",
        col("started_at").alias("valid_from"),
        next_start.alias("valid_to"),
    )


def status_changes(timelines: DataFrame) -> DataFrame:
    """Return one version per consecutive run of the same status in event time, including runs between snapshots."""
    status_col = "status_normalized"
    status_runs = equal_value_runs(
        timelines,
        ["device_id"],
        "event_timestamp",
        status_col,
        ["building_id"],
        span=SPAN_COLUMN,
    )
    return status_runs.select(
        "device_id",
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        status_col,
        "building_id",
        col("run_length").alias("events"),
    )
