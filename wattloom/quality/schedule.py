"""Point-in-time metrics on the raw table at the start of each scheduled run.

To avoid a cross join between readings and runs, each reading is assigned to the first run that
could see it. Metrics are then computed as cumulative aggregates over the small runs table.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from wattloom.functions.times import EPOCH, SECOND, at, whole_units_between
from wattloom.models.events import LOOKBACK
from wattloom.models.runs import numbered_runs, with_first_run
from wattloom.operators.intervals import with_boundary_count
from wattloom.quality.suite import MAX_EVENT_AGE
from wattloom.sources.dataset import filter_loaded_by
from wattloom.sources.scratch import materialize

WARN_AFTER = timedelta(hours=6)
ERROR_AFTER = timedelta(hours=12)


def _max_loaded_per_run(readings: DataFrame, runs: DataFrame, column: str) -> DataFrame:
    """Return each run's ``run_no``, ``started_at`` and the maximum of ``column`` loaded by then, as ``greatest``."""
    max_per_load = readings.groupBy("ingested_at").agg(F.max(column).alias("greatest"))
    max_per_run = (
        with_first_run(max_per_load, runs)
        .groupBy("run_no")
        .agg(F.max("greatest").alias("greatest"))
    )
    running_max = F.max("greatest").over(Window.orderBy("run_no"))
    return (
        numbered_runs(runs)
        .join(max_per_run, "run_no", "left")
        .withColumn("greatest", running_max)
    )


def _freshness_columns(
    loaded_at: Column, now: Column, warn_after: timedelta, error_after: timedelta
) -> list[Column]:
    age = now - loaded_at
    return [
        loaded_at.alias("max_loaded_at"),
        whole_units_between(loaded_at, now, SECOND).alias("age_seconds"),
        when(age <= warn_after, "pass")
        .when(age <= error_after, "warn")
        .otherwise("error")
        .alias("status"),
    ]


def freshness_at(
    readings: DataFrame,
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row with the load freshness at ``as_of``: pass, warn or error. With no loads, the status is error."""
    return filter_loaded_by(readings, as_of).agg(
        *_freshness_columns(F.max("ingested_at"), at(as_of), warn_after, error_after)
    )


def load_freshness(
    readings: DataFrame,
    runs: DataFrame,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Compute the :func:`freshness_at` metrics as of the start of each run."""
    freshness_columns = _freshness_columns(
        col("greatest"), col("started_at"), warn_after, error_after
    )
    latest_loads = _max_loaded_per_run(readings, runs, "ingested_at")
    return runs.join(latest_loads, "started_at").select(
        "run_id", "started_at", *freshness_columns
    )


def event_recency(
    readings: DataFrame, runs: DataFrame, max_age: timedelta = MAX_EVENT_AGE
) -> DataFrame:
    """Flag each run as stale if its latest event was older than ``max_age``. Runs with no events are not stale."""
    latest_event_time = col("greatest")
    return runs.join(
        _max_loaded_per_run(readings, runs, "timestamp"), "started_at"
    ).select(
        "run_id",
        "started_at",
        latest_event_time.alias("latest_event_timestamp"),
        coalesce(col("started_at") - latest_event_time > max_age, lit(False)).alias(
            "is_stale"
        ),
    )


def lookback_workload(
    readings: DataFrame, runs: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count each run's new rows, the rows in its lookback window, and the new rows that the window skips."""
    run_no, row_count = col("run_no"), col("rows")
    run_order = Window.orderBy("run_no")
    window_start = when(
        run_no > 1, coalesce(lag("greatest").over(run_order), at(EPOCH)) - lookback
    )
    windows = materialize(
        _max_loaded_per_run(readings, runs, "timestamp").withColumn(
            "window_start", window_start
        )
    )

    # Window starts never decrease, so each later run rereads a row until the window start exceeds its timestamp.
    next_starts = windows.select((col("greatest") - lookback).alias("next_start"))
    runs_without_timestamps = windows.agg(count_if(col("greatest").isNull())).scalar()
    arrivals = (
        with_first_run(readings, runs)
        .groupBy("run_no", "timestamp")
        .agg(count("*").alias("rows"))
    )
    arrivals = with_boundary_count(
        arrivals.join(windows, "run_no"),
        "timestamp",
        next_starts,
        "reached",
        inclusive=True,
    )
    last_reread_run = when(
        col("timestamp").isNotNull(), runs_without_timestamps + col("reached") + 1
    )
    is_in_window = (run_no == 1) | (col("timestamp") >= col("window_start"))

    def build_delta(run, new=lit(0), skipped=lit(0), reread=lit(0)):
        fields = {
            "run_no": run,
            "new_rows": new,
            "new_rows_skipped": skipped,
            "reread": reread,
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    deltas = array(
        build_delta(
            run_no, new=row_count, skipped=when(is_in_window, 0).otherwise(row_count)
        ),
        build_delta(run_no + 1, reread=row_count),
        build_delta(col("last_run") + 1, reread=-row_count),
    )
    totals = (
        arrivals.withColumn("last_run", greatest(run_no, last_reread_run))
        .select(inline(deltas))
        .groupBy("run_no")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("new_rows", "new_rows_skipped", "reread")
            ]
        )
    )
    rows_in_window = (
        F.sum("reread").over(run_order) + col("new_rows") - col("new_rows_skipped")
    )
    return (
        windows.join(totals, "run_no", "left")
        .fillna(0)
        .select(
            "started_at",
            "window_start",
            "new_rows",
            rows_in_window.alias("rows_in_window"),
            "new_rows_skipped",
        )
    )
