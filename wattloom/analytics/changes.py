"""Detect sustained changes in device energy consumption: level shifts and gradual drift."""

from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wattloom.functions.statistics import EPSILON, z_score
from wattloom.functions.times import at
from wattloom.models.rollups import DEVICE_KEY, DEVICE_HOUR_KEY
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.sources.scratch import materialize


def _split_segments(
    daily_energy: DataFrame,
    min_days: int,
    max_cost_ratio: float,
    min_shift_ratio: float,
) -> DataFrame:
    """Return the daily rows of segments whose best split meets the thresholds, with that split in ``split``."""
    segment_window = Window.partitionBy("device_id", "segment")
    running_window = segment_window.orderBy("event_date")
    size = col("size")
    left_days = col("left_days")
    mean = col("mean")
    deviation = col("energy") - mean
    with_stats = daily_energy.withColumns(
        {
            "size": F.count("*").over(segment_window),
            "mean": avg("energy").over(segment_window),
        }
    )
    candidates = with_stats.withColumns(
        {
            "cost": F.sum(deviation * deviation).over(segment_window),
            "left_days": F.count("*").over(running_window),
            "left_excess": F.sum(deviation).over(running_window),
            "shift_date": lead("event_date").over(running_window),
        }
    )

    # Splitting after this day reduces the squared error by n * (side mean - segment mean)^2 for each side of n days.
    left_offset = col("left_excess") / left_days
    right_offset = try_divide(-col("left_excess"), size - left_days)
    cost_after = (
        col("cost") - left_days * left_offset**2 - (size - left_days) * right_offset**2
    )
    means = [
        (mean + left_offset).alias("mean_before_kwh"),
        (mean + right_offset).alias("mean_after_kwh"),
    ]
    split = struct("shift_date", "cost_after", *means)
    is_best = col("cost_after") <= F.min("cost_after").over(segment_window) + EPSILON
    shift_size = F.abs(col("split.mean_after_kwh") - col("split.mean_before_kwh"))
    return (
        candidates.withColumn(
            "cost_after",
            when(least(left_days, size - left_days) >= min_days, cost_after),
        )
        .withColumn("split", F.min(when(is_best, split)).over(segment_window))
        .filter(
            (col("split.cost_after") < col("cost") * max_cost_ratio)
            & (shift_size > mean * min_shift_ratio)
        )
        .select(*daily_energy.columns, "split")
    )


def detect_level_shifts(
    events: DataFrame,
    min_events: int = 48,
    min_days: int = 3,
    max_cost_ratio: float = 0.5,
    min_shift_ratio: float = 0.2,
) -> DataFrame:
    """Detect change points in each device's daily mean energy using binary segmentation.

    Days with fewer than ``min_events`` valid events are excluded. Each segment's best split minimizes
    the squared error with at least ``min_days`` on each side. It is accepted if less than
    ``max_cost_ratio`` of the error remains and the two means differ by more than ``min_shift_ratio``
    of the segment mean. All segments at the same depth are processed in one job, and only those
    that were split are passed to the next iteration.
    """
    daily_energy = (
        filter_not_null(events, "device_id", "event_date", "energy_consumption_kwh")
        .groupBy("device_id", "event_date")
        .agg(
            avg("energy_consumption_kwh").alias("energy"), F.count("*").alias("events")
        )
        .filter(col("events") >= min_events)
        .select(
            "device_id", "event_date", "energy", lit(None).cast("date").alias("segment")
        )
    )
    shift_date = col("split.shift_date")
    shifts = []
    for depth in count(1):
        split_df = materialize(
            _split_segments(daily_energy, min_days, max_cost_ratio, min_shift_ratio)
        )
        shifts.append(
            split_df.filter(col("event_date") == shift_date).select(
                "device_id",
                shift_date,
                lit(depth).alias("depth"),
                "split.mean_before_kwh",
                "split.mean_after_kwh",
            )
        )
        if split_df.isEmpty():
            break
        new_segment = when(col("event_date") >= shift_date, shift_date).otherwise(
            col("segment")
        )
        daily_energy = split_df.withColumn("segment", new_segment).drop("split")
    return union_by_name(shifts)


def detect_cusum_drift(
    hourly: DataFrame,
    baseline_end: datetime,
    min_hours: int = 24,
    slack: float = 0.5,
    threshold: float = 20.0,
) -> DataFrame:
    """Return drift alarms from a one-sided CUSUM of each device's hourly z-scores.

    The baseline is the device's data before ``baseline_end``. Each hour adds its z-score minus
    ``slack``; the sum is floored at zero and resets after exceeding ``threshold``. The resets make the
    computation sequential, so it folds over a per-device array, bounded at one element per hour.
    """
    hour = col("event_hour")
    energy = col("avg_energy_kwh")
    baseline_energy = when(hour < at(baseline_end), energy)
    series = (
        filter_not_null(hourly, *DEVICE_HOUR_KEY)
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count(baseline_energy).alias("baseline_hours"),
            avg(baseline_energy).alias("mean"),
            stddev_samp(baseline_energy).alias("stddev"),
            sort_array(
                collect_list(when(hour >= at(baseline_end), struct(hour, energy)))
            ).alias("hours"),
        )
        .filter((col("baseline_hours") >= min_hours) & (col("stddev") >= EPSILON))
    )

    def make_state(score: Column, alarms: Column) -> Column:
        return struct(score.alias("score"), alarms.alias("alarms"))

    def update_state(state: Column, next_hour: Column) -> Column:
        score = (
            state.score
            + z_score(next_hour.avg_energy_kwh, col("mean"), col("stddev"))
            - slack
        )
        alarm = struct(next_hour.event_hour.alias("hour"), score.alias("score"))
        alarm_state = make_state(lit(0.0), concat(state.alarms, array(alarm)))
        return when(score > threshold, alarm_state).otherwise(
            make_state(greatest(score, lit(0.0)), state.alarms)
        )

    initial_state = make_state(
        lit(0.0), array().cast("array<struct<hour:timestamp_ntz,score:double>>")
    )
    alarms = series.select(
        *DEVICE_KEY,
        posexplode(aggregate("hours", initial_state, update_state).alarms).alias(
            "index", "alarm"
        ),
    )
    return alarms.select(
        *DEVICE_KEY,
        col("alarm.hour").alias("alarm_hour"),
        (col("index") + 1).cast("long").alias("alarm_number"),
        col("alarm.score").alias("drift_score"),
    )
