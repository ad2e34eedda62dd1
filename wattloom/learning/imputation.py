"""Imputation of missing energy readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    last,
    struct,
    try_divide,
    when,
)

from wattloom.functions.times import (
    HOUR,
    SLOT,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    period_index,
)
from wattloom.learning.accuracy import PREDICTION_DECIMALS
from wattloom.models.events import EVENT_KEY
from wattloom.operators.filters import filter_not_null
from wattloom.sources.scratch import materialize


def _estimate_slots(
    events: DataFrame, min_events: int, max_gap: timedelta
) -> DataFrame:
    """Return an estimate and the device mean for each slot with missing energy. Windows hold one row per slot."""
    slot, observed = col("slot"), col("known_kwh")
    slots = events.groupBy("device_id", slot).agg(
        F.sum(observed).alias("total"),
        count(observed).alias("known"),
        bool_or(observed.isNull()).alias("is_wanted"),
    )

    def mean_over(window) -> Column:
        return try_divide(F.sum("total").over(window), F.sum("known").over(window))

    device_window = Window.partitionBy("device_id")
    observation = when(
        col("known") > 0, struct(slot, try_divide("total", "known").alias("kwh"))
    )
    enriched_slots = slots.withColumns(
        {
            "before": last(observation, ignorenulls=True).over(
                device_window.orderBy(slot)
            ),
            "after": last(observation, ignorenulls=True).over(
                device_window.orderBy(slot.desc())
            ),
            "device_events": F.sum("known").over(device_window),
            "baseline_kwh": mean_over(device_window),
        }
    ).withColumn("hour_of_day", floor(slot % SLOTS_PER_DAY / SLOTS_PER_HOUR))

    before, after = (
        when(F.abs(obs.slot - slot) <= max_gap // SLOT, obs)
        for obs in map(col, ("before", "after"))
    )
    interpolated = before.kwh + (after.kwh - before.kwh) * try_divide(
        slot - before.slot, after.slot - before.slot
    )
    hour_of_day_mean = mean_over(Window.partitionBy("device_id", "hour_of_day"))
    estimate = coalesce(
        interpolated, before.kwh, after.kwh, hour_of_day_mean, "baseline_kwh"
    )
    return (
        enriched_slots.withColumn(
            "estimated_kwh", F.round(estimate, PREDICTION_DECIMALS)
        )
        .filter(col("is_wanted") & (col("device_events") >= min_events))
        .select("device_id", slot, "estimated_kwh", "baseline_kwh")
    )


def impute_energy(
    events: DataFrame,
    held_out: Column,
    min_events: int = 96,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Impute missing or ``held_out`` energy readings for devices with at least ``min_events`` other readings.

    Interpolate linearly between the device's nearest observed slots within ``max_gap``, or use the nearest value if
    only one side has one. Otherwise fall back to the device's mean for the hour of day, then to its overall mean.
    The overall mean is returned as ``baseline_kwh``; held-out energy appears only as ``actual_kwh``.
    """
    energy = col("energy_consumption_kwh")
    slotted_events = filter_not_null(events, "device_id", "event_timestamp").select(
        *EVENT_KEY,
        period_index(col("event_timestamp"), SLOT).alias("slot"),
        when(~held_out, energy).alias("known_kwh"),
        when(held_out, energy).alias("actual_kwh"),
    )
    slotted_events = materialize(slotted_events)
    return (
        slotted_events.filter(col("known_kwh").isNull())
        .join(
            materialize(_estimate_slots(slotted_events, min_events, max_gap)),
            ["device_id", "slot"],
        )
        .select(*EVENT_KEY, "estimated_kwh", "actual_kwh", "baseline_kwh")
    )
