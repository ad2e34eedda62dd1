"""Hourly consumption forecasts based on each device's weekly seasonality and recent level."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    when,
)

from wattloom.functions.times import DAY, HOUR, at, is_weekend
from wattloom.learning.accuracy import PREDICTION_DECIMALS
from wattloom.learning.shapes import HOURS_PER_DAY
from wattloom.models.rollups import DEVICE_KEY, DEVICE_HOUR_KEY
from wattloom.operators.filters import filter_not_null


def _seasonal_index(timestamp: Column, weekend: Column) -> Column:
    return F.hour(timestamp) + weekend.cast("int") * HOURS_PER_DAY


def fit_profiles(
    training: DataFrame, training_end: datetime, min_hours: int, lookback: timedelta
) -> DataFrame:
    """Fit a median ``profile`` by hour of day and day type, and a recent ``level``, per building and device.

    The level is the median ratio of consumption to the profile over the ``lookback`` period. Medians are
    robust to transient spikes and outages, while still tracking a sustained level shift.
    """
    hour = col("event_hour")
    energy = col("avg_energy_kwh")
    season_window = Window.partitionBy(*DEVICE_KEY, "season")
    recent_ratio = when(
        hour >= at(training_end - lookback), try_divide(energy, "typical")
    )
    return (
        training.repartition(*DEVICE_KEY)
        .withColumn("season", _seasonal_index(hour, is_weekend(hour)))
        .withColumn("typical", median(energy).over(season_window))
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("hours"),
            map_from_entries(collect_set(struct("season", "typical"))).alias("profile"),
            median(energy).alias("overall"),
            when(count(recent_ratio) >= HOURS_PER_DAY, median(recent_ratio))
            .otherwise(1.0)
            .alias("level"),
        )
        .filter(col("hours") >= min_hours)
    )


def forecast_hours(
    hourly: DataFrame,
    start: datetime,
    horizon_hours: int = 168,
    min_hours: int = 168,
    lookback: timedelta = 3 * DAY,
) -> DataFrame:
    """Return each device's forecast and actual consumption for ``horizon_hours`` hours from ``start``.

    Only hours before ``start`` are used for fitting. Devices with fewer than ``min_hours`` of them are excluded.
    """
    valid = filter_not_null(hourly, *DEVICE_HOUR_KEY)
    hour = col("event_hour")
    profiles = fit_profiles(valid.filter(hour < at(start)), start, min_hours, lookback)
    profile = col("profile")
    baseline = coalesce(
        profile[_seasonal_index(hour, is_weekend(hour))],
        profile[_seasonal_index(hour, ~is_weekend(hour))],
        "overall",
    )
    actuals = valid.filter(hour >= at(start)).select(
        *DEVICE_HOUR_KEY, col("avg_energy_kwh").alias("actual_kwh")
    )
    return (
        profiles.withColumn("step", explode(sequence(lit(0), lit(horizon_hours - 1))))
        .withColumn("event_hour", at(start) + lit(HOUR) * col("step"))
        .select(
            *DEVICE_HOUR_KEY,
            F.round(baseline * col("level"), PREDICTION_DECIMALS).alias("forecast_kwh")
        )
        .join(actuals, list(DEVICE_HOUR_KEY), "left")
    )
