"""Hourly features that measure deviation from baseline for a device and its neighbours.

Every feature is close to zero for a normal hour regardless of device size and kind, so one model
can serve the whole fleet, and missing features default to zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from wattloom.functions.cleaning import OFFLINE
from wattloom.functions.times import HOUR, floor_time, is_weekend
from wattloom.operators.filters import filter_not_null
from wattloom.sources.scratch import materialize

HOUR_KEY = ("device_id", "event_hour")

OWN_FEATURES = (
    "energy_change",
    "temperature_change",
    "frozen_meter",
    "offline_share",
    "invalid_share",
)
_NEIGHBOUR_INPUT_FEATURES = ("energy_change", "temperature_change", "offline_share")
NEIGHBOUR_FEATURES = tuple(f"neighbours_{name}" for name in _NEIGHBOUR_INPUT_FEATURES)

# Added to energy so that the log ratio stays finite for idle devices.
_ENERGY_FLOOR_KWH = 0.01

MAX_TEMPERATURE_CHANGE = 15.0


def compute_own_features(
    events: DataFrame, max_temperature_change: float = MAX_TEMPERATURE_CHANGE
) -> DataFrame:
    """Return one row per device and hour with its ``building_id`` and the :data:`OWN_FEATURES`.

    ``energy_change`` is a log ratio and ``temperature_change`` a difference, both relative to the device's
    median for that hour of day and day type. ``frozen_meter`` is 1 if there are multiple readings, all equal.

    Temperature changes are clipped to ``max_temperature_change`` degrees in either direction, so that a
    broken sensor doesn't dominate the other features. Pass infinity to disable clipping.
    """
    energy = col("energy_consumption_kwh")
    hour = col("event_hour")
    hourly = (
        filter_not_null(events, "device_id", "event_timestamp")
        .groupBy(
            "device_id", floor_time(col("event_timestamp"), HOUR).alias("event_hour")
        )
        .agg(
            F.min("building_id").alias("building_id"),
            log(avg(energy) + _ENERGY_FLOOR_KWH).alias("energy"),
            avg("temperature_celsius").alias("temperature"),
            ((count(energy) > 1) & (F.min(energy) == F.max(energy)))
            .cast("double")
            .alias("frozen_meter"),
            avg((col("status_normalized") == OFFLINE).cast("double")).alias(
                "offline_share"
            ),
            avg(
                (col("had_null_metric") | col("had_negative_energy")).cast("double")
            ).alias("invalid_share"),
        )
        .withColumns({"hour_of_day": F.hour(hour), "is_weekend": is_weekend(hour)})
    )

    def deviation_from_median(name: str) -> Column:
        median = F.median(name).over(
            Window.partitionBy("hour_of_day", "is_weekend", "device_id")
        )
        return coalesce(col(name) - median, lit(0.0))

    limit = lit(max_temperature_change)
    deviations = {
        "energy_change": deviation_from_median("energy"),
        "temperature_change": greatest(
            -limit, least(limit, deviation_from_median("temperature"))
        ),
    }
    return hourly.withColumns(deviations).select(
        "building_id", *HOUR_KEY, *OWN_FEATURES
    )


def with_neighbour_features(df: DataFrame) -> DataFrame:
    """Add the :data:`NEIGHBOUR_FEATURES`: means over the building's other devices in the same hour.

    Each device's own value is subtracted from the building total, which avoids a pairwise self-join.
    """
    df = materialize(df)
    join_keys = ["building_id", "event_hour"]
    sums = [F.sum(name).alias(f"all_{name}") for name in _NEIGHBOUR_INPUT_FEATURES]
    totals = df.groupBy(*join_keys).agg(count("*").alias("devices"), *sums)
    means = {
        feature: coalesce(
            try_divide(col(f"all_{name}") - col(name), col("devices") - 1), lit(0.0)
        )
        for name, feature in zip(_NEIGHBOUR_INPUT_FEATURES, NEIGHBOUR_FEATURES)
    }
    return (
        df.join(materialize(totals), join_keys, "left")
        .withColumns(means)
        .select(*df.columns, *means)
    )
