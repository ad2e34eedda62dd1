"""Hourly energy and daily data quality rollups per device, and the daily building KPIs derived from both.

A null building, device or timestamp forms its own group, so null keys never exclude an event from the totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from wattloom.functions.cleaning import OFFLINE, any_null
from wattloom.functions.times import HOUR, floor_time
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name

DEVICE_KEY = ("building_id", "device_id")
DEVICE_HOUR_KEY = (*DEVICE_KEY, "event_hour")
DEVICE_DAY_KEY = (*DEVICE_KEY, "event_date")
BUILDING_DAY_KEY = ("building_id", "event_date")

_DAILY_QUALITY_EXPRS = (
    "count(*) AS events_received",
    "count_if(had_negative_energy) AS invalid_negative_energy_events",
    "count_if(had_null_metric) AS null_metric_events",
    f"count_if(status_normalized = '{OFFLINE}') AS offline_events",
    "round(try_divide(count_if(had_null_metric), count(*)), 4) AS null_ratio",
)


def hourly_energy(events: DataFrame) -> DataFrame:
    """Compute mean and peak energy and mean temperature per device and hour, over events with valid energy."""
    return (
        filter_not_null(events, "energy_consumption_kwh")
        .groupBy(
            *DEVICE_KEY,
            floor_time(col("event_timestamp"), HOUR).alias("event_hour"),
            "event_date",
        )
        .agg(
            avg("energy_consumption_kwh").alias("avg_energy_kwh"),
            F.max("energy_consumption_kwh").alias("peak_energy_kwh"),
            avg("temperature_celsius").alias("avg_temperature_celsius"),
            count("*").alias("events_in_hour"),
        )
    )


def daily_quality(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Count events and data quality issues per device and day, including events without valid energy."""
    return events.groupBy(*DEVICE_DAY_KEY).agg(
        *map(expr, _DAILY_QUALITY_EXPRS), *extra_aggregates
    )


def daily_quality_sql(events_table: str) -> str:
    """Return the SQL equivalent of :func:`daily_quality` over a catalog table, for use in a view definition."""
    return f"SELECT {', '.join(DEVICE_DAY_KEY + _DAILY_QUALITY_EXPRS)} FROM {events_table} GROUP BY ALL"


def _energy_aggregates() -> list[Column]:
    return [
        avg("avg_energy_kwh").alias("building_avg_energy_kwh"),
        F.max("peak_energy_kwh").alias("building_peak_energy_kwh"),
        avg("avg_temperature_celsius").alias("building_avg_temperature_celsius"),
        F.sum("events_in_hour").alias("total_events"),
    ]


def _quality_aggregates() -> dict[str, Column]:
    return {
        "invalid_negative_energy_events": F.sum("invalid_negative_energy_events"),
        "null_metric_events": F.sum("null_metric_events"),
        "avg_null_ratio": avg("null_ratio"),
        "offline_events": F.sum("offline_events"),
    }


def building_energy(hourly: DataFrame) -> DataFrame:
    """Compute energy KPIs per building and day. Device-hours are weighted equally regardless of event count."""
    return hourly.groupBy(*BUILDING_DAY_KEY).agg(*_energy_aggregates())


def building_kpis(hourly: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute energy and quality KPIs for each building-day with valid energy readings.

    Quality metrics are null when the building or date is null. Aggregates ignore nulls, so a single
    aggregation over the union of both models replaces two aggregations and a join.
    """
    has_building_day_key = ~any_null(*map(col, BUILDING_DAY_KEY))
    quality_metrics = [
        when(has_building_day_key, metric).alias(name)
        for name, metric in _quality_aggregates().items()
    ]
    return filter_not_null(
        union_by_name([hourly, quality])
        .groupBy(*BUILDING_DAY_KEY)
        .agg(*_energy_aggregates(), *quality_metrics),
        "total_events",
    )


def building_quality(events: DataFrame) -> DataFrame:
    """Compute data quality metrics per building and day, including days with no valid energy and therefore no KPIs."""
    return (
        daily_quality(events, count("energy_consumption_kwh").alias("usable_events"))
        .groupBy(*BUILDING_DAY_KEY)
        .agg(
            count("device_id").alias("devices"),
            F.sum("events_received").alias("events_received"),
            *[metric.alias(name) for name, metric in _quality_aggregates().items()],
            (F.sum("usable_events") > 0).alias("has_usable_energy"),
        )
        .select(
            *BUILDING_DAY_KEY,
            "devices",
            "events_received",
            "invalid_negative_energy_events",
            "null_metric_events",
            "offline_events",
            "avg_null_ratio",
            "has_usable_energy",
        )
    )
