"""All-time device baselines, maintained incrementally from stored daily summaries.

A running total can't retract an hour that is later corrected. Instead, the count, mean and sum of squared deviations
are stored per device and day. A changed date overwrites its summaries, which are then pooled into the baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, sqrt, try_divide, var_pop

from wattloom.models.rollups import DEVICE_KEY, hourly_energy
from wattloom.operators.filters import filter_not_null
from wattloom.plans.refresh import Dates, refresh
from wattloom.sources.warehouse import Warehouse


def refresh_baselines(warehouse: Warehouse) -> None:
    """Recompute the daily summaries for dates whose events changed, reading only those partitions."""

    def compute_daily_moments(dates: Dates) -> DataFrame:
        hourly = filter_not_null(
            hourly_energy(warehouse.events.read_to_aggregate(dates)), *DEVICE_KEY
        )
        return hourly.groupBy(*DEVICE_KEY, "event_date").agg(
            count("*").alias("hours"),
            avg("avg_energy_kwh").alias("mean"),
            (var_pop("avg_energy_kwh") * count("*")).alias("squares"),
        )

    refresh(warehouse.daily_moments, [warehouse.events], compute_daily_moments)


def read_baselines(warehouse: Warehouse) -> DataFrame:
    """Return each device's hour count, mean and sample standard deviation, using only the daily summaries."""
    hours = col("hours")
    device_window = Window.partitionBy(*DEVICE_KEY)
    overall_mean = F.sum(hours * col("mean")).over(device_window) / F.sum(hours).over(
        device_window
    )
    sum_of_squares = F.sum(
        col("squares") + hours * (col("mean") - col("overall_mean")) ** 2
    )
    return (
        warehouse.daily_moments.read()
        .withColumn("overall_mean", overall_mean)
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sum(hours).alias("hour_count"),
            first("overall_mean").alias("mean_energy_kwh"),
            sqrt(try_divide(sum_of_squares, F.sum(hours) - 1)).alias(
                "stddev_energy_kwh"
            ),
        )
    )
