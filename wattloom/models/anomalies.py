"""Z-score anomaly detection on hourly device energy consumption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from wattloom.functions.cleaning import any_null
from wattloom.functions.statistics import meets_abs_threshold, z_score
from wattloom.models.rollups import DEVICE_KEY
from wattloom.operators.filters import filter_not_null

ANOMALY_THRESHOLD = 2.0


def device_baselines(hourly: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of hourly energy per non-null building and device."""
    return (
        filter_not_null(hourly, *DEVICE_KEY)
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("hour_count"),
            avg("avg_energy_kwh").alias("mean_energy_kwh"),
            stddev_samp("avg_energy_kwh").alias("stddev_energy_kwh"),
        )
    )


def with_z_scores(hourly: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` to hourly rows that include their baseline mean and standard deviation."""
    score = z_score(
        col("avg_energy_kwh"), col("mean_energy_kwh"), col("stddev_energy_kwh")
    )
    return hourly.withColumn("z_score", score).withColumn(
        "is_anomaly", meets_abs_threshold(col("z_score"), threshold)
    )


def hourly_anomalies(
    hourly: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each hour against all hours for the same building and device, including itself.

    Rows with a null building or device have no baseline. Each window partition has one row per hour,
    so its size is bounded by the date range regardless of the device's event volume.
    """
    device_window = Window.partitionBy(*DEVICE_KEY)
    has_device_key = ~any_null(*map(col, DEVICE_KEY))
    with_baseline = hourly.select(
        *DEVICE_KEY,
        "event_date",
        "event_hour",
        "avg_energy_kwh",
        when(has_device_key, avg("avg_energy_kwh").over(device_window)).alias(
            "mean_energy_kwh"
        ),
        when(has_device_key, stddev_samp("avg_energy_kwh").over(device_window)).alias(
            "stddev_energy_kwh"
        ),
    )
    return with_z_scores(with_baseline, threshold)
