"""Extensions of the all-time z-score: trailing, seasonal and sigma-clipped baselines, and anomaly episodes.

All functions take hourly aggregates, so the rows per device in a task are bounded by the hours in the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    median,
    size,
    sort_array,
    struct,
    when,
)

from wattloom.functions.statistics import (
    MAD_PER_STDDEV,
    EPSILON,
    meets_abs_threshold,
    z_score,
)
from wattloom.functions.times import HOUR, SLOTS_PER_HOUR, is_weekend, period_index
from wattloom.functions.vectors import array_stats, let
from wattloom.models.anomalies import ANOMALY_THRESHOLD
from wattloom.models.rollups import DEVICE_KEY, DEVICE_HOUR_KEY
from wattloom.operators.filters import filter_not_null
from wattloom.operators.moments import with_trailing_moments
from wattloom.operators.sequences import streak_number

_ENERGY_COL = "avg_energy_kwh"


def _select_valid_hours(hourly_df: DataFrame) -> DataFrame:
    return filter_not_null(hourly_df, *DEVICE_HOUR_KEY).select(
        *DEVICE_HOUR_KEY, _ENERGY_COL
    )


def detect_trailing_anomalies(
    hourly_df: DataFrame,
    window_hours: int = 168,
    min_hours: int = 24,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each hour against only the preceding ``window_hours``, so later hours never change its result."""
    hour_index = period_index(col("event_hour"), HOUR)
    score = z_score(col(_ENERGY_COL), col("trailing_mean"), col("trailing_stddev"))
    return (
        with_trailing_moments(
            _select_valid_hours(hourly_df),
            DEVICE_KEY,
            hour_index,
            _ENERGY_COL,
            window_hours,
        )
        .select(
            *DEVICE_HOUR_KEY,
            _ENERGY_COL,
            col("trailing_count").alias("baseline_hours"),
            when(col("trailing_count") >= min_hours, score).alias("z_score"),
        )
        .withColumn("is_anomaly", meets_abs_threshold(col("z_score"), threshold))
    )


def detect_seasonal_anomalies(
    hourly_df: DataFrame, min_samples: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Score each hour using the median and median absolute deviation per device, hour of day and weekend flag."""
    hour = col("event_hour")
    energy = col(_ENERGY_COL)
    seasonal_window = Window.partitionBy("hour_of_day", "is_weekend", *DEVICE_KEY)
    score = MAD_PER_STDDEV * z_score(energy, col("median_kwh"), col("mad_kwh"))
    return (
        _select_valid_hours(hourly_df)
        .withColumns({"hour_of_day": F.hour(hour), "is_weekend": is_weekend(hour)})
        .withColumns(
            {
                "median_kwh": median(energy).over(seasonal_window),
                "peers": count("*").over(seasonal_window),
            }
        )
        .withColumn(
            "mad_kwh", median(F.abs(energy - col("median_kwh"))).over(seasonal_window)
        )
        .withColumn("robust_score", when(col("peers") >= min_samples, score))
        .withColumn("is_anomaly", meets_abs_threshold(col("robust_score"), threshold))
        .drop("hour_of_day", "is_weekend", "peers")
    )


def compute_sigma_clipped_baselines(
    hourly_df: DataFrame, max_stddevs: float = 3.0
) -> DataFrame:
    """Compute device baselines, iteratively dropping hours more than ``max_stddevs`` standard deviations from the mean.

    All iterations run in one expression over the device's hourly values, so they add no shuffles.
    The iteration count is bounded by the number of values, and iterations after convergence are no-ops.
    """

    def make_state(values: Column, iterations: Column) -> Column:
        return struct(
            array_stats(values).alias("kept"),
            iterations.alias("passes"),
            lit(False).alias("settled"),
        )

    def clip_outliers(state: Column, _: Column) -> Column:
        stats = state.kept

        def update_state(inliers: Column) -> Column:
            has_outliers = (stats.stddev >= EPSILON) & (
                size(inliers) < size(stats.values)
            )
            converged_state = state.withField("settled", lit(True))
            return when(has_outliers, make_state(inliers, state.passes + 1)).otherwise(
                converged_state
            )

        inlier_values = F.filter(
            stats.values,
            lambda value: F.abs(value - stats.mean) <= max_stddevs * stats.stddev,
        )
        return when(state.settled, state).otherwise(let(inlier_values, update_state))

    initial_state = make_state(col("hours"), lit(0).cast("long"))
    inlier_count = size("clipped.kept.values").cast("long")
    return (
        _select_valid_hours(hourly_df)
        .groupBy(*DEVICE_KEY)
        .agg(sort_array(collect_list(_ENERGY_COL)).alias("hours"))
        .withColumn("clipped", aggregate("hours", initial_state, clip_outliers))
        .select(
            *DEVICE_KEY,
            col("clipped.passes").alias("rounds"),
            inlier_count.alias("kept_hours"),
            (size("hours") - inlier_count).alias("dropped_hours"),
            col("clipped.kept.mean").alias("mean_energy_kwh"),
            col("clipped.kept.stddev").alias("stddev_energy_kwh"),
        )
    )


def group_anomaly_episodes(scored_df: DataFrame) -> DataFrame:
    """Group each device's consecutive anomalous hours with the same direction into episodes.

    Also count the other devices in the building that are anomalous in that direction when the episode starts.
    """
    anomalies_df = filter_not_null(scored_df, "event_hour").filter("is_anomaly")
    anomalies_df = anomalies_df.withColumn(
        "direction", when(col("z_score") > 0, "high").otherwise("low")
    )
    concurrent_df = anomalies_df.groupBy(
        "building_id", "direction", col("event_hour").alias("episode_start")
    ).agg((count("*") - 1).alias("concurrent_devices"))
    return (
        anomalies_df.withColumn(
            "episode", streak_number([*DEVICE_KEY, "direction"], "event_hour", HOUR)
        )
        .groupBy(*DEVICE_KEY, "direction", "episode")
        .agg(
            F.min("event_hour").alias("episode_start"),
            (F.max("event_hour") + HOUR).alias("episode_end"),
            count("*").alias("hour_count"),
            F.max(F.abs("z_score")).alias("peak_abs_z"),
            (F.sum(col(_ENERGY_COL) - col("mean_energy_kwh")) * SLOTS_PER_HOUR).alias(
                "excess_kwh"
            ),
        )
        .join(concurrent_df, ["building_id", "direction", "episode_start"])
        .select(
            *DEVICE_KEY,
            "episode_start",
            "episode_end",
            "direction",
            "hour_count",
            "peak_abs_z",
            "excess_kwh",
            "concurrent_devices",
        )
    )
