"""Per-device linear regression of consumption on temperature."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from wattloom.functions.statistics import EPSILON
from wattloom.models.rollups import DEVICE_KEY, DEVICE_HOUR_KEY
from wattloom.operators.filters import filter_not_null


def fit_temperature_regressions(hourly: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit a least-squares regression of hourly energy on temperature per building and device.

    Constant temperature gives null coefficients, and constant energy a zero slope. Both give a null ``r_squared``.
    """
    temperature = "avg_temperature_celsius"
    energy = "avg_energy_kwh"
    temperature_varies, energy_varies = (
        stddev_samp(name) >= EPSILON for name in (temperature, energy)
    )
    fitted_slope = try_divide(covar_samp(temperature, energy), var_samp(temperature))
    slope = when(temperature_varies, when(energy_varies, fitted_slope).otherwise(0.0))
    r_squared = try_divide(
        fitted_slope * covar_samp(temperature, energy), var_samp(energy)
    )
    return (
        filter_not_null(hourly, *DEVICE_HOUR_KEY, temperature)
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("hour_count"),
            slope.alias("slope_kwh_per_degree"),
            (avg(energy) - slope * avg(temperature)).alias("intercept_kwh"),
            when(temperature_varies & energy_varies, r_squared).alias("r_squared"),
        )
        .filter(col("hour_count") >= min_hours)
    )
