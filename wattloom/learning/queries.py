"""Queries that fit statistical models to a dataset."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from wattloom import defaults
from wattloom.learning.accuracy import evaluate_holdout
from wattloom.learning.faults import score_reviewed_hours
from wattloom.learning.forecast import forecast_hours
from wattloom.learning.imputation import impute_energy
from wattloom.learning.kinds import predict_kinds
from wattloom.learning.multivariate import detect_multivariate_anomalies
from wattloom.learning.shapes import cluster_load_shapes, find_similar_devices
from wattloom.learning.temperature import fit_temperature_regressions
from wattloom.models.queries import load_events, load_hourly_energy
from wattloom.operators.neighbours import CELL_SIZE
from wattloom.sources.dataset import read_table

log = logging.getLogger(__name__)


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of consumption on temperature for each device."""
    return fit_temperature_regressions(load_hourly_energy(spark, data_dir))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five clusters by daily load shape."""
    return cluster_load_shapes(load_hourly_energy(spark, data_dir))


def approx_similar_devices(
    spark: SparkSession, data_dir: str, *, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each device's five approximate nearest neighbours by load shape, for benchmarking."""
    return find_similar_devices(
        load_hourly_energy(spark, data_dir), cell_size=cell_size
    )


def hourly_energy_forecast(
    spark: SparkSession, data_dir: str, *, start: datetime = defaults.TRAINING_END
) -> DataFrame:
    """Return each device's forecast and actual hourly consumption for the week beginning at ``start``."""
    return forecast_hours(load_hourly_energy(spark, data_dir), start)


def missing_energy_estimates(
    spark: SparkSession, data_dir: str, *, held_out_hour: int = 10
) -> DataFrame:
    """Impute energy for events without a usable reading, and for one held-out hour per day to measure accuracy.

    Holdout errors of the model and the device-mean baseline are logged and stored in the ``estimated_kwh`` metadata.
    """
    estimates = impute_energy(
        load_events(spark, data_dir), hour("event_timestamp") == held_out_hour
    )
    metrics = evaluate_holdout(estimates, "actual_kwh", "estimated_kwh", "baseline_kwh")
    log.info("energy estimates: %s", metrics)
    return estimates.drop("baseline_kwh").withMetadata("estimated_kwh", asdict(metrics))


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = defaults.TRAINING_END
) -> DataFrame:
    """Predict the fault probability of each labelled hour from ``training_end`` on, training on earlier labels."""
    return score_reviewed_hours(
        load_events(spark, data_dir),
        read_table(spark, data_dir, "fault_reviews"),
        training_end,
    )


def device_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's kind from its readings, and return it alongside the registered kind."""
    return predict_kinds(
        load_events(spark, data_dir), read_table(spark, data_dir, "device_registry")
    )


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score per device-hour from energy, temperature, status and neighbour features."""
    return detect_multivariate_anomalies(load_events(spark, data_dir))
