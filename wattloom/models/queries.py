"""Queries that build a dataset's core models. Tables are written to a temporary warehouse and read back."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.models.anomalies import device_baselines, hourly_anomalies
from wattloom.models.events import (
    REPORTED_COLUMNS,
    clean_events,
    repartition_for_dedup,
    event_keys,
    events_to_store,
)
from wattloom.models.rollups import (
    building_energy,
    building_kpis,
    building_quality,
    daily_quality,
    hourly_energy,
)
from wattloom.models.status import latest_states_from_readings
from wattloom.models.views import publish_quality_view
from wattloom.sources.dataset import read_readings
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's cleaned events without writing a table."""
    return clean_events(read_readings(spark, data_dir))


def load_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's hourly energy without writing a table."""
    return hourly_energy(load_events(spark, data_dir))


def _write_and_read(table: Table, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()


def _create_events_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.events.replace(
        events_to_store(repartition_for_dedup(read_readings(spark, data_dir))),
        shuffle=False,
    )
    return warehouse


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table with a full refresh."""
    return (
        _create_events_warehouse(spark, data_dir).events.read().drop(*REPORTED_COLUMNS)
    )


def event_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's natural key and the deterministic surrogate key derived from it."""
    return event_keys(read_readings(spark, data_dir))


def device_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly energy table that feeds KPIs and anomaly detection."""
    return _write_and_read(
        Warehouse.temporary(spark).hourly, load_hourly_energy(spark, data_dir)
    )


def device_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table and publish a view of daily data quality per device over it."""
    return publish_quality_view(_create_events_warehouse(spark, data_dir))


def building_energy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily energy and data quality KPIs per building."""
    events = load_events(spark, data_dir)
    return _write_and_read(
        Warehouse.temporary(spark).kpis,
        building_kpis(hourly_energy(events), daily_quality(events)),
    )


def building_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily energy KPIs per building, which depend only on the hourly model."""
    return building_energy(load_hourly_energy(spark, data_dir))


def building_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data quality metrics per building, including days with no valid energy readings."""
    return building_quality(load_events(spark, data_dir))


def device_energy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time baseline used to score each device's hourly consumption."""
    return device_baselines(load_hourly_energy(spark, data_dir))


def energy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of hourly z-scores and anomaly flags per device."""
    return _write_and_read(
        Warehouse.temporary(spark).anomalies,
        hourly_anomalies(load_hourly_energy(spark, data_dir)),
    )


def latest_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each device."""
    return latest_states_from_readings(read_readings(spark, data_dir))
