"""Built-in analytics queries on a dataset."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom import defaults
from wattloom.analytics import anomalies, changes, devices, energy, fleet
from wattloom.models.anomalies import hourly_anomalies
from wattloom.models.history import compute_state_changes
from wattloom.models.queries import load_events, load_hourly_energy
from wattloom.models.rollups import building_energy
from wattloom.models.status import device_timelines
from wattloom.sources.dataset import read_readings, read_table
from wattloom.sources.warehouse import Warehouse


def _read_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_timelines(read_readings(spark, data_dir))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted daily availability of each device."""
    return devices.compute_daily_availability(_read_timelines(spark, data_dir))


def flapping_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that switch rapidly between online and offline."""
    return devices.detect_flapping(_read_timelines(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than an hour between a device's consecutive events."""
    return devices.find_reporting_gaps(_read_timelines(spark, data_dir))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which a meter repeatedly reported the same energy value."""
    return devices.detect_stuck_meters(_read_timelines(spark, data_dir))


def device_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device moves between buildings, which neither the registry nor the status history records."""
    return devices.detect_building_changes(_read_timelines(spark, data_dir))


def building_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a large share of a building's devices were offline simultaneously."""
    return fleet.detect_outages(load_events(spark, data_dir))


def fleet_status_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: tuple[date, date] = defaults.HISTORY_DATES
) -> DataFrame:
    """Count devices by building and recorded status as of noon on each day in the inclusive range ``dates``."""
    return fleet.count_daily_statuses(
        read_table(spark, data_dir, "status_history"), *dates
    )


def energy_by_recorded_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and energy by the status recorded in scheduled snapshots and the reported status."""
    runs = read_table(spark, data_dir, "scheduled_runs")
    state_changes = compute_state_changes(read_readings(spark, data_dir), runs)
    return fleet.aggregate_energy_by_recorded_status(
        load_events(spark, data_dir), state_changes, runs
    )


def energy_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and all-time energy totals by device, building and fleet."""
    return energy.compute_energy_totals(load_events(spark, data_dir))


def building_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's daily coincident peak demand and load factor."""
    return energy.compute_peak_demand(load_events(spark, data_dir))


def top_consuming_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three devices by energy consumption per building and day."""
    return energy.get_top_devices(load_events(spark, data_dir))


def building_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's typical weekday and weekend load by hour of day."""
    return energy.compute_load_profiles(load_hourly_energy(spark, data_dir))


def building_energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average and week-over-week change of each building's energy KPI."""
    return energy.compute_weekly_trend(
        building_energy(load_hourly_energy(spark, data_dir))
    )


def gap_filled_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's energy to 15-minute intervals, interpolating and flagging short gaps."""
    return energy.resample_energy(load_events(spark, data_dir))


def anomalies_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against the device's trailing one-week baseline."""
    return anomalies.detect_trailing_anomalies(load_hourly_energy(spark, data_dir))


def anomalies_seasonal_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against an outlier-robust baseline for the same time of day."""
    return anomalies.detect_seasonal_anomalies(load_hourly_energy(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous hours into episodes that an operator can act on."""
    return anomalies.group_anomaly_episodes(
        hourly_anomalies(load_hourly_energy(spark, data_dir))
    )


def energy_baselines_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device baselines, sigma-clipped to exclude the anomalies they are meant to detect."""
    return anomalies.compute_sigma_clipped_baselines(
        load_hourly_energy(spark, data_dir)
    )


def energy_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of sustained level shifts in each device's consumption."""
    return changes.detect_level_shifts(load_events(spark, data_dir))


def energy_drift_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_end: datetime = defaults.DRIFT_BASELINE_END
) -> DataFrame:
    """Return CUSUM alarms for upward drift in consumption that is too gradual to detect in a single hour."""
    return changes.detect_cusum_drift(load_hourly_energy(spark, data_dir), baseline_end)
