"""Queries that run data quality checks and audits on a dataset."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom import defaults
from wattloom.models.events import to_events, deduplicate_readings
from wattloom.models.queries import load_events
from wattloom.models.rollups import building_kpis, daily_quality, hourly_energy
from wattloom.quality import (
    completeness,
    feed,
    integrity,
    repairs,
    restatements,
    rules,
    schedule,
    suite,
    violations,
)
from wattloom.sources.dataset import read_readings, read_table
from wattloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def _build_checked_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the models to check, keyed by name. Their shared deduplication step is materialized so it runs once."""
    events = to_events(
        materialize(deduplicate_readings(read_readings(spark, data_dir)))
    )
    hourly = hourly_energy(events)
    quality = daily_quality(events)
    return {
        "events": events,
        "hourly": hourly,
        "quality": quality,
        "kpis": building_kpis(hourly, quality),
    }


def quality_check_suite(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return each declared check's result. The overall result is logged and stored in the ``status`` metadata."""
    report = suite.run_suite_on_events(load_events(spark, data_dir), as_of)
    log.info("data checks %s", "passed" if report.passed else "failed")
    return report.results.withMetadata("status", {"all_passed": report.passed})


def check_failures_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event dates on which each declared check fails."""
    return suite.failures_by_date(load_events(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from any model with a null in a required column."""
    return violations.find_missing_values(_build_checked_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event keys, before and after cleaning."""
    return violations.find_duplicate_keys(
        read_readings(spark, data_dir), load_events(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status values outside the accepted list, before and after cleaning."""
    return violations.find_invalid_statuses(
        read_readings(spark, data_dir), load_events(spark, data_dir)
    )


def check_non_negative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with negative energy, before and after cleaning."""
    return violations.find_negative_energy(
        read_readings(spark, data_dir), load_events(spark, data_dir)
    )


def check_null_ratio(
    spark: SparkSession, data_dir: str, *, limit: float = suite.MAX_NULL_RATIO
) -> DataFrame:
    """Return device-days whose ratio of null measurements exceeds ``limit``."""
    return rules.null_ratio("quality", "null_ratio", limit).violations(
        daily_quality(load_events(spark, data_dir))
    )


def check_recent_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest event was stale at each scheduled run."""
    return schedule.event_recency(
        read_readings(spark, data_dir), read_table(spark, data_dir, "scheduled_runs")
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since the last raw table load at each scheduled run."""
    return schedule.load_freshness(
        read_readings(spark, data_dir), read_table(spark, data_dir, "scheduled_runs")
    )


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows reprocessed and the new rows skipped by the lookback window at each scheduled run."""
    return schedule.lookback_workload(
        read_readings(spark, data_dir), read_table(spark, data_dir, "scheduled_runs")
    )


def check_identifier_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings and devices whose events violate the naming convention."""
    return integrity.find_naming_violations(load_events(spark, data_dir))


def check_registry_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose events are inconsistent with the registry."""
    return integrity.find_registry_violations(
        load_events(spark, data_dir), read_table(spark, data_dir, "device_registry")
    )


def misspelled_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported device ids that are misspellings of a registered id."""
    return repairs.device_aliases(
        read_readings(spark, data_dir), read_table(spark, data_dir, "device_registry")
    )


def check_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid versions in the stored status history."""
    return integrity.find_history_violations(
        read_table(spark, data_dir, "status_history")
    )


def repaired_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored status history with its integrity violations repaired."""
    return repairs.repair_history(read_table(spark, data_dir, "status_history"))


def check_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts for each layer and whether they reconcile."""
    return integrity.layer_totals(
        read_readings(spark, data_dir), _build_checked_models(spark, data_dir)
    )


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file load with its batch time and event count after deduplication."""
    return feed.file_loads(read_readings(spark, data_dir), load_events(spark, data_dir))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files in the landing folder with those loaded into the raw table."""
    listing = read_table(spark, data_dir, "landing_files")
    lines = read_table(spark, data_dir, "landing_lines")
    return feed.landing_states(read_readings(spark, data_dir), listing, lines)


def landing_archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when landing files move to cold storage and how many have not been loaded."""
    return feed.archive_plan(
        landing_reconciliation(spark, data_dir),
        read_table(spark, data_dir, "landing_files"),
    )


def feed_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's share of resent, incomplete, negative, mistimed and offline readings."""
    return feed.fault_rates(read_readings(spark, data_dir))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose retransmitted duplicates have conflicting values."""
    return feed.find_conflicting_duplicates(read_readings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of events and their corrections to help size the lookback window."""
    return feed.arrival_lags(read_readings(spark, data_dir))


def shifted_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose timestamps do not match the times encoded in their event ids."""
    return feed.clock_offsets(read_readings(spark, data_dir))


def expected_reading_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    last_slot: datetime = defaults.LAST_SLOT,
    slots: int = defaults.SLOT_COUNT,
    uniform_fleet: tuple[int, int] | None = None,
) -> DataFrame:
    """Return every reading expected from the registered devices and whether it was received.

    For a fleet without a registry, pass ``uniform_fleet`` as ``(building_count, devices_per_building)``.
    """
    if uniform_fleet:
        registry = completeness.uniform_registry(spark, *uniform_fleet)
    else:
        registry = read_table(spark, data_dir, "device_registry")
    return completeness.reading_grid(
        read_readings(spark, data_dir), registry, last_slot, slots
    )


def missing_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    last_slot: datetime = defaults.LAST_SLOT,
    slots: int = defaults.SLOT_COUNT,
) -> DataFrame:
    """Count the 15-minute slots without a reading, per device and day."""
    registry = read_table(spark, data_dir, "device_registry")
    return completeness.daily_completeness(
        read_readings(spark, data_dir), registry, last_slot, slots
    )


def stale_devices(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return in-service devices with no recent readings."""
    registry = read_table(spark, data_dir, "device_registry")
    return completeness.find_silent_devices(
        read_readings(spark, data_dir), registry, as_of
    )


def kpi_restatements(
    spark: SparkSession,
    data_dir: str,
    *,
    published_at: datetime = defaults.PREVIOUS_RUN,
) -> DataFrame:
    """Return published building KPIs changed by late-arriving rows and corrections."""
    return restatements.restated_kpis(read_readings(spark, data_dir), published_at)
