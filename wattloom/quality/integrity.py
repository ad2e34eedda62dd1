"""Model audits: identifier formats, referential integrity, status history and cross-layer reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, zeroifnull

from wattloom.functions.identifiers import (
    BUILDING_ID_PATTERN,
    DEVICE_ID_PATTERN,
    extract_device_id,
)
from wattloom.functions.times import to_utc_date
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.operators.sequences import with_next
from wattloom.quality.rules import has_violation, explode_violations


def find_naming_violations(events: DataFrame) -> DataFrame:
    """Count events that violate the naming convention, per building and device. Nulls are not violations."""
    building_id = col("building_id")
    device_id = col("device_id")
    event_id = col("event_id")
    conditions = {
        "building_format": ~building_id.rlike(BUILDING_ID_PATTERN),
        "device_format": ~device_id.rlike(DEVICE_ID_PATTERN),
        "device_prefix": ~device_id.startswith(concat(building_id, lit("-DEV-"))),
        "event_format": event_id.isNotNull()
        & device_id.isNotNull()
        & ~extract_device_id(event_id).eqNullSafe(device_id),
    }
    violations = explode_violations(events, conditions)
    return violations.groupBy("problem", "building_id", "device_id").agg(
        count("*").alias("events")
    )


def find_registry_violations(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Count, per device, events that are unregistered, from the wrong building or outside the service period."""
    event_time = col("event_timestamp")
    conditions = {
        "unregistered": col("home").isNull(),
        "wrong_building": col("building_id") != col("home"),
        "before_install": event_time < col("installed_at"),
        "after_retirement": event_time >= col("retired_at"),
    }
    joined = filter_not_null(events, "device_id").join(
        registry.withColumnRenamed("building_id", "home"), "device_id", "left"
    )
    # Group by a struct: the bare join key would reuse the join's partitioning and stop Spark splitting skewed partitions.
    return (
        explode_violations(joined, conditions)
        .groupBy(struct("device_id", "problem").alias("finding"))
        .agg(
            count("*").alias("events"),
            F.min(event_time).alias("first_event_at"),
            F.max(event_time).alias("last_event_at"),
        )
        .select("finding.*", "events", "first_event_at", "last_event_at")
    )


def find_history_violations(history: DataFrame) -> DataFrame:
    """Find overlaps, gaps and redundant versions in a status history. A valid history returns no rows."""
    valid_to = col("valid_to")
    next_from = col("next.valid_from")
    conditions = {
        "overlap": next_from.isNotNull() & (valid_to.isNull() | (valid_to > next_from)),
        "gap": valid_to < next_from,
        "same_status": col("next.status_normalized") == col("status_normalized"),
        "not_open": next_from.isNull() & valid_to.isNotNull(),
        "empty_interval": valid_to <= col("valid_from"),
    }
    next_columns = ["scd_id", "valid_from", "status_normalized"]
    invalid_versions = with_next(
        history,
        ["device_id"],
        "valid_from",
        next_columns,
        keep=has_violation(conditions),
    )
    return explode_violations(invalid_versions, conditions).select(
        "scd_id",
        "problem",
        "device_id",
        "valid_from",
        col("next.scd_id").alias("next_scd_id"),
    )


def layer_totals(readings: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile daily raw row counts across layers, computing each total from its own model."""
    had_negative = col("had_negative_energy")
    layer_counts = union_by_name(
        [
            readings.select(
                to_utc_date(col("timestamp")).alias("event_date"),
                lit(1).alias("raw_rows"),
            ),
            models["events"].select(
                "event_date",
                lit(1).alias("events"),
                had_negative.cast("int").alias("negative_events"),
                (~had_negative & col("energy_consumption_kwh").isNull())
                .cast("int")
                .alias("no_energy_events"),
            ),
            models["quality"].select(
                "event_date", col("events_received").alias("quality_events")
            ),
            models["hourly"].select(
                "event_date", col("events_in_hour").alias("hourly_events")
            ),
            models["kpis"].select(
                "event_date", col("total_events").alias("kpi_events")
            ),
        ]
    )
    model_totals = (
        "events",
        "negative_events",
        "no_energy_events",
        "quality_events",
        "hourly_events",
        "kpi_events",
    )
    event_count = col("events")
    usable_count = event_count - col("negative_events") - col("no_energy_events")
    energy_counts_match = (col("hourly_events") == usable_count) & (
        col("kpi_events") == usable_count
    )
    is_balanced = (col("quality_events") == event_count) & energy_counts_match
    return (
        layer_counts.groupBy("event_date")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("raw_rows", *model_totals)
            ]
        )
        .select(
            "event_date",
            "raw_rows",
            (col("raw_rows") - event_count).alias("dropped_copies"),
            *model_totals,
            is_balanced.alias("balanced"),
        )
    )
