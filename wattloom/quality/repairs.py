"""Proposed repairs for integrity violations. Stored tables are not modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, upper

from wattloom.operators.filters import filter_not_null
from wattloom.operators.sequences import equal_value_runs


def _normalize_device_id(device_id: Column) -> Column:
    return upper(regexp_replace(device_id, "[^0-9A-Za-z]", "")).alias("spelling")


def device_aliases(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return unregistered device ids that match exactly one registered id, ignoring case and non-alphanumerics."""
    device_id = col("device_id")
    unambiguous_ids = (
        registry.groupBy(_normalize_device_id(device_id))
        .agg(
            F.min(device_id).alias("registered_device_id"), count("*").alias("devices")
        )
        .filter((col("devices") == 1) & (col("spelling") != ""))
    )
    return (
        filter_not_null(readings, "device_id")
        .groupBy(device_id)
        .agg(
            count("*").alias("raw_rows"),
            F.min("timestamp").alias("first_event_at"),
            F.max("timestamp").alias("last_event_at"),
        )
        .join(registry, "device_id", "left_anti")
        .select("*", _normalize_device_id(device_id))
        .join(unambiguous_ids, "spelling")
        .select(
            device_id,
            "registered_device_id",
            "raw_rows",
            "first_event_at",
            "last_event_at",
        )
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Rebuild ``history`` without overlaps, gaps or redundant versions.

    ``valid_from`` is trusted and ``valid_to`` is recomputed. Versions that repeat the previous status are
    dropped, each remaining version ends where the next starts, and each device's latest version is open.
    """
    passthrough_columns = ["scd_id", "building_id", "observed_at", "updated_at"]
    versions = equal_value_runs(
        history, ["device_id"], "valid_from", "status_normalized", passthrough_columns
    )
    return versions.withColumnsRenamed(
        {"run_start": "valid_from", "next_start": "valid_to"}
    ).select(*history.columns)
