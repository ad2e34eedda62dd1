"""Queries for the rows and values that fail data quality checks.

Several rules run on both the raw and events layers. Cleaning is meant to remove exactly those
violations, so the raw results show what it had to fix.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from wattloom.functions.cleaning import STATUSES, normalize_status
from wattloom.functions.identifiers import event_key
from wattloom.functions.times import start_of_day
from wattloom.operators.merge import union_by_name
from wattloom.quality import rules
from wattloom.quality.suite import not_null_checks


def _raw_and_event_violations(
    check: rules.Check, raw: DataFrame, events: DataFrame
) -> DataFrame:
    layers = {"raw": raw, "events": events}
    return union_by_name(
        check.violations(df).select(lit(layer).alias("layer"), "*")
        for layer, df in layers.items()
    )


def find_missing_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each null value in a model's required columns."""
    time_columns = {
        "events": col("event_timestamp"),
        "hourly": col("event_hour"),
        "kpis": start_of_day(col("event_date")),
    }
    id_columns = ("building_id", "device_id", "event_id")

    def find_null_violations(model: str) -> DataFrame:
        null_conditions = {
            check.column: check.is_broken
            for check in not_null_checks()
            if check.model == model
        }
        violations = rules.explode_violations(
            models[model], null_conditions, "column_name"
        )
        return violations.select(
            lit(model).alias("model"),
            "column_name",
            *[name for name in id_columns if name in violations.columns],
            time_columns[model].alias("row_time"),
        )

    return union_by_name(map(find_null_violations, time_columns))


def find_duplicate_keys(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the duplicate event keys in each layer."""
    keyed_readings = readings.withColumn("event_sk", event_key("timestamp"))
    return _raw_and_event_violations(
        rules.unique("events", "event_sk"), keyed_readings, events
    )


def find_invalid_statuses(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each layer's status values that are not in the accepted list, along with their normalized values."""
    device_count = count_distinct("device_id").alias("devices")
    violations = _raw_and_event_violations(
        rules.accepted_values("events", "status_value", STATUSES, device_count),
        readings.withColumnRenamed("status", "status_value"),
        events.withColumnRenamed("status_normalized", "status_value"),
    )
    return violations.withColumn("normalizes_to", normalize_status(col("status_value")))


def find_negative_energy(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows with negative energy consumption in each layer."""
    violations = _raw_and_event_violations(
        rules.non_negative("events", "energy_kwh"),
        readings.withColumnsRenamed(
            {"timestamp": "event_timestamp", "energy_consumption": "energy_kwh"}
        ),
        events.withColumnRenamed("energy_consumption_kwh", "energy_kwh"),
    )
    return violations.select(
        "layer",
        "event_id",
        "device_id",
        "building_id",
        "event_timestamp",
        "source_file",
        "energy_kwh",
    )
