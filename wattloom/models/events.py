"""The event model: cleaned readings, deduplicated to one row per event."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wattloom.functions.cleaning import (
    any_null,
    is_negative,
    normalize_status,
    null_if_negative,
)
from wattloom.functions.identifiers import event_key
from wattloom.functions.times import to_utc_date
from wattloom.operators.filters import filter_not_null
from wattloom.operators.placement import repartition_for_ranking
from wattloom.operators.ranking import GREATEST, SMALLEST, first_per_key
from wattloom.schemas import READING_COLUMNS

# An event's natural key in the raw and event schemas. Nulls compare as equal.
READING_KEY = ("event_id", "device_id", "timestamp")
EVENT_KEY = ("event_id", "device_id", "event_timestamp")

# Lookback window for late-arriving readings and corrections in incremental jobs.
LOOKBACK = timedelta(days=2)

# Keep the most recently ingested duplicate. Duplicates in the same file share an ingestion time, so the
# other columns act as tie-breakers and make the result independent of read order.
DEDUP_PRECEDENCE = {
    "ingested_at": GREATEST,
    "energy_consumption": GREATEST,
    "temperature": GREATEST,
    "status": SMALLEST,
    "ingestion_batch_id": SMALLEST,
    "source_file": SMALLEST,
    "building_id": SMALLEST,
}

# The event table also keeps the two raw values that cleaning modifies, so a stored event can be
# ranked against a late-arriving duplicate without reading the raw table.
REPORTED_COLUMNS = ("reported_negative_energy", "reported_status")


def _date_ordered_key() -> list[Column | str]:
    """Return the date and :data:`READING_KEY`, ordered so that range partitions align with a date-partitioned table."""
    return [to_utc_date(col("timestamp")), "device_id", "timestamp", "event_id"]


def repartition_for_dedup(readings: DataFrame) -> DataFrame:
    """Range-partition stored ``readings`` by date and device, so cleaning and writing need no further shuffle."""
    return repartition_for_ranking(readings, _date_ordered_key(), DEDUP_PRECEDENCE)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one raw reading per event."""
    event_date, *key_columns = _date_ordered_key()
    # The date doesn't change the groups. Including it lets Spark reuse the range partitioning on date and key.
    return first_per_key(readings, [*key_columns, event_date], DEDUP_PRECEDENCE)


def to_events(readings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Map readings to the event schema without deduplicating them."""
    energy = col("energy_consumption")
    return readings.select(
        event_key("timestamp").alias("event_sk"),
        "ingestion_batch_id",
        "event_id",
        "device_id",
        "building_id",
        col("timestamp").alias("event_timestamp"),
        to_utc_date(col("timestamp")).alias("event_date"),
        null_if_negative(energy).alias("energy_consumption_kwh"),
        col("temperature").alias("temperature_celsius"),
        normalize_status(col("status")).alias("status_normalized"),
        "ingested_at",
        "source_file",
        is_negative(energy).alias("had_negative_energy"),
        any_null(energy, col("temperature")).alias("had_null_metric"),
        *extra_columns,
    )


def clean_events(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, normalize status, null out negative energy and flag data quality issues."""
    return to_events(deduplicate_readings(readings))


def events_to_store(readings: DataFrame) -> DataFrame:
    """Return :func:`clean_events` plus :data:`REPORTED_COLUMNS`, matching the event table schema."""
    energy = col("energy_consumption")
    reported = (when(energy < 0, energy), col("status"))
    return to_events(
        deduplicate_readings(readings),
        *[value.alias(name) for name, value in zip(REPORTED_COLUMNS, reported)],
    )


def is_future_dated(timestamp_col: str) -> Column:
    """Return whether ``timestamp_col`` is later than ``ingested_at``, or false if it is null."""
    return coalesce(col(timestamp_col) > col("ingested_at"), lit(False))


def past_events_to_store(readings: DataFrame) -> DataFrame:
    """Drop future-dated readings and apply :func:`events_to_store`."""
    return events_to_store(readings.filter(~is_future_dated("timestamp")))


def to_readings(stored_events: DataFrame) -> DataFrame:
    """Reconstruct the raw readings from the output of :func:`events_to_store`."""
    raw_columns = {
        "timestamp": col("event_timestamp"),
        "energy_consumption": coalesce(
            "energy_consumption_kwh", "reported_negative_energy"
        ),
        "temperature": col("temperature_celsius"),
        "status": col("reported_status"),
    }
    return stored_events.withColumns(raw_columns).select(*READING_COLUMNS)


def events_by_id(readings: DataFrame) -> DataFrame:
    """Keep one event per non-null ``event_id``, by latest ingestion, then latest timestamp, then smallest device id."""
    precedence = {
        "ingested_at": GREATEST,
        "timestamp": GREATEST,
        "device_id": SMALLEST,
        **DEDUP_PRECEDENCE,
    }
    candidates = repartition_for_ranking(
        filter_not_null(readings, "event_id"), ["event_id"], precedence
    )
    return to_events(first_per_key(candidates, ["event_id"], precedence))


def event_keys(readings: DataFrame) -> DataFrame:
    """Return the distinct natural keys in ``readings`` with their surrogate keys."""
    keys = (
        readings.select(*READING_KEY)
        .distinct()
        .withColumn("event_sk", event_key("timestamp"))
    )
    return keys.withColumnRenamed("timestamp", "event_timestamp")
