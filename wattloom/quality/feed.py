"""Audits of the raw feed: lineage, late-arriving data and conflicting duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from wattloom.functions.cleaning import (
    OFFLINE,
    any_null,
    normalize_status,
    null_if_negative,
)
from wattloom.functions.identifiers import (
    batch_time_in_file_name,
    extract_batch_year_month,
    is_batch_file,
    event_id_matches_minute,
    time_in_event_id,
)
from wattloom.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    at,
    to_utc_date,
    whole_units_between,
)
from wattloom.models.events import READING_KEY
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.operators.repeats import find_duplicate_candidates
from wattloom.operators.sequences import with_running_total

# How long landing files stay in standard storage.
ARCHIVE_AGE = timedelta(days=90)

_LOAD_KEY = ["source_file", "ingested_at"]


def file_loads(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per file load with its batch time, raw row count and event count after deduplication."""
    loads = readings.groupBy(*_LOAD_KEY).agg(
        count("*").alias("raw_rows"),
        count_distinct("device_id").alias("devices"),
        F.min("timestamp").alias("first_event_at"),
        F.max("timestamp").alias("last_event_at"),
    )
    numbered_loads = with_running_total(
        loads, ["source_file"], "ingested_at", lit(1), "load_number"
    )
    return numbered_loads.join(
        events.groupBy(*_LOAD_KEY).count(), _LOAD_KEY, "left"
    ).select(
        *_LOAD_KEY,
        batch_time_in_file_name(col("source_file")).alias("batch_time"),
        "load_number",
        "raw_rows",
        "devices",
        "first_event_at",
        "last_event_at",
        coalesce("count", lit(0)).alias("surviving_events"),
    )


def landing_states(
    readings: DataFrame, listing: DataFrame, waiting_lines: DataFrame
) -> DataFrame:
    """Classify every known file name as waiting, file_missing, loaded, never_loaded or stray."""
    loaded = readings.groupBy(col("source_file").alias("file_name")).agg(
        count_distinct("ingested_at").alias("loads"), count("*").alias("raw_rows")
    )
    waiting = waiting_lines.groupBy("file_name").agg(count("*").alias("waiting_lines"))
    count_columns = ("loads", "raw_rows", "waiting_lines")
    state = (
        when(col("waiting_lines") > 0, "waiting")
        .when(col("uploaded_at").isNull(), "file_missing")
        .when(col("raw_rows") > 0, "loaded")
        .when(is_batch_file(col("file_name")), "never_loaded")
        .otherwise("stray")
    )
    return (
        union_by_name([listing, loaded, waiting])
        .groupBy("file_name")
        .agg(
            F.max("uploaded_at").alias("uploaded_at"),
            *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
        )
        .select("file_name", state.alias("state"), "uploaded_at", *count_columns)
    )


def find_conflicting_duplicates(readings: DataFrame) -> DataFrame:
    """Return events whose duplicates differ in energy, temperature or normalised status, with the retained energy.

    Uses only aggregates, so heavily duplicated events are partially aggregated before the shuffle.
    """
    content = struct(
        "energy_consumption",
        "temperature",
        normalize_status(col("status")).alias("status"),
    )
    age = at(EPOCH) - col("ingested_at")
    duplicate_stats = (
        find_duplicate_candidates(readings, READING_KEY)
        .withColumn("content", content)
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("content").alias("contents"),
            count_distinct("ingested_at").alias("loads"),
            F.max(struct("ingested_at", "content"))["content"].alias("greatest_newest"),
            F.min(struct(age, "content"))["content"].alias("least_newest"),
        )
    )
    return duplicate_stats.filter(col("contents") > 1).select(
        "event_id",
        "device_id",
        col("timestamp").alias("event_timestamp"),
        "copies",
        "contents",
        "loads",
        (col("greatest_newest") != col("least_newest")).alias("decided_by_tie"),
        null_if_negative(col("greatest_newest.energy_consumption")).alias(
            "kept_energy_kwh"
        ),
    )


def arrival_lags(readings: DataFrame) -> DataFrame:
    """Count events by whole days from event time to first and last ingestion, with cumulative shares."""
    lags = [
        whole_units_between(col("timestamp"), agg_func("ingested_at"), DAY)
        for agg_func in (F.min, F.max)
    ]
    counts = (
        filter_not_null(readings, "timestamp")
        .groupBy(*READING_KEY)
        .agg(array(*lags).alias("lags"))
        .select(posexplode("lags").alias("which", "lag_days"))
        .groupBy("lag_days")
        .agg(
            count_if(col("which") == 0).alias("first_arrivals"),
            count_if(col("which") == 1).alias("final_arrivals"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day of lag.
    cumulative_window = Window.orderBy("lag_days")
    total_events = F.sum("first_arrivals").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return counts.withColumns(
        {
            "share_arrived": F.sum("first_arrivals").over(cumulative_window)
            / total_events,
            "share_final": F.sum("final_arrivals").over(cumulative_window)
            / total_events,
        }
    )


def clock_offsets(readings: DataFrame) -> DataFrame:
    """Return each device's offsets, in whole minutes, between timestamps and the times encoded in event ids."""
    valid_readings = filter_not_null(readings, *READING_KEY)
    join_keys = ["device_id", "event_id"]
    timestamp_matches_id = event_id_matches_minute(col("event_id"), col("timestamp"))
    shifted = (
        valid_readings.filter(~timestamp_matches_id)
        .withColumn("nominal_at", time_in_event_id(col("event_id")))
        .withColumn(
            "shift_minutes",
            whole_units_between(col("nominal_at"), col("timestamp"), MINUTE),
        )
        .filter(col("shift_minutes") != 0)
        .groupBy(*join_keys, "nominal_at", "shift_minutes")
        .agg(count_distinct("timestamp").alias("events"))
    )
    unshifted = (
        valid_readings.filter(timestamp_matches_id)
        .groupBy(*join_keys)
        .agg(lit(1).alias("has_twin"))
        .hint("merge")
    )
    return (
        shifted.join(unshifted, join_keys, "left")
        .groupBy("device_id", "shift_minutes")
        .agg(
            F.sum("events").alias("events"),
            F.min("nominal_at").alias("first_nominal_at"),
            F.max("nominal_at").alias("last_nominal_at"),
            F.sum(col("events") * zeroifnull("has_twin")).alias("also_unshifted"),
        )
    )


def fault_rates(readings: DataFrame) -> DataFrame:
    """Compute the share of raw rows affected by each known gateway fault, per batch.

    Resent rows are duplicates of an event within the batch, excluding one row per event.
    Mistimed rows have both an event id and a timestamp, but the id does not encode the timestamp's minute.
    """
    energy = col("energy_consumption")
    faults = {
        "null_metric_share": any_null(energy, col("temperature")),
        "negative_energy_share": energy < 0,
        "mistimed_share": ~event_id_matches_minute(col("event_id"), col("timestamp")),
        "offline_share": normalize_status(col("status")) == OFFLINE,
    }
    return (
        readings.groupBy("ingestion_batch_id", *READING_KEY)
        .agg(
            count("*").alias("copies"),
            *[count_if(condition).alias(name) for name, condition in faults.items()],
        )
        .groupBy("ingestion_batch_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            (1 - count("*") / F.sum("copies")).alias("resent_share"),
            *[(F.sum(name) / F.sum("copies")).alias(name) for name in faults],
        )
    )


def archive_plan(
    states: DataFrame, listing: DataFrame, age: timedelta = ARCHIVE_AGE
) -> DataFrame:
    """Total the files and bytes that reach ``age`` and move to cold storage, per date and monthly landing folder.

    ``states`` is the output of :func:`landing_states`. ``unloaded_files`` counts files to load before archiving.
    """
    year, month = extract_batch_year_month(col("file_name"))
    archive_date = to_utc_date(col("uploaded_at") + age)
    return (
        listing.join(states.select("file_name", "state"), "file_name")
        .groupBy(
            archive_date.alias("archive_date"),
            year.alias("batch_year"),
            month.alias("batch_month"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            count_if(col("state").isin("waiting", "never_loaded")).alias(
                "unloaded_files"
            ),
        )
    )
