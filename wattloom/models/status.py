"""The latest status and the event timeline of each device.

Both can be computed directly from raw readings: ranking duplicates and events in one pass selects
the same row as deduplicating first, and saves a shuffle of the whole table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.models.events import DEDUP_PRECEDENCE, to_events
from wattloom.operators.filters import filter_not_null
from wattloom.operators.ranking import GREATEST, SMALLEST, first_per_key
from wattloom.operators.sequences import with_spans

_TIMESTAMP_TIEBREAKERS = {"ingested_at": GREATEST, "event_id": SMALLEST}

# Selects a device's latest event from its raw readings, resolving duplicates as deduplication would.
LATEST_READING_PRECEDENCE = {
    "timestamp": GREATEST,
    **_TIMESTAMP_TIEBREAKERS,
    **DEDUP_PRECEDENCE,
}


def to_states(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the device state columns from each event."""
    observed_at = col("event_timestamp").alias("observed_at")
    return events.select(
        "device_id", "building_id", "status_normalized", observed_at, *extra_columns
    )


def latest_states(events: DataFrame, *within: str) -> DataFrame:
    """Return each device's latest state, either overall or per group of the ``within`` columns."""
    latest = first_per_key(
        events,
        ["device_id", *within],
        {"event_timestamp": GREATEST, **_TIMESTAMP_TIEBREAKERS},
    )
    return to_states(latest, *within)


def latest_states_from_readings(readings: DataFrame) -> DataFrame:
    """Compute :func:`latest_states` directly from raw ``readings``."""
    return to_states(
        to_events(first_per_key(readings, ["device_id"], LATEST_READING_PRECEDENCE))
    )


def device_timelines(readings: DataFrame) -> DataFrame:
    """Return one event per non-null device and timestamp, preferring the latest ingested, then the smallest id.

    Each event includes its device's span for the operators in :mod:`wattloom.operators.sequences`.
    """
    keys = ["device_id", "timestamp"]
    events = to_events(
        first_per_key(
            filter_not_null(readings, *keys),
            keys,
            _TIMESTAMP_TIEBREAKERS | DEDUP_PRECEDENCE,
        )
    )
    return with_spans(events, readings, ["device_id"], "timestamp")
