"""Surrogate keys and naming conventions for buildings, devices, events, batches and files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    rpad,
    substring,
    when,
)

from wattloom.functions.times import parse_compact_timestamp, format_compact_timestamp

# Placeholder for null components of a surrogate key.
NULL_KEY_PLACEHOLDER = "_surrogate_key_null_"

# Landing files are named <prefix><batch id>[_<gateway>]<suffix>.
FILE_PREFIX = "iot_energy_"
FILE_SUFFIX = ".jsonl"

# Identifiers like BLD-007 and BLD-007-DEV-012, with numbers zero-padded to three digits.
_NUMBER_PATTERN = "(?:[0-9]{3}|[1-9][0-9]{3,})"
BUILDING_ID_PATTERN = rf"\ABLD-{_NUMBER_PATTERN}\z"
DEVICE_ID_PATTERN = rf"\ABLD-{_NUMBER_PATTERN}-DEV-{_NUMBER_PATTERN}\z"

# Number of timestamp digits in an event ID (yyyyMMddHHmm) and a batch ID (yyyyMMddHHmmss).
_EVENT_DIGITS = 12
_BATCH_DIGITS = 14


def surrogate_key(*cols: Column) -> Column:
    """Return a deterministic key: the MD5 hash of the string columns ``cols`` joined by hyphens. Never null."""
    return md5(
        concat_ws("-", *[coalesce(col, lit(NULL_KEY_PLACEHOLDER)) for col in cols])
    )


def key_text(time: Column) -> Column:
    """Format ``time`` for use in a key: ``2025-12-15 07:45:00+00``, with 0, 3 or 6 fractional digits as needed."""
    timestamp_str = time.cast("string")
    length = F.length(timestamp_str)
    width = when(length <= 19, 19).when(length <= 23, 23).otherwise(26)
    return concat(rpad(timestamp_str, width, "0"), lit("+00"))


def event_key(time: str) -> Column:
    """Build an event's surrogate key from ``event_id``, ``device_id`` and the column named by ``time``."""
    return surrogate_key(F.col("event_id"), F.col("device_id"), key_text(F.col(time)))


def format_building_id(number: Column) -> Column:
    """Format ``number`` as a building ID, such as ``BLD-007``."""
    return format_string("BLD-%03d", number)


def format_device_id(building_id: Column, number: Column) -> Column:
    """Format ``building_id`` and ``number`` as a device ID, such as ``BLD-007-DEV-012``."""
    return format_string("%s-DEV-%03d", building_id, number)


def format_event_id(device_id: Column, slot_time: Column) -> Column:
    """Return the event ID that a device assigns to its reading at ``slot_time``."""
    return concat(
        device_id, lit("_"), format_compact_timestamp(slot_time, _EVENT_DIGITS)
    )


def _has_timestamp_suffix(event_id: Column) -> Column:
    return right(event_id, lit(_EVENT_DIGITS + 1)).rlike(
        rf"\A_[0-9]{{{_EVENT_DIGITS}}}\z"
    )


def extract_device_id(event_id: Column) -> Column:
    """Extract the device ID before the trailing underscore and 12 digits of ``event_id``; null without that suffix."""
    return when(
        _has_timestamp_suffix(event_id),
        left(event_id, F.length(event_id) - (_EVENT_DIGITS + 1)),
    )


def time_in_event_id(event_id: Column) -> Column:
    """Parse the timestamp suffix of ``event_id``; null if it is missing or invalid."""
    return when(
        _has_timestamp_suffix(event_id),
        parse_compact_timestamp(right(event_id, lit(_EVENT_DIGITS)), _EVENT_DIGITS),
    )


def event_id_matches_minute(event_id: Column, time: Column) -> Column:
    """Return whether the suffix of ``event_id`` matches ``time`` to the minute. Much cheaper than parsing the ID."""
    return event_id.endswith(format_event_id(lit(""), time))


def format_batch_id(batch_time: Column) -> Column:
    """Format ``batch_time`` as a batch ID."""
    return format_compact_timestamp(batch_time, _BATCH_DIGITS)


def format_file_name(batch_id: Column) -> Column:
    """Return the landing file name for ``batch_id``."""
    return concat(lit(FILE_PREFIX), batch_id, lit(FILE_SUFFIX))


def is_batch_file(file_name: Column) -> Column:
    """Return whether ``file_name`` has the prefix and suffix of a landing file."""
    return file_name.startswith(FILE_PREFIX) & file_name.endswith(FILE_SUFFIX)


def batch_time_in_file_name(file_name: Column) -> Column:
    """Parse the batch timestamp after the prefix of ``file_name``; null if it is missing or invalid."""
    return parse_compact_timestamp(
        regexp_extract(file_name, rf"\A{FILE_PREFIX}([0-9]{{{_BATCH_DIGITS}}})", 1),
        _BATCH_DIGITS,
    )


def extract_batch_year_month(file_name: Column) -> tuple[Column, Column]:
    """Extract the landing partition year and month from ``file_name`` as strings; null where the name is too short."""
    unprefixed_name = regexp_replace(file_name, rf"\A{FILE_PREFIX}", "")
    return nullif(substring(unprefixed_name, 1, 4), lit("")), nullif(
        substring(unprefixed_name, 5, 2), lit("")
    )
