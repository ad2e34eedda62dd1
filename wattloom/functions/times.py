"""Arithmetic on ``timestamp_ntz`` columns that doesn't depend on the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall into a daylight-saving gap. These expressions operate entirely in UTC.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    lpad,
    regexp_substr,
    substring,
    timestamp_seconds,
    try_make_timestamp_ntz,
    weekday,
    when,
)

# The resolution of timestamps.
TICK = timedelta(microseconds=1)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Devices report once per slot.
SLOT = timedelta(minutes=15)
SLOTS_PER_HOUR = HOUR // SLOT
SLOTS_PER_DAY = DAY // SLOT

EPOCH = datetime(1970, 1, 1)

# A Monday before any real timestamp, so period indexes are never negative and weeks start on Mondays.
_ORIGIN = datetime(1, 1, 1)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def at(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return timestamp.cast("date")


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of the date ``day``."""
    return day.cast("timestamp_ntz")


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``. ``period`` must be whole seconds."""
    return floor((timestamp - at(_ORIGIN)).cast("long") / period.total_seconds())


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp for an ``index`` produced by :func:`period_index`."""
    return at(_ORIGIN) + lit(period) * index


def floor_time(timestamp: Column, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its slot, hour, day or week."""
    return period_start(period_index(timestamp, period), period)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert ``timestamp`` to the time-zone-aware type that watermarks require."""
    return timestamp_seconds(seconds_between(at(EPOCH), timestamp))


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded towards negative infinity."""
    return floor(floor(seconds_between(start, end)).cast("long") / unit.total_seconds())


def is_weekend(timestamp: Column) -> Column:
    """Return whether ``timestamp`` falls on a Saturday or Sunday."""
    return weekday(to_utc_date(timestamp)) >= 5


def format_compact_timestamp(timestamp: Column, digits: int) -> Column:
    """Format ``timestamp`` as ``yyyyMMddHHmm`` (12 digits) or ``yyyyMMddHHmmss`` (14 digits)."""
    number = F.year(timestamp).cast("long")
    for extract_field in (F.month, F.day, F.hour, F.minute, F.second)[
        : (digits - 4) // 2
    ]:
        number = number * 100 + extract_field(timestamp)
    return lpad(number.cast("string"), digits, "0")


def parse_compact_timestamp(text: Column, digits: int) -> Column:
    """Parse ASCII digits as written by :func:`format_compact_timestamp`. Invalid timestamps yield null."""
    year = substring(text, 1, 4).try_cast("int")
    month, day, hour, minute, *rest = [
        substring(text, pos, 2).try_cast("int") for pos in range(5, digits, 2)
    ]
    second = rest[0] if rest else lit(0)
    return when(
        (year > 0) & (second < 60),
        try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp such as ``2026-01-05T07:15:00`` to UTC, or return null if it is invalid.

    Fractional seconds and the UTC offset are optional.
    """
    local_pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    offset_pattern = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
    local_time = regexp_substr(
        text, lit(f"{local_pattern}(?={offset_pattern})")
    ).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return local_time - lit(MINUTE) * offset_minutes
