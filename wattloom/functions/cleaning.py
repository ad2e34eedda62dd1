"""Cleaning rules and data quality flags for reported values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, when

ONLINE, OFFLINE, UNKNOWN = STATUSES = ("online", "offline", "unknown")

# Raw values that gateways send for each status, lowercased.
STATUS_ALIASES = {
    ONLINE: ("online", "1", "true"),
    OFFLINE: ("offline", "0", "false"),
}


def normalize_status(status: Column) -> Column:
    """Map ``status`` to one of :data:`STATUSES`, ignoring case. Whitespace isn't trimmed, and null maps to unknown."""
    map_entries = [
        lit(value)
        for normalized, aliases in STATUS_ALIASES.items()
        for alias in aliases
        for value in (alias, normalized)
    ]
    return coalesce(create_map(*map_entries)[lower(status)], lit(UNKNOWN))


def null_if_negative(measure: Column) -> Column:
    """Replace negative values of ``measure`` with null."""
    return when(measure >= 0, measure)


def is_negative(measure: Column) -> Column:
    """Return whether ``measure`` is negative; false for null."""
    return coalesce(measure < 0, lit(False))


def any_null(*measures: Column) -> Column:
    """Return whether any of ``measures`` is null."""
    return reduce(or_, (measure.isNull() for measure in measures))
