"""Partition naming and partition-level change tracking."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# A partition value as a string, such as "2026-01-05", or None for the null partition.
Partition = str | None

# Version IDs for the last full-table write and for each partition written individually since then.
PartitionVersions = dict[str, str]

_NULL_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = "*"


def to_folder_value(partition: Partition) -> str:
    """Return the value used in the partition's Hive-style ``column=value`` folder name."""
    return _NULL_FOLDER_VALUE if partition is None else partition


def from_folder_value(value: str) -> Partition:
    """Convert a folder value back to a partition value; the inverse of :func:`to_folder_value`."""
    return None if value == _NULL_FOLDER_VALUE else value


def partition_values(df: DataFrame, column: Column) -> set[Partition]:
    """Collect the distinct values of a partition column. The result grows with partition count, not row count."""
    return {
        row[0]
        for row in df.select(column.alias("v"))
        .distinct()
        .select(col("v").cast("string"))
        .collect()
    }


def in_partitions(column: Column, partitions: Collection[Partition]) -> Column:
    """Return a predicate for whether ``column`` is in ``partitions``, where ``None`` matches null values."""
    matches_non_null = column.isin(
        sorted(partition for partition in partitions if partition is not None)
    )
    return (
        matches_non_null | column.isNull() if None in partitions else matches_non_null
    )


def bump_versions(
    versions: PartitionVersions | None, partitions: Collection[Partition] | None
) -> PartitionVersions:
    """Return ``versions`` updated for a write to ``partitions``, or to the whole table if ``partitions`` is ``None``."""
    new_version = uuid4().hex
    if partitions is None or versions is None:
        return {_WHOLE_TABLE: new_version}
    return versions | dict.fromkeys(map(to_folder_value, partitions), new_version)


def get_changed_partitions(
    previous: PartitionVersions | None, current: PartitionVersions | None
) -> set[Partition] | None:
    """Return the partitions written between two version snapshots, or ``None`` if the whole table may have changed."""
    if not previous or not current or previous[_WHOLE_TABLE] != current[_WHOLE_TABLE]:
        return None
    return {
        from_folder_value(value)
        for value, version in current.items()
        if previous.get(value) != version
    }
