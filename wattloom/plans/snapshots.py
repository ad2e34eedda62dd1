"""Persist device status history as an SCD Type 2 table.

Closed versions are partitioned by the month they were closed and open versions have their own
partition, so a snapshot reads and overwrites only the open and current-month partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from wattloom.functions.times import to_utc_date, to_naive_utc
from wattloom.models.status import latest_states
from wattloom.operators.history import apply_snapshot
from wattloom.operators.ranking import GREATEST, first_per_key
from wattloom.plans.refresh import Dates, changed_dates, refresh
from wattloom.schemas import DATASET_TABLES
from wattloom.sources.scratch import materialized
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse


def _with_closed_month(versions: DataFrame) -> DataFrame:
    return versions.withColumn(
        "closed_month", trunc(to_utc_date(col("valid_to")), "month")
    )


def write_history(table: Table, versions: DataFrame) -> None:
    """Overwrite a history table with ``versions``."""
    table.replace(_with_closed_month(versions))


def read_history(table: Table) -> DataFrame:
    """Read all versions from a history table."""
    return table.read().drop("closed_month")


def take_snapshot(warehouse: Warehouse, states: DataFrame, run_at: datetime) -> None:
    """Merge the current device ``states`` into the status history. Only a status change creates a new version."""
    history = warehouse.status_history
    empty_history = warehouse.spark.createDataFrame(
        [], DATASET_TABLES["status_history"]
    )
    history.create_if_absent(_with_closed_month(empty_history).schema)
    affected_partitions = {None, to_naive_utc(run_at).date().replace(day=1).isoformat()}
    with materialized(states) as current:
        versions = apply_snapshot(
            history.read(affected_partitions),
            current,
            "device_id",
            ["status_normalized"],
            run_at,
        )
        history.replace_partitions(_with_closed_month(versions), affected_partitions)


def refresh_daily_states(warehouse: Warehouse) -> None:
    """Store each device's latest state for every date with changed events, so snapshots need not read older events."""
    events = warehouse.events
    refresh(
        warehouse.daily_states,
        [events],
        lambda dates: latest_states(events.read_to_sort(dates), "event_date"),
    )


def _partitions_from_earliest(table: Table, dates: Dates) -> Dates:
    if dates is None or None in dates:
        return None
    return table.partitions_from(min(dates)) if dates else []


def snapshot_events(warehouse: Warehouse, run_at: datetime) -> None:
    """Snapshot the latest device states derived from the event table.

    Daily states are read only from the earliest date that changed since the last snapshot onward.
    Devices with no rows in that range are already up to date in the history.
    """
    refresh_daily_states(warehouse)
    daily = warehouse.daily_states
    with changed_dates(warehouse.status_history, [daily]) as dates:
        states = first_per_key(
            daily.read(_partitions_from_earliest(daily, dates)),
            ["device_id"],
            {"observed_at": GREATEST},
        )
        take_snapshot(warehouse, states.drop("event_date"), run_at)
