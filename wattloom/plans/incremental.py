"""Incremental updates that merge recent readings into the event table instead of rebuilding it."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from wattloom.functions.times import EPOCH, at
from wattloom.models.events import (
    REPORTED_COLUMNS,
    EVENT_KEY,
    LOOKBACK,
    repartition_for_dedup,
    events_by_id,
    events_to_store,
)
from wattloom.operators.merge import find_changed_rows, union_by_name, upsert
from wattloom.plans.build import reading_date
from wattloom.plans.compaction import mark_for_column_drop, drop_obsolete_columns
from wattloom.sources.partitions import Partition
from wattloom.sources.scratch import materialized
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse, append_run_log

log = logging.getLogger(__name__)

EventModel = Callable[[DataFrame], DataFrame]

# The event key, led by date so range partitioning aligns with the table's partitions. No event spans two dates.
_KEY_BY_DATE = ("event_date", "device_id", "event_timestamp", "event_id")


@dataclass(frozen=True)
class _MergePlan:
    """A run's staged events, range-partitioned for writing, and the existing date partitions they may affect.

    ``fresh`` events are later than the latest stored event. They can't match an existing row, so they skip the upsert.
    """

    overlapping: DataFrame
    fresh: DataFrame
    overlapping_readings: int
    dates: set[Partition]


def get_latest_event_time(events: Table) -> datetime:
    """Return the maximum ``event_timestamp``, or 1970-01-01 if none. Reads only the latest non-empty partition."""
    for event_date in sorted(events.partitions() - {None}, reverse=True):
        if (
            max_timestamp := events.read([event_date])
            .agg(F.max("event_timestamp"))
            .first()[0]
        ):
            return max_timestamp
    return EPOCH


def _stage(
    events: Table, raw: DataFrame | Table, lookback: timedelta, model: EventModel
) -> _MergePlan:
    watermark = get_latest_event_time(events)
    lookback_start = watermark - lookback
    if isinstance(raw, Table):
        raw = raw.read(raw.partitions_from(lookback_start.date().isoformat()))
    recent = raw.filter(
        (F.col("timestamp") >= at(lookback_start))
        & (reading_date(raw) >= lookback_start.date())
    )
    is_fresh = (F.col("timestamp") > at(watermark)) & (
        reading_date(raw) >= watermark.date()
    )
    is_overlapping = (F.col("timestamp") <= at(watermark)) & (
        reading_date(raw) <= watermark.date()
    )
    overlapping, fresh = (
        model(repartition_for_dedup(recent.filter(cond)))
        for cond in (is_overlapping, is_fresh)
    )
    dates = events.partitions_from(lookback_start.date().isoformat())
    return _MergePlan(overlapping, fresh, recent.filter(is_overlapping).count(), dates)


def _apply_merge(events: Table, plan: _MergePlan) -> None:
    # Finish any pending column drop first, so re-adding a column can't expose its stale values.
    drop_obsolete_columns(events)
    existing_columns = set(events.schema().fieldNames())
    model_columns = set(plan.fresh.columns)
    added = sorted(model_columns - existing_columns)
    removed = sorted(existing_columns - model_columns)
    if added or removed:
        log.warning("%s gains the columns %s and loses %s", events.path, added, removed)
    if removed:
        mark_for_column_drop(events, events.partitions() - plan.dates)

    existing = events.read(plan.dates)
    upserted = upsert(
        existing,
        plan.overlapping,
        _KEY_BY_DATE,
        existing.count() + plan.overlapping_readings,
    )
    events.replace_partitions(
        union_by_name([plan.fresh, upserted]).select(*plan.fresh.columns),
        plan.dates,
        shuffle=False,
    )
    drop_obsolete_columns(events)


def merge_events(
    warehouse: Warehouse,
    raw: DataFrame | Table,
    *,
    lookback: timedelta = LOOKBACK,
    model: EventModel = events_to_store,
) -> None:
    """Merge readings into the event table, starting ``lookback`` before the watermark (the latest stored event time).

    The first run stages all of ``raw``. Later runs rewrite only the dates they stage, so older rows
    and those without a timestamp need a backfill or full refresh. If ``model`` has different columns
    than the table, the schema evolves to match: added columns are null for existing rows, and older
    partitions are rewritten, without a shuffle, only when a column is dropped.

    An interrupted partition overwrite is completed first, so a partial write never advances the watermark.
    """
    events = warehouse.events
    events.recover()
    if events.exists():
        _apply_merge(events, _stage(events, raw, lookback, model))
    else:
        events.replace(
            model(repartition_for_dedup(raw.read() if isinstance(raw, Table) else raw)),
            shuffle=False,
        )


def _build_change_feed(changes: DataFrame) -> DataFrame:
    old, new = (F.col(side).dropFields(*REPORTED_COLUMNS) for side in ("old", "new"))
    feed_columns = {
        "energy_kwh": "energy_consumption_kwh",
        "status": "status_normalized",
        "ingested_at": "ingested_at",
    }
    return changes.filter(~new.eqNullSafe(old)).select(
        *[f"new.{name}" for name in EVENT_KEY],
        when(isnull("old"), "insert").otherwise("update").alias("change_type"),
        *[
            F.col(side)[col].alias(f"{side}_{name}")
            for name, col in feed_columns.items()
            for side in ("old", "new")
        ],
    )


def merge_with_change_feed(
    warehouse: Warehouse,
    raw: DataFrame | Table,
    run_at: datetime,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Merge into an existing event table, and log the inserts and updates in the change table.

    Changes are logged before they are applied, so downstream readers miss none if the merge fails.
    """
    events = warehouse.events
    events.recover()
    plan = _stage(events, raw, lookback, events_to_store)
    # Generated columns are derived from the others, so they don't need to be shuffled, compared or stored.
    overlapping, fresh = (
        staged.drop(*events.generated) for staged in (plan.overlapping, plan.fresh)
    )
    existing = events.read(plan.dates)
    row_count = existing.count() + plan.overlapping_readings
    with materialized(
        find_changed_rows(existing, overlapping, EVENT_KEY, row_count)
    ) as changes:
        feed = _build_change_feed(
            union_by_name([changes, fresh.select(struct("*").alias("new"))])
        )
        append_run_log(warehouse.event_changes, feed, run_at, feed.columns)
        changed_events = events.clustered(changes.select("new.*"), changes.count())
        _apply_merge(
            events,
            replace(
                plan, overlapping=changed_events.withColumns(dict(events.generated))
            ),
        )


def merge_by_event_id(warehouse: Warehouse, readings: DataFrame) -> None:
    """Upsert ``readings`` into the table keyed by event id. A corrected timestamp can move a row to another date."""
    warehouse.events_by_id.upsert(events_by_id(readings), ["event_id"])
