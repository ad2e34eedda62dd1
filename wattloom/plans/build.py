"""Model builds: full refreshes, incremental refreshes, backfills and replays of the landing directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wattloom.functions.times import to_utc_date
from wattloom.models.anomalies import hourly_anomalies
from wattloom.models.events import (
    REPORTED_COLUMNS,
    repartition_for_dedup,
    events_to_store,
)
from wattloom.models.rollups import (
    DEVICE_KEY,
    building_kpis,
    daily_quality,
    hourly_energy,
)
from wattloom.models.views import publish_quality_view
from wattloom.operators.merge import union_by_name
from wattloom.operators.placement import FILES_PER_TASK, range_partition
from wattloom.plans.loading import load_files
from wattloom.plans.refresh import Dates, changed_dates, reset_source_versions, refresh
from wattloom.session import run_concurrently
from wattloom.sources.partitions import in_partitions
from wattloom.sources.warehouse import Warehouse

# Model name -> (layer, materialization).
MODELS = {
    "events": ("staging", "table"),
    "hourly": ("intermediate", "table"),
    "quality": ("intermediate", "view"),
    "kpis": ("mart", "table"),
    "anomalies": ("mart", "table"),
}


def reading_date(raw: DataFrame) -> Column:
    """Return the event date of ``raw`` rows, using the partition column if present to enable partition pruning."""
    return (
        col("event_date")
        if "event_date" in raw.columns
        else to_utc_date(col("timestamp"))
    )


def rebuild_events(warehouse: Warehouse, raw: DataFrame) -> None:
    """Fully refresh the event table from ``raw``."""
    warehouse.events.replace(events_to_store(repartition_for_dedup(raw)), shuffle=False)


def read_events(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Read the event table, dropping the columns used only for merges."""
    return warehouse.events.read(dates).drop(*REPORTED_COLUMNS)


def refresh_hourly(warehouse: Warehouse, only: DataFrame | None = None) -> None:
    """Rebuild the hourly partitions whose events changed, or just the building-days in ``only``."""
    events = warehouse.events
    refresh(
        warehouse.hourly,
        [events],
        lambda dates: hourly_energy(events.read_to_aggregate(dates)),
        only,
    )


def refresh_kpis(warehouse: Warehouse, only: DataFrame | None = None) -> None:
    """Rebuild the KPI partitions whose events or hourly rows changed, or just the building-days in ``only``."""

    def compute_kpis(dates: Dates) -> DataFrame:
        return building_kpis(
            warehouse.hourly.read(dates), daily_quality(warehouse.events.read(dates))
        )

    refresh(warehouse.kpis, [warehouse.events, warehouse.hourly], compute_kpis, only)


def refresh_anomalies(warehouse: Warehouse) -> None:
    """Rebuild the whole anomaly table if any hourly row changed: one new hour shifts a device's all-time baseline."""
    with changed_dates(warehouse.anomalies, [warehouse.hourly]) as dates:
        if dates is None or dates:
            hourly = warehouse.hourly.read()
            scored = hourly_anomalies(
                range_partition(hourly, DEVICE_KEY, hourly.count())
            )
            # Reuse the device range partitioning for the write, unless each task would write files for too many dates.
            warehouse.anomalies.replace(
                scored, shuffle=len(warehouse.hourly.partitions()) > FILES_PER_TASK
            )


def refresh_models(warehouse: Warehouse) -> None:
    """Refresh the four models downstream of the event table."""
    publish_quality_view(warehouse)
    refresh_hourly(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: refresh_kpis(warehouse),
        lambda: refresh_anomalies(warehouse),
    )


def rebuild_models(warehouse: Warehouse) -> None:
    """Fully rebuild the hourly, KPI and anomaly tables from the event table. Each stays readable throughout."""
    for table in (warehouse.hourly, warehouse.kpis, warehouse.anomalies):
        reset_source_versions(table)
    refresh_hourly(warehouse)
    refresh_kpis(warehouse)
    refresh_anomalies(warehouse)


def build_models(warehouse: Warehouse, raw: DataFrame) -> None:
    """Fully refresh all five models from ``raw``, overwriting any previous build."""
    rebuild_events(warehouse, raw)
    refresh_models(warehouse)


def read_published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the five published models, keyed by their names in :data:`MODELS`."""
    return {
        "events": read_events(warehouse),
        "hourly": warehouse.hourly.read(),
        "quality": publish_quality_view(warehouse),
        "kpis": warehouse.kpis.read(),
        "anomalies": warehouse.anomalies.read(),
    }


def model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count per model and event date."""
    return union_by_name(
        df.groupBy("event_date")
        .count()
        .select(
            lit(model).alias("model"),
            "event_date",
            lit(MODELS[model][0]).alias("layer"),
            lit(MODELS[model][1]).alias("materialized"),
            col("count").alias("row_count"),
        )
        for model, df in read_published_models(warehouse).items()
    )


def backfill(
    warehouse: Warehouse, raw: DataFrame, first_date: date, last_date: date
) -> None:
    """Rebuild events, hourly rows and KPIs for ``first_date`` through ``last_date`` from all of ``raw``.

    This picks up late-arriving data that missed the lookback window. Other dates are neither read nor written.
    """
    if first_date > last_date:
        raise ValueError(f"the range {first_date} to {last_date} is empty")
    dates = [
        (first_date + timedelta(offset)).isoformat()
        for offset in range((last_date - first_date).days + 1)
    ]
    events = events_to_store(
        repartition_for_dedup(raw.filter(in_partitions(reading_date(raw), dates)))
    )
    warehouse.events.replace_partitions(events, dates, shuffle=False)
    refresh_hourly(warehouse)
    refresh_kpis(warehouse)


def replay_landing(warehouse: Warehouse, landing_dir: str, run_at: datetime) -> None:
    """Rebuild lost raw and event tables in a new ``warehouse`` from every valid line in ``landing_dir``."""
    load_files(warehouse, landing_dir, run_at, whole_files=False)
    rebuild_events(warehouse, warehouse.raw.read())
