"""Compare stored or published results with those recomputed from the full raw table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom.functions.statistics import EPSILON
from wattloom.functions.times import at, to_utc_date, start_of_day
from wattloom.models.events import EVENT_KEY, clean_events
from wattloom.models.rollups import BUILDING_DAY_KEY, building_energy, hourly_energy
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import find_changed_rows
from wattloom.sources.dataset import filter_loaded_after, filter_loaded_by
from wattloom.sources.partitions import in_partitions, partition_values


def event_drift(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return events from a full refresh that are missing or outdated in the incrementally built ``stored`` table."""
    # Drop the surrogate key: it is derived from the join keys and would double the shuffle size.
    return find_changed_rows(
        stored, refreshed.drop("event_sk"), EVENT_KEY, 2 * stored.count()
    ).select(
        *[col("new")[name].alias(name) for name in EVENT_KEY],
        when(col("old").isNull(), "missing").otherwise("outdated").alias("drift"),
        "new.building_id",
        col("new.ingested_at").alias("full_ingested_at"),
        col("new.energy_consumption_kwh").alias("full_energy_kwh"),
        col("old.ingested_at").alias("stored_ingested_at"),
        col("old.energy_consumption_kwh").alias("stored_energy_kwh"),
    )


def restated_kpis(readings: DataFrame, published_at: datetime) -> DataFrame:
    """Return building-days that had ended by ``published_at`` and whose KPIs were changed by later loads.

    Only dates with late-arriving rows can change, so only those dates are recomputed.
    """
    day = to_utc_date(col("timestamp"))
    closed_day_readings = readings.filter(
        col("timestamp") < start_of_day(to_utc_date(at(published_at)))
    )
    affected = closed_day_readings.filter(
        in_partitions(
            day,
            partition_values(
                filter_loaded_after(closed_day_readings, published_at), day
            ),
        )
    )

    def compute_kpis(df: DataFrame, prefix: str) -> DataFrame:
        return building_energy(
            hourly_energy(filter_not_null(clean_events(df), "building_id"))
        ).select(
            *BUILDING_DAY_KEY,
            col("total_events").alias(f"{prefix}_total_events"),
            col("building_avg_energy_kwh").alias(f"{prefix}_avg_energy_kwh"),
        )

    old_events = col("old_total_events")
    new_events = col("new_total_events")
    old_energy = col("old_avg_energy_kwh")
    new_energy = col("new_avg_energy_kwh")
    change_type = (
        when(old_events.isNull(), "added")
        .when(new_events.isNull(), "removed")
        .when(
            (old_events != new_events) | (F.abs(new_energy - old_energy) > EPSILON),
            "revised",
        )
    )
    joined = compute_kpis(filter_loaded_by(affected, published_at), "old").join(
        compute_kpis(affected, "new"), list(BUILDING_DAY_KEY), "full"
    )
    changed = filter_not_null(
        joined.withColumn("change_type", change_type), "change_type"
    )
    return changed.select(
        *BUILDING_DAY_KEY, "change_type", old_events, new_events, old_energy, new_energy
    )
