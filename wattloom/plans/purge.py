"""Recovery for a warehouse whose merges have stalled on future-dated events caused by clock skew.

A merge uses the latest stored event time as its watermark. One event dated next year moves the lookback window past
every valid reading, so later merges silently skip them all.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.functions.times import to_utc_date
from wattloom.models.events import LOOKBACK, is_future_dated, past_events_to_store
from wattloom.plans.build import refresh_hourly, refresh_kpis
from wattloom.plans.incremental import merge_events
from wattloom.plans.refresh import reset_source_versions
from wattloom.sources.warehouse import Warehouse


def purge_future(
    warehouse: Warehouse, raw: DataFrame, lookback: timedelta = LOOKBACK
) -> None:
    """Quarantine readings dated after their ingestion, merge the rows they blocked, and refresh hourly rows and KPIs.

    ``raw`` is not modified, so later merges should skip future-dated readings. Only files containing a future-dated
    event and the merged date partitions are rewritten. The repair is idempotent.
    """
    future_readings = raw.filter(is_future_dated("timestamp"))
    warehouse.future_readings.replace(
        future_readings.withColumn("load_date", to_utc_date(col("ingested_at")))
    )

    # A device's recorded state may come from a purged event, and its last valid reading may be arbitrarily old.
    reset_source_versions(warehouse.status_history)
    events = warehouse.events
    is_future = is_future_dated("event_timestamp")
    events.recover()
    affected_files = events.files_of(events.read_with_files().filter(is_future))
    events.replace_files(
        events.read_files(affected_files).filter(~is_future), affected_files
    )

    merge_events(warehouse, raw, lookback=lookback, model=past_events_to_store)
    refresh_hourly(warehouse)
    refresh_kpis(warehouse)
