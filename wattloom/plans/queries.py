"""Entry points that run each batch job end to end on a dataset in a temporary warehouse."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom import defaults
from wattloom.models.events import clean_events, repartition_for_dedup
from wattloom.models.history import replay_snapshots, status_changes
from wattloom.models.status import device_timelines, latest_states_from_readings
from wattloom.models.views import catalog_inventory, publish_warehouse
from wattloom.operators.merge import union_by_name
from wattloom.plans import build, incremental, snapshots
from wattloom.plans.baselines import refresh_baselines, read_baselines
from wattloom.plans.compaction import compact
from wattloom.plans.nightly import (
    Limits,
    run_nightly,
    run_nightly_with_feed,
    bootstrap_warehouse,
)
from wattloom.plans.purge import purge_future
from wattloom.quality.restatements import event_drift
from wattloom.schemas import READING_COLUMNS
from wattloom.session import run_concurrently
from wattloom.sources import landing
from wattloom.sources.dataset import (
    split_by_load_time,
    filter_loaded_by,
    read_readings,
    read_readings_to_copy,
    read_table,
)
from wattloom.sources.scratch import materialize, create_scratch_folder
from wattloom.sources.warehouse import Warehouse, read_run_log

PILOT_SCHEDULE = dict.fromkeys(defaults.PILOT_NIGHTS, Limits()) | {
    defaults.PILOT_CATCH_UP_NIGHT: Limits(
        lookback=timedelta(days=7), max_event_age=timedelta(hours=12)
    )
}


def land_pending_files(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's pending files to a new landing directory and return its path."""
    landing_dir = create_scratch_folder(spark, "landing")
    landing.land_lines(read_table(spark, data_dir, "landing_lines"), landing_dir)
    return landing_dir


def _build_incremental_warehouse(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime],
    then: Callable[[Warehouse], None] | None = None,
) -> Warehouse:
    """Build a warehouse with one incremental run per cut-off and a final run over all readings."""
    warehouse = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)
    for loaded_readings in [
        *(filter_loaded_by(readings, cut_off) for cut_off in cut_offs),
        readings,
    ]:
        incremental.merge_events(warehouse, loaded_readings)
        if then:
            then(warehouse)
    return warehouse


def _raw_readings(warehouse: Warehouse) -> DataFrame:
    return warehouse.raw.read().select(*READING_COLUMNS, "event_date")


def consecutive_nightly_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    built_at: datetime = defaults.PILOT_BUILT_AT,
    schedule: Mapping[datetime, Limits] = PILOT_SCHEDULE,
) -> DataFrame:
    """Return the pilot warehouse's totals after each consecutive nightly run. The second run is executed twice."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    history, *feeds = split_by_load_time(
        read_table(spark, data_dir, "pilot_readings"), [built_at, *schedule]
    )
    bootstrap_warehouse(warehouse, history)
    runs = list(zip(schedule, feeds))
    for run_at, feed in runs[:2] + runs[1:]:
        run_nightly_with_feed(
            Warehouse(spark, warehouse.root),
            feed,
            landing_dir,
            run_at,
            limits=schedule[run_at],
        )
    return warehouse.night_totals.read().drop("run_date")


def purge_future_events(
    spark: SparkSession,
    data_dir: str,
    *,
    stalled_at: datetime = defaults.PILOT_STALLED_AT,
) -> DataFrame:
    """Return the pilot warehouse's KPI table after purging the future-dated events that stalled its merges."""
    warehouse = Warehouse.temporary(spark)
    raw = read_table(spark, data_dir, "pilot_readings")
    build.rebuild_events(warehouse, filter_loaded_by(raw, stalled_at))
    build.refresh_hourly(warehouse)
    build.refresh_kpis(warehouse)
    purge_future(warehouse, raw)
    return warehouse.kpis.read()


def publish_layer_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = defaults.PREVIOUS_RUN,
    run_at: datetime = defaults.AS_OF,
) -> DataFrame:
    """Return the catalog's model inventory after publishing, after a merge, and after a rebuild."""
    warehouse = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)

    def capture_inventory(phase: str) -> DataFrame:
        return materialize(
            catalog_inventory(spark, warehouse.name).select(
                lit(phase).alias("phase"), "*"
            )
        )

    build.build_models(warehouse, filter_loaded_by(readings, cut_off))
    snapshots.write_history(
        warehouse.status_history, read_table(spark, data_dir, "status_history")
    )
    publish_warehouse(warehouse)
    after_publish = capture_inventory("published")

    incremental.merge_events(warehouse, readings)
    compact(warehouse.events)
    after_merge = capture_inventory("merged")

    build.rebuild_models(warehouse)
    snapshots.snapshot_events(warehouse, run_at)
    return union_by_name([after_publish, after_merge, capture_inventory("rebuilt")])


def land_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to a landing directory and read them back with their year and month partition columns."""
    landing_dir = create_scratch_folder(spark, "landing")
    landing.land_readings(read_readings_to_copy(spark, data_dir), landing_dir)
    return landing.read_landed_readings(spark, landing_dir)


def replay_landing_files(
    spark: SparkSession, data_dir: str, *, run_at: datetime = defaults.NIGHTLY_RUN_AT
) -> DataFrame:
    """Return the event table rebuilt from a landing directory containing both loaded and pending files."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = land_pending_files(spark, data_dir)
    landing.land_readings(read_readings_to_copy(spark, data_dir), landing_dir)
    build.replay_landing(warehouse, landing_dir, run_at)
    return build.read_events(warehouse)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per model and date after two full builds, the second overwriting the first."""
    warehouse = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)
    build.build_models(warehouse, readings)
    build.build_models(warehouse, readings)
    return build.model_inventory(warehouse)


def stage_events_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the event table built by incremental runs."""
    return build.read_events(_build_incremental_warehouse(spark, data_dir, cut_offs))


def incremental_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the events that are missing or stale after incremental runs, compared with a full refresh."""
    full_refresh = clean_events(repartition_for_dedup(read_readings(spark, data_dir)))
    return event_drift(
        stage_events_incremental(spark, data_dir, cut_offs=cut_offs), full_refresh
    )


def hourly_energy_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the hourly table after incremental runs that each refresh only the changed dates."""
    return _build_incremental_warehouse(
        spark, data_dir, cut_offs, then=build.refresh_hourly
    ).hourly.read()


def energy_baselines_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the all-time device baselines after incremental runs that each aggregate only the changed dates."""
    return read_baselines(
        _build_incremental_warehouse(spark, data_dir, cut_offs, then=refresh_baselines)
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    date_range: tuple[date, date] = defaults.BACKFILL_DATES,
    cut_offs: Sequence[datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the KPI table of an incrementally built warehouse after backfilling ``date_range``."""
    warehouse = _build_incremental_warehouse(spark, data_dir, cut_offs)
    build.refresh_hourly(warehouse)
    build.refresh_kpis(warehouse)
    build.backfill(warehouse, read_readings(spark, data_dir), *date_range)
    return warehouse.kpis.read()


def stage_schema_sync(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = defaults.PREVIOUS_RUN
) -> DataFrame:
    """Return the event table after a merge whose model adds ``had_null_metric`` and drops ``source_file``."""
    warehouse = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)
    initial_readings = filter_loaded_by(readings, cut_off)
    incremental.merge_events(
        warehouse,
        initial_readings,
        model=lambda raw: clean_events(raw).drop("had_null_metric"),
    )
    incremental.merge_events(
        warehouse, readings, model=lambda raw: clean_events(raw).drop("source_file")
    )
    return warehouse.events.read()


def stage_change_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = defaults.PREVIOUS_RUN,
    run_at: datetime = defaults.AS_OF,
) -> DataFrame:
    """Return the inserts and updates that a merge applies to the event table as of ``cut_off``."""
    warehouse = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)
    incremental.merge_events(warehouse, filter_loaded_by(readings, cut_off))
    incremental.merge_with_change_feed(warehouse, readings, run_at)
    return read_run_log(warehouse.event_changes, run_at).drop("run_at", "run_date")


def upsert_by_event_id(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the table keyed by event id after upserting the readings in batches."""
    warehouse = Warehouse.temporary(spark)
    for batch in split_by_load_time(read_readings(spark, data_dir), cut_offs):
        incremental.merge_by_event_id(warehouse, batch)
    return warehouse.events_by_id.read()


def status_snapshot(
    spark: SparkSession, data_dir: str, *, run_at: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the stored status history after a snapshot of each device's current state."""
    warehouse = Warehouse.temporary(spark)
    snapshots.write_history(
        warehouse.status_history, read_table(spark, data_dir, "status_history")
    )
    snapshots.take_snapshot(
        warehouse, latest_states_from_readings(read_readings(spark, data_dir)), run_at
    )
    return snapshots.read_history(warehouse.status_history)


def status_snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history that snapshots at the scheduled runs would have recorded."""
    table = Warehouse.temporary(spark).status_history
    runs = read_table(spark, data_dir, "scheduled_runs")
    snapshots.write_history(
        table, replay_snapshots(read_readings(spark, data_dir), runs)
    )
    return snapshots.read_history(table)


def status_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of status changes in event time."""
    table = Warehouse.temporary(spark).status_changes
    snapshots.write_history(
        table, status_changes(device_timelines(read_readings(spark, data_dir)))
    )
    return snapshots.read_history(table)
