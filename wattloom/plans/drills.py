"""Recovery drills: fail a job at its most vulnerable point on a copy of a dataset, restart it, and return the result.

The jobs contain no drill-specific code. Failures are injected into a table or task from outside, and the
restart uses new objects, so recovery relies only on persisted state.
"""

from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, zeroifnull

from wattloom import defaults
from wattloom.operators.merge import union_by_name
from wattloom.plans.attempts import FAILED, Attempts
from wattloom.plans.build import (
    build_models,
    read_events,
    rebuild_events,
    rebuild_models,
)
from wattloom.plans.incremental import merge_events
from wattloom.plans.loading import append_readings, load_files
from wattloom.plans.nightly import run_nightly
from wattloom.plans.queries import evening_state_of, land_pending_files
from wattloom.plans.snapshots import read_history
from wattloom.session import run_concurrently
from wattloom.sources.dataset import (
    filter_loaded_by,
    read_readings,
    read_readings_to_copy,
)
from wattloom.sources.scratch import materialize
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a failure."""


class FailAfterNewestDateTable(Table):
    """A table whose partition overwrite fails after swapping in only the latest date."""

    def _swap_folder(
        self,
        data: str,
        staged: str,
        folder: str,
        arrives: bool,
        outgoing: Sequence[str],
    ) -> None:
        super()._swap_folder(data, staged, folder, arrives, outgoing)
        raise InjectedFailure(f"stopped after writing {folder}")


class FailAfterSomeFilesTable(Table):
    """A raw table whose append fails after writing the rows of about half the source files."""

    def append(
        self, df: DataFrame, *, counted: bool = False, shuffle: bool = True
    ) -> None:
        median_hash = df.agg(percentile_approx(F.hash("file_name"), 0.5)).scalar()
        super().append(
            df.filter(F.hash("file_name") <= median_hash),
            counted=counted,
            shuffle=shuffle,
        )
        raise InjectedFailure("stopped after appending some files")


class FailAfterSomeRowsTable(Table):
    """A table that fails after writing about half its partitions."""

    def _write(self, df: DataFrame, folder: str) -> None:
        super()._write(df.filter(F.hash(self.partition_by) < 0), folder)
        raise InjectedFailure("stopped after writing some rows")


@dataclass(frozen=True, eq=False, kw_only=True)
class PauseAfterWriteTable(Table):
    """A table that invokes the ``meanwhile`` callback after writing its rows and before publishing them."""

    meanwhile: Callable[[], object]

    def _write(self, df: DataFrame, folder: str) -> None:
        super()._write(df, folder)
        self.meanwhile()


class FailOnceAttempts(Attempts):
    """Task attempts in which each of ``tasks`` fails once, after its writes but before it is marked complete."""

    def __init__(self, warehouse: Warehouse, run_at: datetime, tasks: Collection[str]):
        super().__init__(warehouse, run_at, delay=timedelta(0))
        self._tasks = tasks

    def finish(self, task: str, task_fn: Callable[[], object]) -> None:
        def run_and_fail_once() -> None:
            task_fn()
            if task in self._tasks and FAILED not in self.outcomes(task):
                raise InjectedFailure(f"stopped {task} after its writes")

        super().finish(task, run_and_fail_once)


def daily_run_retry(
    spark: SparkSession, data_dir: str, *, run_at: datetime = defaults.NIGHTLY_RUN_AT
) -> DataFrame:
    """Return the status history after a nightly run in which the load and snapshot tasks each failed once."""
    warehouse, landing_dir = evening_state_of(spark, data_dir)
    run_nightly(
        warehouse,
        landing_dir,
        run_at,
        FailOnceAttempts(warehouse, run_at, {"load", "snapshot"}),
    )
    return read_history(warehouse.status_history)


def stage_merge_restart(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = defaults.PREVIOUS_RUN
) -> DataFrame:
    """Return the event table after restarting a merge that failed partway through its partition overwrite."""
    failing = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)
    merge_events(failing, filter_loaded_by(readings, cut_off))
    failing.events = FailAfterNewestDateTable(**vars(failing.events))
    with suppress(InjectedFailure):
        merge_events(failing, readings)

    restarted = Warehouse(spark, failing.root)
    merge_events(restarted, readings)
    return read_events(restarted)


def load_raw_resume(
    spark: SparkSession, data_dir: str, *, run_at: datetime = defaults.NIGHTLY_RUN_AT
) -> DataFrame:
    """Return each pending file's load outcome and raw row count after a failed load, a restart and a rerun."""
    failing = Warehouse.temporary(spark)
    landing_dir, _ = run_concurrently(
        spark,
        lambda: land_pending_files(spark, data_dir),
        lambda: append_readings(failing, read_readings_to_copy(spark, data_dir)),
    )
    failing.raw = FailAfterSomeFilesTable(**vars(failing.raw))
    with suppress(InjectedFailure):
        load_files(failing, landing_dir, run_at)

    restarted = Warehouse(spark, failing.root)
    load_files(restarted, landing_dir, run_at)
    load_results = load_files(restarted, landing_dir, run_at)
    raw_counts = (
        restarted.raw.read().groupBy(col("source_file").alias("file_name")).count()
    )
    return load_results.join(raw_counts, "file_name", "left").select(
        "file_name",
        "outcome",
        "bad_lines",
        "rows_added",
        zeroifnull("count").alias("raw_rows"),
    )


def _daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and energy sum per date visible to readers of the four published tables."""
    tables = {
        "events": (warehouse.events, "energy_consumption_kwh"),
        "hourly": (warehouse.hourly, "avg_energy_kwh"),
        "kpis": (warehouse.kpis, "building_avg_energy_kwh"),
        "anomalies": (warehouse.anomalies, "avg_energy_kwh"),
    }
    df = union_by_name(
        table.read().select(
            lit(model).alias("model"), "event_date", col(energy_column).alias("energy")
        )
        for model, (table, energy_column) in tables.items()
    )
    return df.groupBy("model", "event_date").agg(
        count("*").alias("row_count"), F.sum("energy").alias("energy_sum")
    )


def rebuild_while_readable(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: tuple[datetime, datetime] = defaults.EARLIER_RUNS,
) -> DataFrame:
    """Return the published daily totals after a failed refresh, during a rebuild, and after a successful refresh."""
    warehouse = Warehouse.temporary(spark)
    readings = read_readings(spark, data_dir)
    phase_totals = []

    def capture_totals(phase: str) -> None:
        totals = _daily_totals(Warehouse(spark, warehouse.root))
        phase_totals.append(materialize(totals.select(lit(phase).alias("phase"), "*")))

    build_models(warehouse, filter_loaded_by(readings, cut_offs[0]))
    warehouse.events = FailAfterSomeRowsTable(**vars(warehouse.events))
    with suppress(InjectedFailure):
        rebuild_events(warehouse, readings)
    capture_totals("refresh_failed")

    restarted = Warehouse(spark, warehouse.root)
    restarted.anomalies = PauseAfterWriteTable(
        **vars(restarted.anomalies), meanwhile=lambda: capture_totals("rebuilding")
    )
    merge_events(restarted, filter_loaded_by(readings, cut_offs[1]))
    rebuild_models(restarted)

    build_models(Warehouse(spark, warehouse.root), readings)
    capture_totals("refreshed")
    return union_by_name(phase_totals)
