"""The nightly job: load, build, snapshot, check, report.

Every task reads only the date partitions that the run changed. The exception is the anomaly table, which is
fully rebuilt from the much smaller hourly table.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from wattloom.functions.times import EPOCH, at
from wattloom.models.events import LOOKBACK, events_to_store, past_events_to_store
from wattloom.models.rollups import daily_quality
from wattloom.operators.merge import union_by_name
from wattloom.plans.attempts import Attempts
from wattloom.plans.build import MODELS, build_models, read_events, refresh_models
from wattloom.plans.incremental import merge_events
from wattloom.plans.loading import (
    REJECTED,
    append_readings,
    load_files,
    replayable_uploads,
)
from wattloom.plans.refresh import Dates, refresh
from wattloom.plans.snapshots import refresh_daily_states, snapshot_events
from wattloom.quality.rules import CHECK_KEY, FAIL, findings, outcomes
from wattloom.quality.suite import MAX_EVENT_AGE, declared_checks
from wattloom.session import run_concurrently
from wattloom.sources.jsonl import LOADED
from wattloom.sources.landing import land_delivery
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse, append_run_log, read_run_log


@dataclass(frozen=True)
class Limits:
    """The merge lookback window and the maximum age of the latest event before the freshness check fails.

    With ``skip_future``, readings dated after their ingestion time aren't merged, so they can't advance the watermark.
    """

    lookback: timedelta = LOOKBACK
    max_event_age: timedelta = MAX_EVENT_AGE
    skip_future: bool = False


def refresh_check_results(warehouse: Warehouse) -> None:
    """Store the findings of the declared checks for changed dates. Findings are independent of the run timestamp."""

    def compute_findings(dates: Dates) -> DataFrame:
        events = read_events(warehouse, dates)
        hourly = warehouse.hourly.read(dates)
        kpis = warehouse.kpis.read(dates)
        models = {
            "events": events,
            "hourly": hourly,
            "quality": daily_quality(events),
            "kpis": kpis,
        }
        return findings(declared_checks(EPOCH), models, ["event_date"], stored=True)

    refresh(
        warehouse.check_findings,
        [warehouse.events, warehouse.hourly, warehouse.kpis],
        compute_findings,
    )


def run_checks(
    warehouse: Warehouse, run_at: datetime, max_event_age: timedelta = MAX_EVENT_AGE
) -> None:
    """Run the declared checks on the published models as of ``run_at`` and log the results.

    Results cover all dates, but only changed dates are read; stored findings are reused for the rest.
    After changing the check definitions, run a full refresh to revalidate every date.
    """
    refresh_check_results(warehouse)
    results = outcomes(
        declared_checks(run_at, max_event_age), warehouse.check_findings.read()
    )
    append_run_log(warehouse.check_results, results, run_at, CHECK_KEY)


def _model_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of the checked models, summed from the per-date counts that the checks recorded."""
    check_counts = (
        warehouse.check_findings.read()
        .groupBy(*CHECK_KEY)
        .agg(F.sum("checked_rows").alias("rows"))
    )

    def get_row_count(model: str, alias: str) -> Column:
        return zeroifnull(F.max(when(col("model") == model, col("rows")))).alias(alias)

    aliases = {
        "events": "event_rows",
        "hourly": "hourly_rows",
        "quality": "quality_rows",
        "kpis": "kpi_rows",
    }
    return check_counts.agg(
        *[get_row_count(model, alias) for model, alias in aliases.items()]
    )


def _combine_metrics(run_at: datetime, *single_row_dfs: DataFrame) -> DataFrame:
    metrics = union_by_name(single_row_dfs)
    return metrics.agg(
        at(run_at).alias("run_at"),
        *[F.max(name).alias(name) for name in metrics.columns],
    )


def _run_metrics(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    metrics = _combine_metrics(
        run_at,
        read_run_log(warehouse.finished_files, run_at).agg(
            count_if(col("outcome") == LOADED).alias("files_loaded"),
            count_if(col("outcome") == REJECTED).alias("files_rejected"),
            zeroifnull(F.sum("rows_added")).alias("records_ingested"),
        ),
        _model_row_counts(warehouse),
        warehouse.anomalies.read().agg(count("*").alias("anomaly_rows")),
        warehouse.status_history.read().agg(count("*").alias("history_rows")),
        read_run_log(warehouse.check_results, run_at).agg(
            lit(len(MODELS)).cast("long").alias("models_built"),
            count("*").alias("checks_executed"),
            count_if(col("status") == FAIL).alias("checks_failed"),
        ),
    )
    status = when(col("checks_failed") == 0, "success").otherwise("failed")
    return metrics.select("run_at", status.alias("run_status"), *metrics.columns[1:])


def _warehouse_totals(
    warehouse: Warehouse, landing_dir: str, run_at: datetime
) -> DataFrame:
    metrics = read_run_log(warehouse.run_log, run_at)
    return _combine_metrics(
        run_at,
        replayable_uploads(warehouse, landing_dir).agg(
            lit(warehouse.raw.counted_rows()).cast("long").alias("raw_rows"),
            zeroifnull(F.sum("good_lines")).alias("replayable_rows"),
        ),
        metrics.select("event_rows", "hourly_rows", "quality_rows", "kpi_rows"),
        warehouse.kpis.read().agg(
            zeroifnull(F.sum("building_avg_energy_kwh")).alias("kpi_energy_sum")
        ),
        warehouse.anomalies.read().agg(count_if("is_anomaly").alias("flagged_hours")),
        metrics.select("history_rows", "checks_failed"),
        read_run_log(warehouse.check_results, run_at).agg(
            F.sum("failing_rows").alias("failing_rows")
        ),
    )


def report_run(warehouse: Warehouse, run_at: datetime) -> None:
    """Append the run's metrics to the run log, and an alert record for every check that failed."""
    failures = (
        read_run_log(warehouse.check_results, run_at)
        .filter(col("status") == FAIL)
        .drop("status")
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_run_log(
            warehouse.run_log, _run_metrics(warehouse, run_at), run_at
        ),
        lambda: append_run_log(warehouse.alerts, failures, run_at, CHECK_KEY),
    )


def update_models(
    warehouse: Warehouse, raw: DataFrame | Table, limits: Limits = Limits()
) -> None:
    """Merge the recent rows of ``raw`` into the event table, and refresh the downstream models."""
    model = past_events_to_store if limits.skip_future else events_to_store
    merge_events(warehouse, raw, lookback=limits.lookback, model=model)
    refresh_models(warehouse)


def bootstrap_warehouse(warehouse: Warehouse, readings: DataFrame) -> None:
    """Fully populate a new warehouse from exported ``readings``, so even its first nightly run is incremental."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: append_readings(warehouse, readings),
        lambda: build_models(warehouse, readings),
    )
    run_concurrently(
        spark,
        lambda: refresh_daily_states(warehouse),
        lambda: refresh_check_results(warehouse),
    )


def run_nightly(
    warehouse: Warehouse,
    landing_dir: str,
    run_at: datetime,
    attempts: Attempts | None = None,
    *,
    limits: Limits = Limits(),
    folders: str = "",
) -> DataFrame:
    """Run the nightly job and return its run log entry.

    The tasks run in order, each with retries. Calling this again for the same ``run_at`` runs only
    the unfinished ones. Checks run after publishing: a failed check raises an alert but triggers no rollback.
    """
    attempts = attempts or Attempts(warehouse, run_at)
    attempts.finish(
        "load", lambda: load_files(warehouse, landing_dir, run_at, folders=folders)
    )
    attempts.finish("models", lambda: update_models(warehouse, warehouse.raw, limits))
    attempts.finish("snapshot", lambda: snapshot_events(warehouse, run_at))
    attempts.finish(
        "checks", lambda: run_checks(warehouse, run_at, limits.max_event_age)
    )
    attempts.finish("metrics", lambda: report_run(warehouse, run_at))
    return read_run_log(warehouse.run_log, run_at).drop("run_date")


def run_nightly_with_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    landing_dir: str,
    run_at: datetime,
    *,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write ``feed`` unchanged to the landing directory, call :func:`run_nightly`, and log warehouse-wide totals.

    The logged raw and replayable row counts must grow by the same amount each run. If they diverge, rows were loaded
    twice or landing files were lost. Reruns for the same ``run_at`` are idempotent.
    """
    attempts = Attempts(warehouse, run_at)

    def log_totals() -> None:
        append_run_log(
            warehouse.night_totals,
            _warehouse_totals(warehouse, landing_dir, run_at),
            run_at,
        )

    attempts.finish("land", lambda: land_delivery(feed, landing_dir, run_at))
    metrics = run_nightly(warehouse, landing_dir, run_at, attempts, limits=limits)
    attempts.finish("totals", log_totals)
    return metrics
