"""Data quality checks for the core models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.functions.cleaning import STATUSES
from wattloom.models.rollups import building_kpis, daily_quality, hourly_energy
from wattloom.operators.merge import union_by_name
from wattloom.quality import rules
from wattloom.quality.rules import Check, RowRule
from wattloom.sources.scratch import materialize, materialize_together

MAX_NULL_RATIO = 0.15
MAX_EVENT_AGE = timedelta(hours=6)

REQUIRED_COLUMNS = {
    "events": ("event_sk", "device_id", "building_id", "event_timestamp"),
    "hourly": ("event_hour",),
    "kpis": ("building_id", "event_date"),
}

_BY_DATE = ["event_date"]


def not_null_checks() -> list[RowRule]:
    """Return a not-null check for each required column."""
    return [
        rules.not_null(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]


def content_checks() -> list[Check]:
    """Return the checks that don't depend on the run time.

    They can be evaluated per date because the event key includes the event timestamp.
    """
    return [
        *not_null_checks(),
        rules.unique("events", "event_sk"),
        rules.accepted_values("events", "status_normalized", STATUSES),
        rules.non_negative("events", "energy_consumption_kwh"),
        rules.null_ratio("quality", "null_ratio", MAX_NULL_RATIO),
    ]


def declared_checks(
    as_of: datetime, max_event_age: timedelta = MAX_EVENT_AGE
) -> list[Check]:
    """Return all checks for the ``events``, ``hourly``, ``quality`` and ``kpis`` models."""
    return [
        *content_checks(),
        rules.recent_data("events", "event_timestamp", as_of, max_event_age),
    ]


@dataclass(frozen=True)
class SuiteReport:
    """The result of each check, and whether all checks passed."""

    results: DataFrame
    passed: bool


def _build_report(results: DataFrame) -> SuiteReport:
    results = materialize(results)
    return SuiteReport(results, rules.all_passed(results))


def run_suite(
    models: Mapping[str, DataFrame],
    as_of: datetime,
    max_event_age: timedelta = MAX_EVENT_AGE,
) -> SuiteReport:
    """Run every declared check on the materialized ``models``, without stopping at the first failure."""
    return _build_report(rules.evaluate(declared_checks(as_of, max_event_age), models))


def summaries_for_checks(
    events: DataFrame, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    """Aggregate ``events`` for ``checks``: per-date findings, plus the rollups that the other models are built from."""
    event_findings = rules.findings(
        [check for check in checks if check.model == "events"],
        {"events": events},
        _BY_DATE,
    )
    return {
        "findings": event_findings,
        "hourly": hourly_energy(events),
        "quality": daily_quality(events),
    }


def _compute_check_results(events: DataFrame, checks: Sequence[Check]) -> DataFrame:
    models = materialize_together(summaries_for_checks(events, checks))
    models["kpis"] = building_kpis(models["hourly"], models["quality"])
    rollup_findings = rules.findings(
        [check for check in checks if check.model != "events"], models, _BY_DATE
    )
    return union_by_name([models["findings"], rollup_findings])


def run_suite_on_events(
    events: DataFrame, as_of: datetime, max_event_age: timedelta = MAX_EVENT_AGE
) -> SuiteReport:
    """Like :func:`run_suite`, but derive the models from ``events``, which is scanned once and never materialized."""
    checks = declared_checks(as_of, max_event_age)
    return _build_report(rules.outcomes(checks, _compute_check_results(events, checks)))


def failures_by_date(events: DataFrame) -> DataFrame:
    """Return the dates on which each of the :func:`content_checks` fails, to identify what to repair or backfill."""
    results = rules.outcomes(
        content_checks(), _compute_check_results(events, content_checks()), _BY_DATE
    )
    return results.filter(col("status") == rules.FAIL).drop("status")
