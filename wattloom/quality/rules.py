"""Declarative data quality checks. Each check finds violations in a model and passes if there are none.

Checks are evaluated in two steps. :func:`findings` computes partial aggregates for each group, such as
a date, and :func:`outcomes` merges them. Findings for unchanged groups can be reused.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wattloom.functions.times import at
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.operators.repeats import find_duplicate_candidates
from wattloom.schemas import COUNT, TEXT, TIME

PASS, FAIL = "pass", "fail"

CHECK_KEY = ("check_name", "model", "column_name")

_RESULT_TYPES = {
    "violations": COUNT,
    "checked_rows": COUNT,
    "offending_value": TEXT,
    "newest_time": TIME,
}


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A data quality rule for one column of a model."""

    name: str
    model: str
    column: str

    @abstractmethod
    def violations(self, df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
        """Return the violations in ``df``, evaluated overall or grouped by ``group_keys``."""

    def suspects(self, stored: DataFrame) -> DataFrame:
        """Cheaply prefilter ``stored`` to candidate rows without changing the violations found."""
        return stored

    def tally(self) -> dict[str, Column]:
        """Return this check's aggregates for the model's shared scan, or an empty dict if it needs its own scan."""
        return {}

    def tally_keys(self) -> list[Column]:
        """Return the grouping keys this check adds to the shared scan."""
        return []

    def failing_rows(self) -> Column:
        """Return an aggregate that counts this check's violations in the combined findings of all checks."""
        return zeroifnull(F.sum(self._own("violations")))

    def labels(self) -> list[Column]:
        """Return the literal :data:`CHECK_KEY` columns that identify this check."""
        return [
            lit(label).alias(name)
            for name, label in zip(CHECK_KEY, (self.name, self.model, self.column))
        ]

    def _own(self, metric_name: str) -> Column:
        return when(struct(*CHECK_KEY) == struct(*self.labels()), col(metric_name))


@dataclass(frozen=True, eq=False)
class RowRule(Check):
    """A rule evaluated independently for each row."""

    is_broken: Column

    def violations(self, df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
        return df.filter(self.is_broken)

    def tally(self) -> dict[str, Column]:
        return {"violations": count_if(self.is_broken), "checked_rows": count("*")}


class _Unique(Check):
    def violations(self, df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
        value_counts = (
            filter_not_null(df, self.column)
            .groupBy(*group_keys, self.column)
            .agg(count("*").alias("occurrences"))
        )
        return value_counts.filter(col("occurrences") > 1)

    def suspects(self, stored: DataFrame) -> DataFrame:
        return find_duplicate_candidates(
            filter_not_null(stored, self.column), [self.column]
        )


@dataclass(frozen=True, eq=False)
class _AcceptedValues(Check):
    values: Sequence[str]
    figures: Sequence[Column]

    def violations(self, df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
        invalid_rows = df.filter(~col(self.column).isin(*self.values))
        return invalid_rows.groupBy(*group_keys, self.column).agg(
            count("*").alias("occurrences"), *self.figures
        )

    def tally(self) -> dict[str, Column]:
        value = col(self.column)
        return {
            "offending_value": when(~value.isin(*self.values), value.cast("string"))
        }

    def tally_keys(self) -> list[Column]:
        return list(self.tally().values())

    def failing_rows(self) -> Column:
        return count_distinct(self._own("offending_value"))


@dataclass(frozen=True, eq=False)
class _RecentData(Check):
    oldest_allowed: datetime

    def violations(self, df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
        latest_times = df.groupBy(*group_keys).agg(
            F.max(self.column).alias("newest_time")
        )
        return latest_times.filter(col("newest_time") < at(self.oldest_allowed))

    def tally(self) -> dict[str, Column]:
        return {"newest_time": F.max(self.column)}

    def failing_rows(self) -> Column:
        return zeroifnull(
            (F.max(self._own("newest_time")) < at(self.oldest_allowed)).cast("long")
        )


def not_null(model: str, column: str) -> RowRule:
    """Create a check that flags rows where ``column`` is null."""
    return RowRule("not_null", model, column, col(column).isNull())


def non_negative(model: str, column: str) -> RowRule:
    """Create a check that flags rows where ``column`` is negative."""
    return RowRule("non_negative", model, column, col(column) < 0)


def null_ratio(model: str, column: str, limit: float) -> RowRule:
    """Create a check that flags rows where the ratio in ``column`` exceeds ``limit``."""
    return RowRule("null_ratio", model, column, col(column) > limit)


def unique(model: str, column: str) -> Check:
    """Create a check that flags duplicate non-null values and counts their ``occurrences``.

    When a model is checked per group, equal values must fall in the same group.
    """
    return _Unique("unique", model, column)


def accepted_values(
    model: str, column: str, values: Sequence[str], *aggregates: Column
) -> Check:
    """Create a check that flags non-null values outside ``values``, with their ``occurrences`` and ``aggregates``."""
    return _AcceptedValues("accepted_values", model, column, values, aggregates)


def recent_data(model: str, column: str, as_of: datetime, max_age: timedelta) -> Check:
    """Create a freshness check.

    It reports one violation if the latest timestamp is more than ``max_age`` before ``as_of``. An empty model passes.
    """
    return _RecentData("recent_data", model, column, as_of - max_age)


def has_violation(conditions: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when any of the named conditions holds."""
    return reduce(or_, conditions.values())


def explode_violations(
    df: DataFrame, conditions: Mapping[str, Column], output_column: str = "problem"
) -> DataFrame:
    """Return one row per input row and matching condition, with the condition's name in ``output_column``."""
    violation_names = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return df.filter(has_violation(conditions)).withColumn(
        output_column, explode(violation_names)
    )


def _aggregate_checks(
    df: DataFrame, checks: Sequence[Check], group_keys: Sequence[str]
) -> DataFrame:
    def build_finding(check: Check) -> Column:
        aggregates = check.tally()
        metrics = (
            aggregates.get(name, lit(None).cast(data_type)).alias(name)
            for name, data_type in _RESULT_TYPES.items()
        )
        return struct(*check.labels(), *metrics)

    groups = df.groupBy(
        *group_keys, *(key for check in checks for key in check.tally_keys())
    )
    return groups.agg(array(*map(build_finding, checks)).alias("found")).select(
        *group_keys, inline("found")
    )


def findings(
    checks: Sequence[Check],
    models: Mapping[str, DataFrame],
    group_keys: Sequence[str] = (),
    *,
    stored: bool = False
) -> DataFrame:
    """Compute the partial aggregates for ``checks``, grouped by ``group_keys``.

    All checks on a model except ``unique`` share one scan. Row rules also report ``checked_rows``.
    Models that are ``stored`` are cheap to rescan, so only the candidates from :meth:`Check.suspects` are shuffled.
    """
    partial_results = []
    shared_scan_checks: dict[str, list[Check]] = {}
    for check in checks:
        if check.tally():
            shared_scan_checks.setdefault(check.model, []).append(check)
        else:
            df = models[check.model]
            violations = check.violations(
                check.suspects(df) if stored else df, group_keys
            ).groupBy(*group_keys)
            partial_results.append(
                violations.agg(*check.labels(), count("*").alias("violations"))
            )
    return union_by_name(
        [
            *partial_results,
            *(
                _aggregate_checks(models[model], model_checks, group_keys)
                for model, model_checks in shared_scan_checks.items()
            ),
        ]
    )


def outcomes(
    checks: Sequence[Check], partial_results: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`findings` into each check's ``failing_rows`` and ``status``, overall or by ``group_keys``."""
    results = [
        struct(*check.labels(), check.failing_rows().alias("failing_rows"))
        for check in checks
    ]
    return (
        partial_results.groupBy(*group_keys)
        .agg(array(*results).alias("results"))
        .select(*group_keys, inline("results"))
        .withColumn("status", when(col("failing_rows") == 0, PASS).otherwise(FAIL))
    )


def evaluate(
    checks: Sequence[Check],
    models: Mapping[str, DataFrame],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Run ``checks`` on ``models`` and return their :func:`outcomes`, overall or by ``group_keys``."""
    return outcomes(checks, findings(checks, models, group_keys), group_keys)


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in the output of :func:`outcomes` passed."""
    return results.filter(col("status") == FAIL).isEmpty()
