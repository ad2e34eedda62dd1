"""Number the runs of a scheduled job and assign each reading to the first run that could process it.

The runs table grows by only a few rows per night regardless of device count, so it is safe to sort in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from wattloom.operators.intervals import with_boundary_count


def distinct_start_times(runs: DataFrame) -> DataFrame:
    """Return the distinct ``started_at`` values in a single partition to avoid downstream shuffles."""
    return runs.select("started_at").coalesce(1).distinct()


def run_count(runs: DataFrame) -> Column:
    """Return the number of distinct start times as a scalar subquery."""
    return distinct_start_times(runs).agg(count("*")).scalar()


def numbered_runs(runs: DataFrame) -> DataFrame:
    """Return the distinct start times, numbered from 1 in ``run_no``."""
    return distinct_start_times(runs).withColumn(
        "run_no", row_number().over(Window.orderBy("started_at")).cast("long")
    )


def with_first_run(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_no``: the first run at or after ``ingested_at``, or the last run number plus one if there is none."""
    with_prior_run_count = with_boundary_count(
        readings, "ingested_at", distinct_start_times(runs), "run_no", inclusive=False
    )
    return with_prior_run_count.withColumn("run_no", col("run_no") + 1)
