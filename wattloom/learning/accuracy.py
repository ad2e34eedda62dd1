"""Evaluation of predictions against held-out values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

# Round predictions so that they don't depend on Spark's floating-point summation order.
PREDICTION_DECIMALS = 9


@dataclass(frozen=True)
class HoldoutMetrics:
    """Mean absolute errors of a model and a baseline on the same rows. Both are ``None`` if there are no rows."""

    rows: int
    model_error: float | None
    baseline_error: float | None


def evaluate_holdout(
    predictions: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> HoldoutMetrics:
    """Compute the model and baseline mean absolute errors over rows where ``actual_col`` is not null."""
    errors = [
        avg(F.abs(col(name) - col(actual_col)))
        for name in (predicted_col, baseline_col)
    ]
    return HoldoutMetrics(*predictions.agg(count(actual_col), *errors).first())
