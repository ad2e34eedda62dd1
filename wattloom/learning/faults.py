"""Fault classification for device-hours, trained on labels from operator reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    tanh,
)

from wattloom.functions.times import HOUR, at, period_index
from wattloom.functions.vectors import typed_literal, dot
from wattloom.learning.accuracy import PREDICTION_DECIMALS
from wattloom.learning.features import (
    HOUR_KEY,
    MAX_TEMPERATURE_CHANGE,
    compute_own_features,
)
from wattloom.operators.filters import filter_not_null
from wattloom.operators.ranking import GREATEST, first_per_key
from wattloom.sources.scratch import materialize

# Faults tend to persist, so rolling features include this many hours on either side.
_CONTEXT_HOURS = 2

# Round the fitted weights because their last digits depend on the optimiser's summation order.
_WEIGHT_DECIMALS = 4


def get_latest_fault_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest label for each reviewed device-hour, ignoring reviews with a null ``is_fault``."""
    latest = first_per_key(
        filter_not_null(reviews, "is_fault"),
        HOUR_KEY,
        {"reviewed_at": GREATEST, "review_id": GREATEST},
    )
    return latest.select(*HOUR_KEY, "is_fault")


def with_fault_features(hours: DataFrame, own_features: DataFrame) -> DataFrame:
    """Add the ``evidence`` feature array, derived from ``own_features``. Device-hours without events get zeros."""
    device_window = Window.partitionBy("device_id").orderBy(
        period_index(col("event_hour"), HOUR)
    )
    rolling_window = device_window.rangeBetween(-_CONTEXT_HOURS, _CONTEXT_HOURS)
    rolling_inputs = ("energy_change", "temperature_change", "frozen_meter")
    window_features = {
        f"lasting_{name}": avg(name).over(rolling_window) for name in rolling_inputs
    }
    window_features["usually_frozen"] = avg("frozen_meter").over(
        Window.partitionBy("device_id")
    )
    features = own_features.withColumns(window_features)

    def squash_and_split_by_sign(name: str) -> list[Column]:
        bounded = tanh(2 * col(name))
        return [greatest(bounded, lit(0.0)), greatest(-bounded, lit(0.0))]

    feature_cols = [
        *squash_and_split_by_sign("energy_change"),
        *squash_and_split_by_sign("lasting_energy_change"),
        *map(
            col,
            (
                "temperature_change",
                "lasting_temperature_change",
                "offline_share",
                "invalid_share",
            ),
        ),
        *map(col, ("frozen_meter", "lasting_frozen_meter", "usually_frozen")),
    ]
    feature_array = array(*[coalesce(value, lit(0.0)) for value in feature_cols])
    return hours.join(features, list(HOUR_KEY), "left").select(
        *hours.columns, feature_array.alias("evidence")
    )


def fit_fault_probability(training: DataFrame) -> Column:
    """Fit a logistic regression of ``is_fault`` on ``evidence``, and return it as an expression over ``evidence``."""
    fault_count, row_count = training.agg(count_if("is_fault"), count("*")).first()
    if fault_count in (0, row_count):
        return lit((fault_count + 1) / (row_count + 2))
    label = col("is_fault").cast("double").alias("label")
    examples = training.select(array_to_vector("evidence").alias("features"), label)
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(examples)
    weights = typed_literal(
        model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist(), "array<double>"
    )
    log_odds = dot(col("evidence"), weights) + round(model.intercept, _WEIGHT_DECIMALS)
    return F.round(1 / (1 + exp(-log_odds)), PREDICTION_DECIMALS)


def score_reviewed_hours(
    events: DataFrame,
    reviews: DataFrame,
    training_end: datetime,
    max_temperature_change: float = MAX_TEMPERATURE_CHANGE,
) -> DataFrame:
    """Train on the labelled hours before ``training_end``, and return labels and fault probabilities for the rest."""
    labelled = materialize(
        with_fault_features(
            get_latest_fault_labels(reviews),
            compute_own_features(events, max_temperature_change),
        )
    )
    is_training = col("event_hour") < at(training_end)
    probability = fit_fault_probability(labelled.filter(is_training))
    return labelled.filter(~is_training).select(
        *HOUR_KEY, "is_fault", probability.alias("fault_probability")
    )
