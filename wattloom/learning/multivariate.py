"""Unsupervised multivariate anomaly detection for device-hours across the fleet.

Normal behaviour is modelled as a Gaussian over device and neighbour features, and the score is the
Mahalanobis distance. This accounts for correlations: a warm hour is normal if the whole building is warm.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, sqrt, struct

from wattloom.learning.accuracy import PREDICTION_DECIMALS
from wattloom.learning.features import (
    HOUR_KEY,
    MAX_TEMPERATURE_CHANGE,
    NEIGHBOUR_FEATURES,
    OWN_FEATURES,
    compute_own_features,
    with_neighbour_features,
)
from wattloom.sources.scratch import materialize

FEATURES = (*OWN_FEATURES, *NEIGHBOUR_FEATURES)

# Squared and added to the covariance diagonal, so that a constant feature can't produce infinite scores.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class NormalBehaviour:
    """The mean vector and precision (inverse covariance) matrix of the features."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame) -> "NormalBehaviour":
        """Estimate the mean and precision in a single aggregation over ``features``."""
        size = len(FEATURES)
        pairs = list(combinations_with_replacement(range(size), 2))
        products = [
            avg(col(FEATURES[row]) * col(FEATURES[column])) for row, column in pairs
        ]
        moments = [
            value or 0.0
            for value in features.agg(*map(avg, FEATURES), *products).first()
        ]
        mean = np.array(moments[:size])
        covariance = np.zeros((size, size))
        for (row, column), product in zip(pairs, moments[size:]):
            covariance[row, column] = covariance[column, row] = (
                product - mean[row] * mean[column]
            )
        return cls(mean, np.linalg.inv(covariance + np.eye(size) * _MIN_SPREAD**2))

    def with_scores(self, features: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``main_factor``, the feature that contributes most to the score."""
        centred = [col(name) - mean for name, mean in zip(FEATURES, self.mean.tolist())]
        contributions = {
            f"{name}_part": deviation
            * sum(other * weight for other, weight in zip(centred, weights))
            for name, deviation, weights in zip(
                FEATURES, centred, self.precision.tolist()
            )
        }

        def label_contribution(contribution_col: str, name: str) -> Column:
            return struct(
                col(contribution_col).alias("part"), lit(name).alias("feature")
            )

        return features.withColumns(contributions).select(
            *features.columns,
            sqrt(greatest(sum(map(col, contributions)), lit(0.0))).alias(
                "anomaly_score"
            ),
            greatest(*map(label_contribution, contributions, FEATURES))[
                "feature"
            ].alias("main_factor"),
        )


def detect_multivariate_anomalies(
    events: DataFrame,
    threshold: float = 6.0,
    refits: int = 2,
    max_temperature_change: float = MAX_TEMPERATURE_CHANGE,
) -> DataFrame:
    """Score every device-hour, and flag those with a Mahalanobis distance of at least ``threshold``.

    The model is refitted without the flagged hours, so that anomalies don't inflate the covariance.
    """
    features = materialize(
        with_neighbour_features(compute_own_features(events, max_temperature_change))
    )
    score = col("anomaly_score")
    model = NormalBehaviour.fit(features)
    for _ in range(refits):
        model = NormalBehaviour.fit(
            model.with_scores(features).filter(score < threshold)
        )
    return model.with_scores(features).select(
        "building_id",
        *HOUR_KEY,
        F.round(score, PREDICTION_DECIMALS).alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        "main_factor",
    )
