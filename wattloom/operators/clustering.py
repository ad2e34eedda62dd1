"""K-means whose result doesn't depend on how the points are partitioned.

MLlib initializes centroids by sampling partitions and doesn't accept initial centroids, so the same
data can cluster differently under another storage layout. Here randomness comes from key hashes. Several
initializations run in parallel, with one aggregation per iteration, and the lowest-cost result is kept.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    get,
    lit,
    log,
    max_by,
    percentile_approx,
    posexplode,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from wattloom.functions.vectors import typed_literal, mean_vector, squared_distance
from wattloom.sources.scratch import materialize

_SEEDED_STARTS = 3
_CONVERGENCE_TOLERANCE = 1e-4

Centroids = list[list[float]]


@dataclass(frozen=True)
class _LloydStep:
    """One iteration: input ``centres``, updated ``means`` and ``cost``, the sum of squared distances to ``centres``."""

    centres: Centroids
    means: Centroids
    cost: float

    @property
    def settled(self) -> bool:
        return (
            np.abs(np.subtract(self.means, self.centres)).max() < _CONVERGENCE_TOLERANCE
        )


def _nearest_centroid(vector: Column, centroids: Column) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centroid and its ``cluster`` index."""

    def to_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            squared_distance(vector, centroid).alias("squared"), index.alias("cluster")
        )

    return array_min(transform(centroids, to_candidate))


def _assign_clusters(
    points: DataFrame, vector: Column, runs: list[Centroids]
) -> DataFrame:
    """Return one row per point and run, with the run's index in ``start`` and its ``nearest`` centroid."""
    exploded_runs = posexplode(
        typed_literal(runs, "array<array<array<double>>>")
    ).alias("start", "centres")
    return points.select("*", exploded_runs).withColumn(
        "nearest", _nearest_centroid(vector, col("centres"))
    )


def _init_kmeans_plus_plus(
    points: DataFrame, key: str, vector: Column, k: int
) -> list[Centroids]:
    """Initialize runs with k-means++: sample each centroid weighted by squared distance to the nearest earlier one."""
    runs: list[Centroids] = [[] for _ in range(_SEEDED_STARTS)]
    for draw in range(k):
        uniform = (
            shiftrightunsigned(xxhash64(key, "start", lit(draw)), 12) + 0.5
        ) / 2.0**52
        sampling_key = struct(
            coalesce("nearest.squared", lit(1.0)) / -log(uniform), key
        )
        sampled = (
            _assign_clusters(points, vector, runs)
            .groupBy("start")
            .agg(max_by(vector, sampling_key))
        )
        for run_index, centroid in sampled.collect():
            runs[run_index].append(centroid)
    return [centroids for centroids in runs if centroids]


def _init_by_quantiles(
    points: DataFrame, vector: Column, num_dims: int, axis: int, k: int
) -> Centroids:
    """Initialize centroids as the means of quantile buckets along ``axis``."""
    splits = points.agg(
        percentile_approx(vector[axis], [n / k for n in range(1, k)], 100_000)
    ).scalar()
    bucket = size(F.filter("cuts", lambda split: split < vector[axis]))
    means = (
        points.withColumn("cuts", splits)
        .groupBy(bucket.alias("share"))
        .agg(mean_vector(vector, num_dims).alias("mean"))
    )
    return [row["mean"] for row in sorted(means.collect())]


def _run_lloyd_step(
    points: DataFrame, vector: Column, runs: list[Centroids]
) -> list[_LloydStep]:
    """Perform one iteration of Lloyd's algorithm for each of ``runs``."""
    cluster_stats = (
        _assign_clusters(points, vector, runs)
        .groupBy("start", "nearest.cluster")
        .agg(
            mean_vector(vector, len(runs[0][0])).alias("mean"),
            F.sum("nearest.squared").alias("cost"),
        )
        .collect()
    )
    steps = []
    for run_index, centroids in enumerate(runs):
        run_stats = {
            row.cluster: row for row in cluster_stats if row.start == run_index
        }
        means = [
            run_stats[i]["mean"] if i in run_stats else centroid
            for i, centroid in enumerate(centroids)
        ]
        steps.append(
            _LloydStep(centroids, means, sum(row.cost for row in run_stats.values()))
        )
    return steps


def k_means(
    points: DataFrame, key: str, vector_col: str, k: int, axis: int = 0
) -> DataFrame:
    """Cluster ``points`` and return each point's ``key``, ``cluster_id`` and ``distance`` from its cluster's mean.

    One run is initialized from quantile buckets along ``axis``, so the result is never worse than that baseline.
    Every run iterates until convergence, which is guaranteed because each iteration lowers its cost.
    """
    points = materialize(points.select(key, vector_col))
    vector = col(vector_col)
    best = _LloydStep([], [], 0.0)
    if active_runs := _init_kmeans_plus_plus(points, key, vector, k):
        active_runs.append(
            _init_by_quantiles(points, vector, len(active_runs[0][0]), axis, k)
        )
        converged: list[_LloydStep] = []
        while active_runs:
            steps = _run_lloyd_step(points, vector, active_runs)
            converged += [step for step in steps if step.settled]
            active_runs = [step.means for step in steps if not step.settled]
        min_cost = min(step.cost for step in converged)
        best = next(step for step in converged if step.cost <= min_cost * (1 + 1e-9))

    cluster = _nearest_centroid(
        vector, typed_literal(best.centres, "array<array<double>>")
    )["cluster"]
    cluster_mean = get(
        typed_literal(best.means, "array<array<double>>"), col("cluster_id")
    )
    distance = sqrt(squared_distance(vector, cluster_mean))
    return points.withColumn("cluster_id", cluster).select(
        key, "cluster_id", distance.alias("distance")
    )
