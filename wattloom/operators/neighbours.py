"""Approximate nearest neighbours of every point, using a forest of random projection trees.

Each tree recursively splits the points two to four ways at quantiles of their projection onto a line
through two of them, until its cells hold about ``cell_size`` points. Splitting at quantiles keeps
cells balanced even when a third of all points are identical. An exact search runs within each
cell, and the nearest candidates across all trees are kept, so the cost is O(n log n).
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    size,
    xxhash64,
)

from wattloom.functions.vectors import difference, dot
from wattloom.operators.ranking import SMALLEST, top_per_key
from wattloom.sources.scratch import materialize

CELL_SIZE = 512
_MAX_SPLITS = 4

# Scales a 64-bit hash to a jitter that breaks ties between identical points without reordering others.
_JITTER_SCALE = 1e-9 / 2**63


def _plan_splits(num_points: int, cell_size: int) -> list[int]:
    """Return the fanout of each tree level."""
    fanouts = []
    while num_points > cell_size:
        fanouts.append(min(_MAX_SPLITS, math.ceil(num_points / cell_size)))
        num_points = math.ceil(num_points / fanouts[-1])
    return fanouts


def _split_cells(assignments: DataFrame, fanout: int) -> DataFrame:
    point_hash = xxhash64("cell", "id")
    direction = difference(min_by("vector", point_hash), max_by("vector", point_hash))
    directions = materialize(
        assignments.where("is_member").groupBy("cell").agg(direction.alias("direction"))
    )
    projection = dot(col("vector"), col("direction")) + point_hash * _JITTER_SCALE
    projected = assignments.join(directions, "cell").withColumn("position", projection)
    quantiles = percentile_approx("position", [i / fanout for i in range(1, fanout)])
    splits = materialize(
        projected.where("is_member").groupBy("cell").agg(quantiles.alias("cuts"))
    )
    child_cell = xxhash64(
        "cell", size(F.filter("cuts", lambda split: split < col("position")))
    )
    return materialize(
        projected.join(splits, "cell")
        .withColumn("cell", child_cell)
        .select(*assignments.columns)
    )


def assign_cells(points: DataFrame, cell_size: int) -> DataFrame:
    """Assign the materialized ``points`` (id, vector, is_member) to a ``cell``, with one row per point and tree.

    The trees are built from the members, with at most about ``cell_size`` per cell. Other points are only routed to
    their cells, which are likely to contain their nearest members.
    """
    fanouts = _plan_splits(points.where("is_member").count(), cell_size)
    # Every level can separate true neighbours, so deeper forests get more trees.
    num_trees = 3 + 2 * len(fanouts) if fanouts else 1
    assignments = points.withColumn("cell", explode(sequence(lit(1), lit(num_trees))))
    for fanout in fanouts:
        assignments = _split_cells(assignments, fanout)
    return assignments


def nearest_neighbours(
    points: DataFrame, key: str, vector_col: str, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per point: ``key``, ``peer_rank``, ``peer`` and exact ``distance``.

    The result is exact for up to ``cell_size`` points.
    """
    if cell_size < 4 * (k + 1):
        raise ValueError(
            f"cells of {cell_size} points are too small to find {k} neighbours in"
        )
    members = points.select(
        col(key).alias("id"),
        col(vector_col).alias("vector"),
        lit(True).alias("is_member"),
    )
    assignments = assign_cells(materialize(members), cell_size)

    def find_nearest_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
        ids = cell["id"].to_numpy()
        vectors = np.stack(cell["vector"])
        centred = vectors - vectors.mean(axis=0)
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        num_peers = min(k, len(ids) - 1)
        peer_indices = np.argpartition(distance_scores, num_peers, axis=1)[
            :, :num_peers
        ].ravel()
        query_indices = np.repeat(np.arange(len(ids)), num_peers)
        distances = np.linalg.norm(
            vectors[query_indices] - vectors[peer_indices], axis=1
        )
        return pd.DataFrame(
            {"id": ids[query_indices], "peer": ids[peer_indices], "distance": distances}
        )

    id_type = members.schema["id"].dataType.simpleString()
    pairs = assignments.groupBy("cell").applyInPandas(
        find_nearest_in_cell, f"id {id_type}, peer {id_type}, distance double"
    )
    candidates = (
        pairs.repartition("id")
        .groupBy("id", "peer")
        .agg(F.min("distance").alias("distance"))
    )
    nearest = top_per_key(
        candidates, ["id"], {"distance": SMALLEST, "peer": SMALLEST}, k, "peer_rank"
    )
    return nearest.select(col("id").alias(key), "peer_rank", "peer", "distance")
