"""Daily load shapes, with clustering and similarity search over them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    forall,
    transform,
    try_divide,
    when,
)

from wattloom.functions.vectors import let, array_mean
from wattloom.models.rollups import DEVICE_HOUR_KEY
from wattloom.operators.clustering import k_means
from wattloom.operators.filters import filter_not_null
from wattloom.operators.neighbours import CELL_SIZE, nearest_neighbours

HOURS_PER_DAY = 24
_NOON = 12


def mean_by_hour(hour_col: str, value_col: str) -> Column:
    """Aggregate ``value_col`` into an array of means by hour of day, with null for hours without data."""
    return array(
        *[
            avg(when(col(hour_col) == hour, col(value_col)))
            for hour in range(HOURS_PER_DAY)
        ]
    )


def normalize_by_mean(values: Column) -> Column:
    """Divide ``values`` by the mean of its non-null elements. All elements become null if the mean is zero."""
    non_null = array_compact(values)
    return let(
        array_mean(non_null),
        lambda mean: transform(values, lambda value: try_divide(value, mean)),
    )


def load_shapes(hourly: DataFrame) -> DataFrame:
    """Compute each device's ``shape``: its mean energy by hour of day, normalized by the mean of those 24 values.

    Devices that are missing an hour of the day or use no energy are excluded.
    """
    return (
        filter_not_null(hourly, *DEVICE_HOUR_KEY)
        .withColumn("hour_of_day", F.hour("event_hour"))
        .groupBy("device_id")
        .agg(mean_by_hour("hour_of_day", "avg_energy_kwh").alias("levels"))
        .select("device_id", normalize_by_mean(col("levels")).alias("shape"))
        .filter(forall("shape", lambda value: value.isNotNull()))
    )


def cluster_load_shapes(hourly: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster devices by load shape with k-means. Clusters are at least as compact as grouping by sorted noon load."""
    return k_means(load_shapes(hourly), "device_id", "shape", num_clusters, axis=_NOON)


def find_similar_devices(
    hourly: DataFrame, num_neighbours: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each device's ``num_neighbours`` approximate nearest neighbours by load shape across the fleet.

    Devices are compared exactly within overlapping cells of ``cell_size``; larger cells are slower but more accurate.
    """
    neighbours = nearest_neighbours(
        load_shapes(hourly), "device_id", "shape", num_neighbours, cell_size
    )
    return neighbours.withColumnRenamed("peer", "peer_device_id")
