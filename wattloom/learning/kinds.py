"""Classification of device kinds from daily load shapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    hour,
    isnotnull,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from wattloom.functions.vectors import mean_vector, squared_distance
from wattloom.learning.shapes import HOURS_PER_DAY, mean_by_hour, normalize_by_mean
from wattloom.operators.filters import filter_not_null
from wattloom.operators.merge import union_by_name
from wattloom.operators.neighbours import assign_cells
from wattloom.sources.scratch import materialize


def predict_kinds(
    events: DataFrame, registry: DataFrame, min_events: int = 192, cell_size: int = 32
) -> DataFrame:
    """Return the registered and predicted kind of every device with at least ``min_events`` usable events.

    Uses nearest-centroid classification on load shapes. A device's own shape is excluded from its registered
    kind's centroid, so predictions are leave-one-out and can be used to audit the registered label.

    Kinds are entered manually, so their cardinality is unbounded. The centroids are indexed in a forest, and a device
    is compared only with those in its cells. The search is exhaustive if there are at most ``cell_size`` kinds.
    """
    energy = "energy_consumption_kwh"
    shape = col("shape")
    registered = col("registered_kind")
    # Fill hours in which the device never reported with the normalized mean, 1.0.
    filled = transform(
        normalize_by_mean(col("levels")), lambda level: coalesce(level, lit(1.0))
    )
    devices = materialize(
        filter_not_null(events, "device_id", "event_timestamp", energy)
        .withColumn("hour_of_day", hour("event_timestamp"))
        .groupBy("device_id")
        .agg(
            mean_by_hour("hour_of_day", energy).alias("levels"),
            count("*").alias("events"),
        )
        .filter(col("events") >= min_events)
        .join(registry, "device_id", "left")
        .select(
            "device_id",
            col("device_kind").alias("registered_kind"),
            filled.alias("shape"),
        )
    )
    centroids = (
        filter_not_null(devices, "registered_kind")
        .groupBy(registered.alias("id"))
        .agg(
            mean_vector(shape, HOURS_PER_DAY).alias("vector"),
            count("*").alias("devices"),
        )
    )
    query_vectors = devices.select(
        col("device_id").alias("id"), shape.alias("vector"), registered
    )
    assignments = assign_cells(
        union_by_name([materialize(centroids), query_vectors]).withColumn(
            "is_member", isnotnull("devices")
        ),
        cell_size,
    )
    centroid_list = collect_list(struct("id", "vector", "devices")).alias("kinds")
    cells = materialize(
        assignments.filter("is_member").groupBy("cell").agg(centroid_list)
    )

    def score_candidate(kind: Column) -> Column:
        # Leave-one-out correction: removing one of n members scales its distance to the centroid by n / (n - 1).
        correction = when(
            kind.id == registered, try_divide(kind.devices, kind.devices - 1)
        ).otherwise(1.0)
        distance = sqrt(squared_distance(col("vector"), kind.vector)) * correction
        return when(
            correction.isNotNull(),
            struct(distance.alias("distance"), kind.id.alias("kind")),
        )

    return (
        assignments.filter("NOT is_member")
        .join(cells, "cell", "left")
        .groupBy(col("id").alias("device_id"), registered)
        .agg(
            F.min(array_min(transform("kinds", score_candidate))).kind.alias(
                "predicted_kind"
            )
        )
    )
