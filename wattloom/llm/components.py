"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wattloom.sources.scratch import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row (node, component) per node of the undirected ``edges`` (a, b). Component ids are arbitrary.

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash. This is expected
    to remove a constant fraction of the nodes, so even a long chain converges in O(log n) iterations. Neighbourhoods
    are only reduced by partial aggregation, and each iteration is materialized to shared storage, so neither skew
    from high-degree nodes nor executor loss stalls the job.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(edges.select("a", "b")))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                stack.enter_context(
                    materialized(_assign_components(edges, seed=len(mappings)))
                )
            )
            edges = stack.enter_context(
                materialized(_contract_edges(edges, mappings[-1]))
            )
        components = mappings.pop()
        for mapping in reversed(mappings):
            next_mapping = components.toDF("component", "destination")
            components = mapping.join(next_mapping, "component", "left").select(
                "node", coalesce("destination", "component").alias("component")
            )
        return materialize(components)


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), c).alias("draw"), col(c).alias("node"))
            for c in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.draw").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    cross_edges = relabelled.filter(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
