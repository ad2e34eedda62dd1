"""Sample a corpus to target weights by allocating a token budget over a hierarchy such as domain, language, source.

Each node's capacity is its token count times the maximum number of epochs. A parent splits its budget among its
children by weight, and any excess over a child's capacity is redistributed to its siblings. The excess moves to the
parent's siblings only when all children are at capacity. Each leaf then fills its budget with a prefix of its
documents, which are reshuffled every epoch.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattloom.llm.documents import map_texts
from wattloom.sources.scratch import materialize

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` sets each node's weight relative to its siblings, keyed by full path or path suffix: ``("de",)``
    applies under every parent, and ``("news", "de")`` overrides it for one. Weights default to 1, and a weight of 0
    excludes the node. ``total_tokens`` is the target size and defaults to the corpus token count. The mixture is
    smaller if ``max_epochs`` passes over every leaf cannot reach the target.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or (self.total_tokens or 0) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and total_tokens can't be negative, and max_epochs must be at least 1"
            )


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_batch(texts: pa.Array) -> pa.Array:
        word_counts = []
        for encoded in texts.cast(pa.large_binary()).to_pylist():
            codes = np.frombuffer(b" " + encoded, np.uint8)
            is_whitespace = (codes == ord(" ")) | (
                codes - ord("\t") <= ord("\r") - ord("\t")
            )
            word_counts.append(np.count_nonzero(is_whitespace[:-1] > is_whitespace[1:]))
        return pa.array(word_counts, pa.int64())

    return map_texts(count_batch, text, "long")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    recipe: Recipe,
    *,
    tokens: Column | None = None,
    slices: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``docs`` according to ``recipe``, returning each row once per epoch in which it is selected.

    ``levels`` maps each hierarchy level, from the top down, to an expression for the document's node at that level.
    ``tokens`` is the per-document token count and defaults to the word count. The output adds one column per level,
    a zero-based ``epoch``, ``shuffle_key`` (the sort key within an epoch) and ``n_tokens``, replacing input columns
    with the same names. ``n_tokens`` can be below the full token count only for a leaf's last document; truncating
    there during tokenization meets every budget exactly.

    The shuffle key is split into ``slices`` ranges. Token totals per range identify where the budget runs out, and
    only that range is sorted, so even the largest leaf needs neither a full shuffle nor a large task.

    Null nodes are labelled "unknown". Null and empty texts have no tokens and are never selected; long texts are
    counted in full. Duplicate rows are treated as separate documents, and rows with equal or null ids are ordered by
    content. Empty input returns no rows.
    """
    path = array(
        *(coalesce(node.cast("string"), lit(UNKNOWN)) for node in levels.values())
    )
    n_tokens = (count_words(text_col) if tokens is None else tokens).cast("long")
    doc_hash = xxhash64(id_col, text_col)
    rows = docs.select(
        struct("*").alias("row"),
        path.alias("path"),
        doc_hash.alias("identity"),
        n_tokens.alias("tokens"),
    )
    rows = rows.filter("tokens > 0")

    doc_sizes = materialize(rows.drop("row"))
    budgets = allocate_leaf_budgets(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")),
        len(levels),
        recipe,
    )
    budgets = materialize(
        budgets.selectExpr(
            "path", "int(budget div tokens) AS last_epoch", "budget % tokens AS rest"
        )
    )

    def shuffle_key(epoch_col: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(recipe.seed), epoch_col, "identity"), 1)

    slice_in_last_epoch = floor(shuffle_key("last_epoch") * (slices / 2.0**63))
    cutoffs = materialize(
        _find_budget_cutoffs(
            doc_sizes.join(budgets, "path").withColumn("slice", slice_in_last_epoch)
        )
    )
    sliced_rows = rows.join(cutoffs, "path").withColumn("slice", slice_in_last_epoch)

    preceding_window = (
        Window.partitionBy("path")
        .orderBy(shuffle_key("last_epoch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_budget = col("rest") - coalesce(
        F.sum("tokens").over(preceding_window), lit(0)
    )
    cutoff_rows = sliced_rows.filter("slice = cut").withColumn(
        "last_tokens", least("tokens", remaining_budget)
    )
    other_rows = sliced_rows.filter("slice != cut").withColumn(
        "last_tokens", expr("if(slice < cut, tokens, 0)")
    )
    final_epoch = expr("if(last_tokens > 0, last_epoch, last_epoch - 1)")
    sampled = cutoff_rows.unionByName(other_rows).filter(final_epoch >= 0)
    sampled = sampled.withColumn("epoch", explode(sequence(lit(0), final_epoch)))

    added_cols = {name: col("path")[depth] for depth, name in enumerate(levels)} | {
        "epoch": col("epoch"),
        "shuffle_key": shuffle_key("epoch"),
        "n_tokens": expr("if(epoch < last_epoch, tokens, last_tokens)"),
    }
    input_cols = {
        name: col("row")[name]
        for name in docs.columns
        if name.lower() not in map(str.lower, added_cols)
    }
    return sampled.select(
        *(column.alias(name) for name, column in (input_cols | added_cols).items())
    )


def allocate_leaf_budgets(leaves: DataFrame, depth: int, recipe: Recipe) -> DataFrame:
    """Add an integer token budget to ``leaves`` (path, tokens), whose paths have ``depth`` elements.

    Leaves under a zero-weight node are excluded. Allocation runs entirely in Spark, so it scales to millions of leaves.
    """
    leaves = materialize(leaves)
    total_budget = (
        F.sum("tokens")
        if recipe.total_tokens is None
        else lit(recipe.total_tokens).cast("long")
    )
    budgets = leaves.agg(total_budget.alias("budget")).withColumn(
        "path", array().cast("array<string>")
    )
    for level in range(1, depth + 1):
        leaves = leaves.filter(_node_weight(recipe, level) > 0)
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(
            F.sum("tokens").alias("tokens")
        )
        nodes = nodes.select(
            "*",
            F.slice("path", 1, level - 1).alias("parent"),
            (col("tokens") * recipe.max_epochs).alias("supply"),
            _node_weight(recipe, level).alias("weight"),
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(
                budgets.selectExpr("path AS parent", "budget AS shared"), "parent"
            )
        )
    return budgets.select("path", "tokens", "budget")


def _node_weight(recipe: Recipe, level: int) -> Column:
    """Return the weight of the node identified by the first ``level`` elements of ``path``."""
    lookups = []
    for length in range(level, 0, -1):
        pairs = [
            (list(key), float(weight))
            for key, weight in recipe.weights.items()
            if len(key) == length
        ]
        if pairs:
            weights_by_suffix = create_map(
                *(lit(value) for pair in pairs for value in pair)
            )
            lookups.append(
                weights_by_suffix[F.slice("path", level - length + 1, length)]
            )
    return coalesce(*lookups, lit(1.0))


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by water-filling.

    Nodes that cannot fill their share are capped at capacity, in ascending order of capacity per unit of weight.
    The others split the remaining budget by weight.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_window = sibling_window.orderBy(col("supply") / col("weight"), "path")
    running_window = capacity_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = (
        col("shared") - F.sum("supply").over(running_window) + col("supply")
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    nodes = nodes.withColumn(
        "short", col("supply") * remaining_weight <= remaining_budget * col("weight")
    )

    nodes = nodes.withColumn(
        "weight_so_far", F.sum(expr("if(short, 0, weight)")).over(running_window)
    )
    uncapped_budget = col("shared") - F.sum(expr("if(short, supply, 0)")).over(
        sibling_window
    )
    # Round the running total rather than each share so that no tokens are lost to rounding.
    running_total = F.round(
        uncapped_budget
        * try_divide("weight_so_far", F.max("weight_so_far").over(sibling_window))
    ).cast("long")
    share = col("handed_out") - lag("handed_out", default=0).over(capacity_window)
    budget = when(col("short"), col("supply")).otherwise(least("supply", share))
    return nodes.withColumn("handed_out", running_total).withColumn("budget", budget)


def _find_budget_cutoffs(sliced_rows: DataFrame) -> DataFrame:
    """Find the last-epoch slice where each leaf's budget runs out, and the budget left for that slice (``rest``)."""
    slice_totals = sliced_rows.groupBy("path", "last_epoch", "rest", "slice").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("slice")
    ) - col("tokens")
    cutoffs = slice_totals.withColumn("rest", col("rest") - preceding_tokens).filter(
        "rest >= 0 AND rest < tokens"
    )
    return cutoffs.selectExpr("path", "last_epoch", "slice AS cut", "rest")
