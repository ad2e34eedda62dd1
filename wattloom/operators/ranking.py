"""Top-N rows per group.

Spark plans a filtered ``row_number`` with a limit on both sides of the shuffle, so every map task
sends at most N rows per group, regardless of the group's size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    row_number,
    struct,
)
from pyspark.sql.types import TimestampNTZType

from wattloom.functions.times import EPOCH, at

GREATEST, SMALLEST = "greatest", "smallest"

# Sort columns in priority order, each mapped to which value ranks first. Nulls always sort last.
Precedence = Mapping[str, str]


def to_sort_orders(precedence: Precedence) -> list[Column]:
    """Convert ``precedence`` to sort expressions."""
    return [
        (desc_nulls_last if order == GREATEST else asc_nulls_last)(name)
        for name, order in precedence.items()
    ]


def to_min_sort_key(rows: DataFrame, precedence: Precedence) -> Column:
    """Convert ``precedence`` to a sort key that is smallest for the top row, since streams can aggregate but not rank.

    Columns ranked by ``GREATEST`` must be numeric or timestamps.
    """

    def to_ascending(name: str) -> Column:
        if precedence[name] == SMALLEST:
            return col(name)
        return (
            at(EPOCH) - col(name)
            if rows.schema[name].dataType == TimestampNTZType()
            else -col(name)
        )

    return struct(
        *[struct(isnull(name), to_ascending(name)).alias(name) for name in precedence]
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    precedence: Precedence,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    ranked = rows.withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy(*keys).orderBy(*to_sort_orders(precedence))
        ),
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], precedence: Precedence
) -> DataFrame:
    """Return the top row of each group. Null keys form their own groups."""
    return top_per_key(rows, keys, precedence, 1, "_rank").drop("_rank")
