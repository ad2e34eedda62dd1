"""Slowly changing dimensions (SCD Type 2): one row per entity version, valid from one snapshot to a later one."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from wattloom.functions.identifiers import key_text, surrogate_key
from wattloom.functions.times import at
from wattloom.operators.merge import union_by_name, anti_join


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    run_at: datetime,
) -> DataFrame:
    """Merge ``snapshot``, which has one row per ``key``, into ``history`` as of ``run_at``.

    Open versions whose ``tracked_columns`` differ from the snapshot are closed, and snapshot rows
    that match no open version become new versions. Changes to other columns never create a version,
    and entities missing from the snapshot are unchanged. Applying a snapshot is idempotent.

    ``history`` has the columns of ``snapshot`` plus ``scd_id``, ``updated_at``, ``valid_from`` and ``valid_to``.
    """
    run_time = at(run_at)
    snapshot = snapshot.filter(col(key).isNotNull())
    is_open = col("valid_to").isNull()
    open_versions = history.filter(is_open)

    states = snapshot.select(key, struct(*tracked_columns).alias("_state"))
    has_changed = col("_state") != struct(*tracked_columns)
    updated_versions = open_versions.join(states, key, "left").withColumn(
        "valid_to", when(has_changed, run_time)
    )

    # Including the predecessor's id keeps version ids unique even if a run time is reused.
    predecessors = open_versions.groupBy(key).agg(F.max("scd_id").alias("_predecessor"))
    version_id = surrogate_key(
        col(key).cast("string"), key_text(run_time), col("_predecessor")
    )
    new_versions = (
        anti_join(snapshot, open_versions, [key, *tracked_columns])
        .join(predecessors, key, "left")
        .withColumns(
            {"scd_id": version_id, "updated_at": run_time, "valid_from": run_time}
        )
    )
    return union_by_name(
        [history.filter(~is_open), updated_versions, new_versions]
    ).select(*history.columns)
