"""Range partitioning that keeps each partition small enough to sort in memory.

Spark sizes tasks by compressed bytes, and readings are forty times smaller on disk than in memory. Here tasks are
sized by row count instead. Range partitioning also co-locates similar rows, so shuffles are smaller than with hashing.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from wattloom.operators.ranking import Precedence, first_per_key
from wattloom.session import clone_session

# Sorting this many readings takes about 150 MB.
ROWS_PER_TASK = 500_000

# Aggregating takes less memory than sorting, so an aggregation-only task can handle this many times the rows.
_AGGREGATE_TO_SORT_RATIO = 4

# Maximum number of output files per task, to avoid writing small files.
FILES_PER_TASK = 50

# Expected sample count of a key at the hot key threshold. A key sampled at least half as often is treated as hot.
_HOT_KEY_SAMPLE_HITS = 50


def range_partition(
    rows: DataFrame, order: Sequence[Column | str], size: int
) -> DataFrame:
    """Range-partition about ``size`` ``rows`` by ``order``. For small inputs Spark chooses the partition count."""
    if size <= ROWS_PER_TASK:
        return rows.repartitionByRange(*order)
    num_partitions = max(
        ceil(size / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartitionByRange(num_partitions, *order)


def in_even_ranges(
    rows: DataFrame, order: Sequence[Column | str], size: int
) -> DataFrame:
    """Like :func:`range_partition`, but rows with equal ``order`` values may be spread across partitions."""
    # Salt with the source partition id to split hot keys. Unlike a row number, it is stable across task retries.
    return range_partition(
        rows.withColumn("_task", spark_partition_id()), [*order, "_task"], size
    ).drop("_task")


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with enough input splits for the row count.

    Split size is a session setting, so large inputs are read in a cloned session that overrides it.
    """
    rows = read(spark)
    num_partitions = ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows
    return read(
        clone_session(spark, {"spark.sql.files.minPartitionNum": str(num_partitions)})
    )


def read_for_aggregation(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` in a session with enough shuffle partitions to aggregate the rows in memory."""
    rows = read(spark)
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = ceil(rows.count() / (_AGGREGATE_TO_SORT_RATIO * ROWS_PER_TASK))
    if num_partitions <= int(spark.conf.get(conf_key)):
        return rows
    return read(clone_session(spark, {conf_key: str(num_partitions)}))


def can_write_without_shuffle(
    rows: DataFrame, partition_by: Sequence[Column | str]
) -> bool:
    """Check that the tasks reading ``rows`` can sort in memory and write by ``partition_by`` without small files.

    Returns False for inputs that fit in one task, which are cheap to shuffle and produce fewer files that way.
    """
    file_stats = rows.groupBy(
        spark_partition_id().alias("_task"), *partition_by
    ).count()
    task_stats = file_stats.groupBy("_task").agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )
    total_rows = F.sum("rows")
    fits_in_memory = F.max("rows") <= 2 * ROWS_PER_TASK
    avoids_small_files = total_rows * FILES_PER_TASK >= F.sum("files") * ROWS_PER_TASK
    return bool(
        task_stats.agg(
            (total_rows > ROWS_PER_TASK) & fits_in_memory & avoids_small_files
        ).first()[0]
    )


def repartition_for_ranking(
    rows: DataFrame, keys: Sequence[Column | str], precedence: Precedence
) -> DataFrame:
    """Range-partition ``rows`` by ``keys`` so selecting each key's top row by ``precedence`` needs no further shuffle.

    Hot keys, with 1% of all rows or 10% of a task's, are first reduced to their top row. They are found by sampling,
    which only affects where their rows are ranked. ``rows`` is read several times, so it should be materialized.
    """
    row_count = rows.count()
    key_hash = xxhash64(*keys)
    hot_key_threshold = min(row_count // 100, ROWS_PER_TASK // 10)
    if hot_key_threshold > _HOT_KEY_SAMPLE_HITS:
        sample_counts = (
            rows.sample(_HOT_KEY_SAMPLE_HITS / hot_key_threshold, seed=0)
            .groupBy(key_hash)
            .count()
        )
        if hot_hashes := [
            key
            for key, _ in sample_counts.filter(
                col("count") >= _HOT_KEY_SAMPLE_HITS // 2
            ).collect()
        ]:
            is_hot_key = key_hash.isin(hot_hashes)
            rows = rows.filter(~is_hot_key).unionByName(
                first_per_key(rows.filter(is_hot_key), keys, precedence)
            )
    return range_partition(rows, keys, row_count)
