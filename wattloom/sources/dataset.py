"""A dataset is a folder with one Parquet file or folder per input table, such as ``meter_readings.parquet``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.times import at
from wattloom.operators.placement import read_with_small_splits
from wattloom.schemas import DATASET_TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``table_name`` with its explicit schema."""
    return spark.read.schema(DATASET_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter readings."""
    return read_table(spark, data_dir, "meter_readings")


def read_readings_to_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter readings in input splits small enough for a single task to sort and write."""
    return read_with_small_splits(
        spark, lambda session: read_readings(session, data_dir)
    )


def filter_loaded_by(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the readings ingested at or before ``cutoff``."""
    return readings.filter(col("ingested_at") <= at(cutoff))


def filter_loaded_after(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the readings ingested after ``cutoff``."""
    return readings.filter(col("ingested_at") > at(cutoff))


def split_by_load_time(
    readings: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``readings`` into disjoint batches by ingestion time. ``cutoffs`` must be in ascending order."""
    batches = []
    for cutoff in cutoffs:
        batches.append(filter_loaded_by(readings, cutoff))
        readings = filter_loaded_after(readings, cutoff)
    return [*batches, readings]
