"""Streaming alerts for devices with a high ratio of null measurements."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.cleaning import any_null
from wattloom.functions.times import DAY, HOUR, to_utc_date, floor_time
from wattloom.operators.filters import filter_not_null
from wattloom.quality.suite import MAX_NULL_RATIO
from wattloom.sources.scratch import materialized
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import start

WINDOW_DURATION = DAY
SLIDE_DURATION = 6 * HOUR

_WINDOW_KEY = ("device_id", "period_start")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEY).agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("null_rows").alias("null_rows")
    )


def _with_period_date(df: DataFrame) -> DataFrame:
    return df.withColumn("period_date", to_utc_date(col("period_start")))


def count_rows_by_window(readings: DataFrame) -> DataFrame:
    """Count total rows and rows with a null measurement per device and sliding window, pre-aggregating by slide."""
    has_null_measurement = any_null(col("energy_consumption"), col("temperature"))
    slide_start = col("step")
    return _sum_counts(
        filter_not_null(readings, "device_id", "timestamp")
        .groupBy(
            "device_id", floor_time(col("timestamp"), SLIDE_DURATION).alias("step")
        )
        .agg(
            count("*").alias("raw_rows"),
            count_if(has_null_measurement).alias("null_rows"),
        )
        .withColumn(
            "period_start",
            explode(
                array(
                    *[
                        slide_start - SLIDE_DURATION * n
                        for n in range(WINDOW_DURATION // SLIDE_DURATION)
                    ]
                )
            ),
        )
    )


def start_null_ratio_alerts_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    *,
    min_rows: int = 20,
    max_null_ratio: float = MAX_NULL_RATIO,
) -> StreamingQuery:
    """Alert on each device and window with at least ``min_rows`` rows and a null ratio above ``max_null_ratio``.

    Rows are counted however late they arrive, so the counts are stored in a table rather than in Spark's state. Each
    batch appends its counts idempotently, and alerts are recomputed for the affected dates.
    """
    counts_table = warehouse.null_counts

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            _with_period_date(count_rows_by_window(batch_df)).withColumn(
                "stream_batch", lit(batch_id)
            )
        ) as counts:
            affected_dates = counts_table.partitions_of(counts)
            counts_table.append(
                counts_table.missing(
                    counts, _WINDOW_KEY, affected_dates, col("stream_batch") == batch_id
                )
            )
        totals = _sum_counts(counts_table.read(affected_dates)).withColumn(
            "null_ratio", col("null_rows") / col("raw_rows")
        )
        alerts = totals.filter(
            (col("raw_rows") >= min_rows) & (col("null_ratio") > max_null_ratio)
        )
        warehouse.null_ratio_alerts.replace_partitions(
            _with_period_date(alerts), affected_dates
        )

    return start(
        "null_ratio_alerts", readings, warehouse, process_batch, trigger_interval
    )
