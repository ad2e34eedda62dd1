"""Streaming query that maintains a table of each device's current status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct
from pyspark.sql.streaming import StreamingQuery

from wattloom.models.events import to_events
from wattloom.models.status import LATEST_READING_PRECEDENCE, to_states
from wattloom.operators.ranking import to_min_sort_key
from wattloom.schemas import READING_COLUMNS
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.runner import start


def start_status_stream(
    readings: DataFrame, warehouse: Warehouse, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Track each device's latest reading in the state store and upsert statuses for the devices in each micro-batch.

    State is one row per device and never expires. The latest reading is selected independently of arrival order.
    """
    latest_reading = min_by(
        struct(*READING_COLUMNS), to_min_sort_key(readings, LATEST_READING_PRECEDENCE)
    )
    latest_per_device = (
        readings.groupBy("device_id")
        .agg(latest_reading.alias("reading"))
        .select("reading.*")
    )

    def upsert_batch(states: DataFrame, _: int) -> None:
        warehouse.live_status.upsert(states, ["device_id"])

    return start(
        "status",
        to_states(to_events(latest_per_device)),
        warehouse,
        upsert_batch,
        trigger_interval,
        output_mode="update",
    )
