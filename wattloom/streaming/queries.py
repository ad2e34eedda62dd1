"""Run the streaming jobs against a dataset in a temporary warehouse.

The dataset is written to the source directory in chunks. The job stops after each chunk and restarts
from its checkpoint. Jobs that support out-of-order data receive the oldest chunk last.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom import defaults
from wattloom.functions.times import at
from wattloom.models.events import clean_events
from wattloom.models.rollups import hourly_energy
from wattloom.operators.merge import union_by_name
from wattloom.plans.build import read_events
from wattloom.sources.dataset import split_by_load_time, read_readings, read_table
from wattloom.sources.landing import land_lines
from wattloom.sources.scratch import COMPRESSION, ENCODING, create_scratch_folder
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.closed_hours import start_closed_hours_stream
from wattloom.streaming.null_ratio import start_null_ratio_alerts_stream
from wattloom.streaming.sessions import start_sessions_stream
from wattloom.streaming.silences import start_silence_alerts_stream, read_silence_alerts
from wattloom.streaming.status import start_status_stream

PARTS = 3


def _run_streaming_job(
    warehouse: Warehouse, data_dir: str, job: Callable[[str, Warehouse], StreamingQuery]
) -> Warehouse:
    """Run ``job`` on all landing files, split into two chunks by file name hash regardless of date."""
    spark = warehouse.spark
    lines = read_table(spark, data_dir, "landing_lines")
    landing_dir = create_scratch_folder(spark, "landing")
    in_first_chunk = F.hash("file_name") < 0
    for chunk in (lines.filter(in_first_chunk), lines.filter(~in_first_chunk)):
        land_lines(chunk, landing_dir)
        job(landing_dir, warehouse).awaitTermination()
    return warehouse
