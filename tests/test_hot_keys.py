"""Check that no task receives all rows of a hot key, using shuffle read metrics from Spark's event log."""

import json
import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from tests.skew import write_skewed_dataset
from wattloom.catalog import discover_queries
from wattloom.session import create_local_session

# Together, these queries cover every way the library groups, sorts, joins and writes large inputs.
QUERIES = [
    "stage_events",
    "building_energy_kpis",
    "latest_device_status",
    "status_change_history",
    "device_availability",
    "flapping_devices",
    "conflicting_copies",
    "shifted_event_times",
    "check_registry_references",
    "check_history_integrity",
    "missing_energy_estimates",
    "land_batch_files",
]

# Simulate a cluster workload: split inputs across many tasks and disable automatic broadcast joins.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "48k",
    "spark.sql.files.openCostInBytes": "8k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def run_logged(data_dir: Path, log_dir: Path) -> None:
    # As on a cluster, Python workers can't import the library from their working directory.
    os.chdir(log_dir)
    spark = create_local_session(
        8, settings=SPARK_CONF | {"spark.eventLog.dir": str(log_dir)}
    )
    for name in QUERIES:
        spark.sparkContext.setLocalProperty("query", name)
        discover_queries()[name](spark, str(data_dir)).write.format("noop").mode(
            "overwrite"
        ).save()
    spark.stop()


@pytest.fixture(scope="module")
def largest_task(data_root, tmp_path_factory) -> dict[str, float]:
    """Return each query's maximum shuffle records read by one task, as a fraction of a hot key's row count."""
    data_dir = tmp_path_factory.mktemp("skewed")
    log_dir = tmp_path_factory.mktemp("log")
    rows_per_hot_key = write_skewed_dataset(data_root / "sf0.001", data_dir)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_logged, data_dir, log_dir).result()

    query_by_stage, max_records_read = {}, Counter()
    (log_path,) = log_dir.glob("local-*")
    with log_path.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "query"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_records_read |= {query_by_stage[event["Stage ID"]]: records_read}
    return {
        name: records_read / rows_per_hot_key
        for name, records_read in max_records_read.items()
    }


@pytest.mark.parametrize("name", QUERIES)
def test_hot_keys_do_not_cause_shuffle_skew(largest_task, name):
    assert largest_task[name] < 0.6
