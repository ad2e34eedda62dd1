"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def create_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for a single machine. On a cluster, use the session configured by spark-submit."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Many query plans have subplans in common, so cache and share their generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Readings compress to a few bytes each, so even a small file is worth splitting.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("wattloom")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` within the same application, overriding ``settings``. The original session is not modified."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    Every step runs to completion even if another fails; the first exception in submission order is then raised.
    """
    inherit_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(inherit_local_properties(step)) for step in steps]
    return [future.result() for future in futures]
