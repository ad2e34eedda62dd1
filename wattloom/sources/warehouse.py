"""Warehouse layout: the path, partition column and sort order of each table."""

from collections.abc import Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.identifiers import event_key
from wattloom.functions.times import at, to_utc_date, to_naive_utc
from wattloom.sources import files
from wattloom.sources.partitions import Partition
from wattloom.sources.scratch import create_scratch_folder
from wattloom.sources.table import Table

_DEVICE_ORDER = ("building_id", "device_id")
_EVENT_ORDER = (*_DEVICE_ORDER, "status_normalized")


class Warehouse:
    """The tables under ``root``, with one directory per layer.

    Each layer maps to the database ``<name>_<layer>`` in the Spark catalog. ``name`` defaults to the last saved name,
    falling back to one derived from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = (
            self._remembered_name(name)
            or f"wattloom_{sha256(self.root.encode()).hexdigest()[:12]}"
        )

        self.raw = self.table("raw/readings", "event_date", *_DEVICE_ORDER, "status")
        self.quarantine = self.table(
            "raw/quarantine", "upload_date", "file_name", "line_no"
        )
        self.future_readings = self.table(
            "raw/future_readings", "load_date", *_DEVICE_ORDER
        )
        self.finished_files = self.table("raw/finished_files", "run_date", "file_name")

        surrogate_key = event_key("event_timestamp")
        self.events = self.table(
            "staging/events", "event_date", *_EVENT_ORDER, event_sk=surrogate_key
        )
        self.event_changes = self.table(
            "staging/event_changes", "run_date", "device_id", "event_timestamp"
        )
        self.events_by_id = self.table(
            "staging/events_by_id", "event_date", *_EVENT_ORDER, event_sk=surrogate_key
        )

        self.hourly = self.table(
            "intermediate/device_hourly_energy",
            "event_date",
            *_DEVICE_ORDER,
            "event_hour",
        )
        self.daily_moments = self.table(
            "intermediate/device_daily_moments", "event_date", *_DEVICE_ORDER
        )
        self.daily_states = self.table(
            "intermediate/device_daily_states", "event_date", "device_id"
        )
        self.daily_sketches = self.table(
            "intermediate/building_daily_sketches", "event_date", "building_id"
        )

        self.kpis = self.table("mart/building_energy_kpis", "event_date", "building_id")
        self.anomalies = self.table(
            "mart/energy_anomalies", "event_date", *_DEVICE_ORDER, "event_hour"
        )

        self.status_history = self.table(
            "snapshots/device_status", "closed_month", "device_id", "valid_from"
        )
        self.status_changes = self.table(
            "snapshots/device_status_changes", "closed_month", "device_id", "valid_from"
        )

        self.check_findings = self.table("operations/check_findings", "event_date")
        self.check_results = self.table("operations/check_results", "run_date")
        self.run_log = self.table("operations/run_log", "run_date")
        self.night_totals = self.table("operations/night_totals", "run_date")
        self.alerts = self.table("operations/alerts", "run_date")

        self.live_status = self.table(
            "live/device_status", "status_normalized", "device_id"
        )
        self.fixed_baselines = self.table(
            "live/fixed_baselines", "valid_from", *_DEVICE_ORDER
        )
        self.watched_events = self.table(
            "live/watched_events", "event_date", *_DEVICE_ORDER
        )
        self.anomaly_alerts = self.table(
            "live/anomaly_alerts", "event_date", *_DEVICE_ORDER, "event_hour"
        )
        self.null_counts = self.table(
            "live/null_counts", "period_date", "device_id", "period_start"
        )
        self.null_ratio_alerts = self.table(
            "live/null_ratio_alerts", "period_date", "device_id", "period_start"
        )
        self.sessions = self.table(
            "live/reporting_sessions", "end_week", "device_id", "session_start"
        )
        self.last_reports = self.table("live/last_reports", "report_year", "device_id")
        self.silence_alerts = self.table(
            "live/silence_alerts", "return_week", "device_id", "silent_since"
        )
        self.late_readings = self.table(
            "live/late_readings", "stream_batch", "device_id", "timestamp"
        )
        self.open_readings = self.table(
            "live/open_readings", "event_date", "device_id", "timestamp"
        )
        self.closed_hours = self.table(
            "live/closed_hours", "event_date", *_DEVICE_ORDER, "event_hour"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, partition_by: str, *order_by: str, **generated: Column
    ) -> Table:
        """Return the table at ``name``, given as ``layer/table``."""
        return Table(self.spark, self.folder(name), partition_by, order_by, generated)

    def stored_tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by names like ``mart_energy_anomalies``."""
        tables = [
            table
            for table in vars(self).values()
            if isinstance(table, Table) and table.exists()
        ]
        return {self.place_of(table).replace("/", "_"): table for table in tables}

    def place_of(self, table: Table) -> str:
        """Return the path of ``table`` relative to the warehouse root, as ``layer/table``."""
        return table.path.removeprefix(f"{self.root}/")

    def catalog_name(self, relative_path: str) -> str:
        """Return the qualified catalog name of the published relation ``layer/table``."""
        return f"{self.name}_{relative_path.replace('/', '.')}"

    def _remembered_name(self, name: str | None) -> str | None:
        if name is None:
            return files.read_metadata(self.spark, self.folder("name.json"))
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"{name!r} can't be part of a database's name")
        files.write_metadata(self.spark, self.folder("name.json"), name)
        return name


def _get_run_partitions(run_at: datetime) -> list[Partition]:
    return [to_naive_utc(run_at).date().isoformat()]


def append_run_log(
    table: Table, df: DataFrame, run_at: datetime, keys: Sequence[str] = ()
) -> None:
    """Append ``df`` to a log table with ``run_at`` and ``run_date``. Retries skip keys the run already logged."""
    log_df = df.withColumns({"run_at": at(run_at), "run_date": to_utc_date(at(run_at))})
    table.append(
        table.missing(
            log_df,
            ["run_at", *keys],
            _get_run_partitions(run_at),
            col("run_at") == at(run_at),
        )
    )


def read_run_log(table: Table, run_at: datetime) -> DataFrame:
    """Read the rows that the run at ``run_at`` logged in ``table``."""
    return table.read(_get_run_partitions(run_at)).filter(col("run_at") == at(run_at))
