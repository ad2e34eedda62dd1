"""Run the warehouse jobs and the built-in queries. The exit status is 1 if a data check failed."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.catalog import discover_queries
from wattloom.functions.times import to_naive_utc
from wattloom.models.events import LOOKBACK
from wattloom.models.views import publish_warehouse
from wattloom.plans import build, loading, nightly, snapshots
from wattloom.plans.attempts import Attempts
from wattloom.plans.compaction import compact
from wattloom.plans.purge import purge_future
from wattloom.quality.schedule import freshness_at
from wattloom.quality.suite import MAX_EVENT_AGE, run_suite
from wattloom.schemas import READING_SCHEMA
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.models import keep_kpis_current

_EXIT_CHECK_FAILED = 1


def _show(df: DataFrame) -> None:
    df.show(truncate=60)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load, merge, build, snapshot, check and report. Rerun with the same --run-at to resume."""
    warehouse = Warehouse(spark, args.warehouse)
    limits = nightly.Limits(args.lookback_days, args.max_age_hours, args.skip_future)
    if args.reset_attempts:
        Attempts(warehouse, args.run_at).reset()
    if args.land:
        feed = spark.read.schema(READING_SCHEMA).parquet(args.land)
        metrics = nightly.run_nightly_with_feed(
            warehouse, feed, args.landing, args.run_at, limits=limits
        )
    else:
        metrics = nightly.run_nightly(
            warehouse, args.landing, args.run_at, limits=limits, folders=args.folders
        )
    metrics.show(vertical=True)
    return 0 if metrics.first().checks_failed == 0 else _EXIT_CHECK_FAILED


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a Parquet feed into daily batches, write them as JSON Lines landing files and load them."""
    feed = spark.read.schema(READING_SCHEMA).parquet(args.feed)
    _show(
        loading.ingest_feed(
            Warehouse(spark, args.warehouse), feed, args.landing, args.run_at
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pending landing files into the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(
        loading.load_files(
            warehouse,
            args.landing,
            args.run_at,
            folders=args.folders,
            whole_files=not args.by_line,
        )
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge recent raw rows into the event table and refresh its downstream models."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_df = spark.read.parquet(args.raw) if args.raw else warehouse.raw.read()
    if args.full_refresh:
        build.build_models(warehouse, raw_df)
    else:
        nightly.update_models(
            warehouse,
            raw_df,
            nightly.Limits(args.lookback_days, skip_future=args.skip_future),
        )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill events, hourly aggregates and KPIs for a date range from the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_df = spark.read.parquet(args.raw) if args.raw else warehouse.raw.read()
    build.backfill(warehouse, raw_df, args.first_date, args.last_date)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete events timestamped after their load time, and merge the rows that they blocked."""
    warehouse = Warehouse(spark, args.warehouse)
    purge_future(
        warehouse,
        spark.read.parquet(args.raw) if args.raw else warehouse.raw.read(),
        args.lookback_days,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the tables and the quality view in the Spark catalog, where later jobs keep them up to date."""
    print(
        *publish_warehouse(Warehouse(spark, args.warehouse, args.name)).values(),
        sep="\n",
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record each device's current status in the history."""
    snapshots.snapshot_events(Warehouse(spark, args.warehouse), args.run_at)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data quality checks on the published models."""
    report = run_suite(
        build.read_published_models(Warehouse(spark, args.warehouse)),
        args.run_at,
        args.max_age_hours,
    )
    _show(report.results)
    return 0 if report.passed else _EXIT_CHECK_FAILED


def _freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report the raw table's freshness (time since the last load) as pass, warn or error."""
    freshness = freshness_at(
        Warehouse(spark, args.warehouse).raw.read(), args.run_at
    ).first()
    print(f"{freshness.status}: last loaded at {freshness.max_loaded_at}")
    return _EXIT_CHECK_FAILED if freshness.status == "error" else 0


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw and event tables in a new warehouse from the landing files."""
    build.replay_landing(Warehouse(spark, args.warehouse), args.landing, args.run_at)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table into a few files per day, each covering its own range of buildings."""
    table = Warehouse(spark, args.warehouse).stored_tables()[args.table]
    compact(table, args.dates and [day.isoformat() for day in args.dates])


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream landing files through to the KPI table as they arrive."""
    trigger_interval = args.every_seconds and timedelta(seconds=args.every_seconds)
    keep_kpis_current(
        args.landing, Warehouse(spark, args.warehouse), trigger_interval
    ).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse, whose tables are named like mart_building_energy_kpis."""
    for short_name, qualified_name in publish_warehouse(
        Warehouse(spark, args.warehouse)
    ).items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {short_name} AS SELECT * FROM {qualified_name}"
        )
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a dataset."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _moment(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--landing": {"required": True, "help": "folder of the JSON-lines files"},
        "--folders": {
            "default": "",
            "help": "glob of the landing folders to look in, such as year=2026; default all",
        },
        "--run-at": {
            "type": _moment,
            "default": to_naive_utc(datetime.now(UTC)),
            "help": "ISO time in UTC; default now",
        },
        "--feed": {"required": True, "help": "Parquet readings to ingest"},
        "--raw": {
            "help": "Parquet readings to use instead of the warehouse's raw table"
        },
        "--by-line": {
            "action": "store_true",
            "help": "load the good lines of files that also have bad ones",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild everything instead of merging",
        },
        "--first-date": {"type": date.fromisoformat, "required": True},
        "--last-date": {"type": date.fromisoformat, "required": True},
        "--max-age-hours": {
            "type": _hours,
            "default": MAX_EVENT_AGE,
            "help": "allowed age of the newest event",
        },
        "--lookback-days": {
            "type": _days,
            "default": LOOKBACK,
            "help": "how far before the newest event to merge",
        },
        "--skip-future": {
            "action": "store_true",
            "help": "don't merge readings dated after their own load",
        },
        "--reset-attempts": {
            "action": "store_true",
            "help": "give tasks that were given up three attempts again",
        },
        "--land": {
            "help": "Parquet readings to put into the landing folder first, unchanged"
        },
        "--name": {
            "required": True,
            "help": "the databases are called <name>_staging, <name>_mart and so on",
        },
        "--table": {"default": "raw_readings", "help": "default %(default)s"},
        "--dates": {"type": date.fromisoformat, "nargs": "+", "help": "default all"},
        "--every-seconds": {
            "type": float,
            "help": "keep running at this interval; default stop when caught up",
        },
        "statement": {"help": "a SELECT statement"},
        "name": {
            "choices": list(discover_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--data": {"required": True, "help": "folder of the dataset"},
        "--output": {
            "help": "new folder for the whole result; default print its first rows"
        },
    }
    limit_args = ["--lookback-days", "--max-age-hours", "--skip-future"]
    commands: dict[Callable, Sequence[str]] = {
        _nightly: [
            "--warehouse",
            "--landing",
            "--folders",
            "--run-at",
            "--land",
            "--reset-attempts",
            *limit_args,
        ],
        _ingest: ["--warehouse", "--landing", "--run-at", "--feed"],
        _load: ["--warehouse", "--landing", "--folders", "--run-at", "--by-line"],
        _build: [
            "--warehouse",
            "--raw",
            "--full-refresh",
            "--lookback-days",
            "--skip-future",
        ],
        _backfill: ["--warehouse", "--raw", "--first-date", "--last-date"],
        _purge: ["--warehouse", "--raw", "--lookback-days"],
        _publish: ["--warehouse", "--name"],
        _snapshot: ["--warehouse", "--run-at"],
        _check: ["--warehouse", "--run-at", "--max-age-hours"],
        _freshness: ["--warehouse", "--run-at"],
        _replay: ["--warehouse", "--landing", "--run-at"],
        _compact: ["--warehouse", "--table", "--dates"],
        _stream: ["--warehouse", "--landing", "--every-seconds"],
        _sql: ["statement", "--warehouse", "--output"],
        _query: ["name", "--data", "--output"],
    }
    parser = argparse.ArgumentParser(prog="wattloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in commands.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    return (
        args.command(SparkSession.builder.appName("wattloom").getOrCreate(), args) or 0
    )
