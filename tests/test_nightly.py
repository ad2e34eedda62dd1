import sys
from datetime import datetime, timedelta

import pytest

from tests.builders import list_data_files, reading, create_readings_df, upload, values
from tests.comparison import assert_same_rows
from wattloom.plans.attempts import DONE, FAILED, RESET, STARTED, Attempts, TaskFailed
from wattloom.plans.build import build_models, read_published_models
from wattloom.plans.drills import FailOnceAttempts
from wattloom.plans.nightly import (
    Limits,
    run_nightly,
    run_nightly_with_feed,
    bootstrap_warehouse,
)
from wattloom.quality.suite import run_suite
from wattloom.sources.warehouse import Warehouse, read_run_log

FIRST_NIGHT = datetime(2026, 1, 10, 1)
SECOND_NIGHT = datetime(2026, 1, 11, 1)
TASKS = ("load", "models", "snapshot", "checks", "metrics")


def test_incremental_run_matches_full_refresh_without_reading_old_events(
    spark, warehouse, landing_dir, tmp_path
):
    old_readings = [
        reading("2026-01-01 10:00", None, device_id="quiet"),
        reading("2026-01-01 10:00", building_id=None),
    ]
    upload(
        landing_dir,
        "1.jsonl",
        *old_readings,
        reading("2026-01-09 23:00", None),
        reading("2026-01-10 00:00", 2.0)
    )
    run_nightly(warehouse, str(landing_dir), FIRST_NIGHT)

    # Deliberately corrupt the old partition's event files so any task that reads them fails.
    old_files = {
        path: path.read_bytes()
        for path in list_data_files(warehouse.events, "2026-01-01")
    }
    for path, content in old_files.items():
        path.write_bytes(bytes(len(content)))
    correction = reading("2026-01-09 23:00", 5.0, ingested_at="2026-01-11")
    upload(
        landing_dir, "2.jsonl", correction, reading("2026-01-11 00:00", 3.0, status="0")
    )
    metrics = run_nightly(warehouse, str(landing_dir), SECOND_NIGHT).first()
    for path, content in old_files.items():
        path.write_bytes(content)

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    build_models(rebuilt_warehouse, warehouse.raw.read())
    expected = read_published_models(rebuilt_warehouse)
    for name, model_df in read_published_models(warehouse).items():
        assert_same_rows(model_df, expected[name])
    checks_df = read_run_log(warehouse.check_results, SECOND_NIGHT)
    assert_same_rows(
        checks_df,
        run_suite(expected, SECOND_NIGHT).results,
        ignore=["run_at", "run_date"],
    )
    assert metrics.run_status == "failed"
    assert (metrics.records_ingested, metrics.event_rows, metrics.quality_rows) == (
        2,
        5,
        5,
    )
    assert (
        read_run_log(warehouse.alerts, SECOND_NIGHT).count()
        == metrics.checks_failed
        == 3
    )
    assert values(
        warehouse.status_history.read(),
        "device_id",
        "valid_from",
        "valid_to",
        "status_normalized",
    ) == [
        ("BLD-001-DEV-001", FIRST_NIGHT, SECOND_NIGHT, "online"),
        ("BLD-001-DEV-001", SECOND_NIGHT, None, "offline"),
        ("quiet", FIRST_NIGHT, None, "online"),
    ]


def test_all_tasks_are_idempotent(warehouse, landing_dir):
    upload(landing_dir, "1.jsonl", reading("2026-01-10 00:00"))
    attempts = FailOnceAttempts(warehouse, FIRST_NIGHT, TASKS)
    run_nightly(warehouse, str(landing_dir), FIRST_NIGHT, attempts)
    metrics_df = run_nightly(warehouse, str(landing_dir), FIRST_NIGHT)
    assert [attempts.outcomes(task) for task in TASKS] == [[FAILED, DONE]] * 5
    actual = values(
        metrics_df,
        "run_status",
        "records_ingested",
        "event_rows",
        "history_rows",
        "checks_executed",
    )
    assert actual == [("success", 1, 1, 1, 12)]
    assert warehouse.alerts.read().isEmpty()


def test_nightly_run_fails_after_two_retries(warehouse, tmp_path):
    attempts = Attempts(warehouse, FIRST_NIGHT, delay=timedelta(0))
    with pytest.raises(TaskFailed):
        run_nightly(warehouse, str(tmp_path / "unmounted"), FIRST_NIGHT, attempts)
    assert [attempts.outcomes(task) for task in TASKS] == [[FAILED] * 3, [], [], [], []]


def test_crashed_attempts_count_towards_retry_limit_until_reset(warehouse):
    def reload_attempts() -> Attempts:
        return Attempts(warehouse, FIRST_NIGHT)

    for _ in range(3):
        with pytest.raises(SystemExit):
            reload_attempts().finish("load", sys.exit)
    with pytest.raises(TaskFailed):
        reload_attempts().finish("load", list)
    reload_attempts().reset()
    reload_attempts().finish("load", list)
    assert reload_attempts().outcomes("load") == [STARTED] * 3 + [RESET, DONE]


def test_first_run_skips_partitions_before_lookback_window(
    spark, warehouse, landing_dir
):
    bootstrap_warehouse(
        warehouse,
        create_readings_df(
            spark, reading("2026-01-01", device_id="quiet"), reading("2026-01-09 15:00")
        ),
    )
    # Deliberately corrupt the old partitions' files so any task that reads them fails.
    for path in list_data_files(warehouse.raw, "2026-01-01") | list_data_files(
        warehouse.events, "2026-01-01"
    ):
        path.write_bytes(bytes(path.stat().st_size))

    feed_df = create_readings_df(
        spark, reading("2026-01-01 11:00"), reading("2026-01-05 15:00", 2.0)
    )
    limits = Limits(lookback=timedelta(days=4), max_event_age=timedelta(hours=10))
    run_nightly_with_feed(
        warehouse, feed_df, str(landing_dir), FIRST_NIGHT, limits=limits
    )
    metric_columns = (
        "raw_rows",
        "replayable_rows",
        "event_rows",
        "kpi_energy_sum",
        "history_rows",
        "checks_failed",
    )
    assert values(warehouse.night_totals.read(), *metric_columns) == [
        (4, 2, 3, 4.0, 2, 0)
    ]
