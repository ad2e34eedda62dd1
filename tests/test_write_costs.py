"""Tests for write efficiency: shuffle counts, rows per task and output file sizes."""

import gzip
from collections import defaultdict
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, upper

from tests.builders import (
    to_arrow_table,
    list_data_files,
    frame,
    to_json_line,
    reading,
    create_readings_df,
    values,
)
from tests.comparison import assert_same_rows
from wattloom.models import history
from wattloom.models.anomalies import device_baselines, hourly_anomalies
from wattloom.models.events import clean_events, repartition_for_dedup, events_to_store
from wattloom.models.queries import stage_events
from wattloom.models.rollups import hourly_energy
from wattloom.plans import build, incremental, nightly, snapshots
from wattloom.plans.baselines import refresh_baselines, read_baselines
from wattloom.plans.compaction import compact
from wattloom.plans.drills import InjectedFailure, FailAfterNewestDateTable
from wattloom.quality import rules
from wattloom.quality.restatements import event_drift
from wattloom.schemas import DATASET_TABLES
from wattloom.session import clone_session
from wattloom.sources import landing
from wattloom.sources.dataset import read_readings_to_copy
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse

ROWS_PER_TASK = 40


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("wattloom.operators.placement.ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def raw(spark):
    """Five days of hourly readings from five devices, plus some corrections with a different building ID."""
    times = [datetime(2026, 1, 1) + timedelta(hours=offset) for offset in range(120)]
    rows = [
        reading(time, device_id=device, ingested_at=time)
        for time in times
        for device in "abcde"
    ]
    return create_readings_df(
        spark,
        *rows,
        *[
            row | {"energy_consumption": 2.0, "building_id": "BLD-002"}
            for row in rows[::7]
        ],
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    """A synthetic dataset covering a few days around the default runs, with one correction pending ingestion."""
    times = [
        datetime(2025, 12, 23),
        datetime(2025, 12, 30),
        datetime(2025, 12, 30, 18),
        datetime(2026, 1, 4),
    ]
    rows = [
        reading(time, time.day, device_id=str(device), ingested_at=time)
        for time in times
        for device in range(45)
    ]
    correction = rows[-1] | {"energy_consumption": 9.0}
    tables = {
        "meter_readings": rows + rows[::9],
        "landing_lines": [("waiting.jsonl", 1, to_json_line(correction))],
    }
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


@pytest.fixture
def event_shuffles(monkeypatch) -> list[int]:
    """Record the number of shuffles in each write to the event table."""
    shuffle_counts, original_write = [], Table._write

    def record_write(table, df, folder):
        if table.path.endswith("staging/events"):
            shuffle_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")
            )
        original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write", record_write)
    return shuffle_counts


@pytest.fixture
def writes(monkeypatch) -> dict[str, list]:
    """Record each written DataFrame, grouped by table name."""
    writes_by_table = defaultdict(list)
    original_write = Table._write

    def record_write(table, df, folder):
        writes_by_table[table.path.rpartition("/")[2]].append(df)
        original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write", record_write)
    return writes_by_table


@pytest.fixture
def narrow_warehouse(spark, tmp_path) -> Warehouse:
    """A warehouse whose session defaults to a single shuffle partition."""
    return Warehouse(
        clone_session(spark, {"spark.sql.shuffle.partitions": "1"}),
        str(tmp_path / "narrow"),
    )


def get_shuffle_exchanges(df) -> list[str]:
    return [
        line
        for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
        if " Exchange " in line
    ]


def max_partition_rows(df) -> int:
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def assert_file_row_counts_bounded(table: Table) -> None:
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(table))
        < 2 * ROWS_PER_TASK
    )


def test_build_shuffles_readings_once_into_bounded_partitions(
    warehouse, raw, event_shuffles
):
    build.build_models(warehouse, raw)
    assert event_shuffles == [1]
    assert_file_row_counts_bounded(warehouse.events)
    assert_same_rows(warehouse.events.read(), events_to_store(raw))
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_data_files(warehouse.events)
    }
    assert codecs == {"ZSTD"}


def test_merge_and_backfill_limit_rows_per_file(warehouse, raw, event_shuffles):
    incremental.merge_events(
        warehouse, raw.filter("timestamp < '2026-01-03 12:00' AND device_id != 'a'")
    )
    incremental.merge_events(warehouse, raw)
    build.backfill(warehouse, raw, date(2026, 1, 1), date(2026, 1, 1))
    initial_load_shuffles, _, backfill_shuffles = event_shuffles
    assert initial_load_shuffles == backfill_shuffles == 1
    assert_file_row_counts_bounded(warehouse.events)
    assert_same_rows(warehouse.events.read(), events_to_store(raw))


def test_drift_detection_uses_bounded_range_partitions_without_join(
    warehouse, raw, capsys
):
    build.rebuild_events(
        warehouse,
        raw.filter(
            "timestamp > '2026-01-01' OR energy_consumption = 1 AND device_id < 'e'"
        ),
    )
    drift_df = event_drift(
        build.read_events(warehouse), clean_events(repartition_for_dedup(raw))
    )
    assert values(drift_df, "device_id", "drift") == [
        ("a", "outdated"),
        ("e", "missing"),
    ]
    assert drift_df.rdd.getNumPartitions() == 2 * 600 // ROWS_PER_TASK
    drift_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_upsert_limits_rows_per_file(warehouse, raw):
    for energy in (1, 2):
        incremental.merge_by_event_id(
            warehouse, raw.filter(f"energy_consumption = {energy}")
        )
        assert_file_row_counts_bounded(warehouse.events_by_id)
    assert_same_rows(warehouse.events_by_id.read(), clean_events(raw))


def test_compaction_limits_rows_per_file(warehouse, raw):
    warehouse.events.replace(events_to_store(raw))
    compact(warehouse.events)
    assert_file_row_counts_bounded(warehouse.events)
    assert_same_rows(warehouse.events.read(), events_to_store(raw))


def test_stage_events_shuffles_readings_once(spark, raw, tmp_path, event_shuffles):
    raw.write.parquet(str(tmp_path / "meter_readings.parquet"))
    assert_same_rows(stage_events(spark, str(tmp_path)), clean_events(raw))
    assert event_shuffles == [1]


def test_snapshot_replay_ranks_only_latest_readings_per_run(spark, raw, monkeypatch):
    first_per_key_spy = Mock(wraps=history.first_per_key)
    monkeypatch.setattr(history, "first_per_key", first_per_key_spy)
    first_run = datetime(2026, 1, 2)
    second_run = datetime(2026, 1, 4)
    runs = frame(spark, [(first_run,), (second_run,)], "started_at timestamp_ntz")
    null_timestamp_df = create_readings_df(spark, reading(None, device_id="f"))
    versions = history.replay_snapshots(
        raw.filter("energy_consumption = 1").union(null_timestamp_df), runs
    )
    assert values(versions, "device_id", "observed_at") == [
        *((device, first_run) for device in "abcde"),
        ("f", None),
    ]
    assert first_per_key_spy.call_args.args[0].count() == 11


@pytest.mark.parametrize(("tasks", "is_shuffled"), [(1, True), (20, False)])
def test_land_readings_shuffles_only_when_partitions_are_oversized(
    spark, raw, landing_dir, monkeypatch, tasks, is_shuffled
):
    shuffle_spy = Mock(wraps=landing.in_even_ranges)
    monkeypatch.setattr(landing, "in_even_ranges", shuffle_spy)
    landing.land_readings(raw.repartition(tasks), str(landing_dir))
    assert shuffle_spy.called == is_shuffled
    line_counts = [
        gzip.decompress(path.read_bytes()).count(b"\n")
        for path in landing_dir.rglob("*.json.gz")
    ]
    assert max(line_counts) < 2 * ROWS_PER_TASK
    assert_same_rows(
        landing.read_landed_readings(spark, str(landing_dir)).select(*raw.columns), raw
    )


def test_read_readings_to_copy_limits_partition_size_without_changing_session_conf(
    spark, raw, tmp_path
):
    pq.write_table(
        raw.toArrow(), tmp_path / "meter_readings.parquet", row_group_size=10
    )
    session = clone_session(spark, {"spark.sql.files.openCostInBytes": "1"})
    original_conf = session.conf.getAll
    readings_df = read_readings_to_copy(session, str(tmp_path))
    assert max_partition_rows(readings_df) <= 2 * ROWS_PER_TASK
    assert session.conf.getAll == original_conf
    assert_same_rows(readings_df, raw)


@pytest.mark.parametrize(("files_per_task", "shuffles"), [(5, 1), (4, 2)])
def test_anomaly_write_skips_repartition_for_few_dates(
    warehouse, raw, writes, monkeypatch, files_per_task, shuffles
):
    monkeypatch.setattr(build, "FILES_PER_TASK", files_per_task)
    build.build_models(warehouse, raw)
    assert [len(get_shuffle_exchanges(df)) for df in writes["energy_anomalies"]] == [
        shuffles
    ]
    assert_same_rows(
        warehouse.anomalies.read(), hourly_anomalies(warehouse.hourly.read())
    )


def test_snapshot_ranks_events_in_bounded_partitions(warehouse, raw, monkeypatch):
    latest_states_spy = Mock(wraps=snapshots.latest_states)
    monkeypatch.setattr(snapshots, "latest_states", latest_states_spy)
    extra_devices_df = raw.withColumn("device_id", upper("device_id"))
    build.rebuild_events(warehouse, raw.union(extra_devices_df))
    snapshots.snapshot_events(warehouse, datetime(2026, 1, 6, 1))
    assert max_partition_rows(latest_states_spy.call_args.args[0]) < 3 * ROWS_PER_TASK
    last_hour = datetime(2026, 1, 5, 23)
    versions = values(warehouse.status_history.read(), "device_id", "observed_at")
    assert versions == [(device, last_hour) for device in "ABCDEabcde"]


def test_nightly_uniqueness_check_counts_only_candidate_duplicates(
    warehouse, raw, monkeypatch
):
    row_counts = []
    original_violations = rules._Unique.violations

    def record_row_count(check, df, partition_cols):
        row_counts.append(df.count())
        return original_violations(check, df, partition_cols)

    monkeypatch.setattr(rules._Unique, "violations", record_row_count)
    build.build_models(warehouse, raw)
    warehouse.events.append(
        warehouse.events.read().filter("event_timestamp = '2026-01-02 03:00'")
    )
    nightly.run_checks(warehouse, datetime(2026, 1, 6, 1))
    assert row_counts == [10]
    assert values(
        warehouse.check_results.read().filter("check_name = 'unique'"), "failing_rows"
    ) == [5]


def test_merge_uses_bounded_range_partitions_and_keeps_unmatched_target_rows(
    warehouse, raw, writes
):
    raw = raw.replace("a", None, "device_id")
    incremental.merge_events(warehouse, raw.filter("timestamp <= '2026-01-04 02:00'"))
    incremental.merge_events(warehouse, raw.filter("timestamp != '2026-01-03 10:00'"))
    assert all(
        "rangepartitioning" in shuffle
        for shuffle in get_shuffle_exchanges(writes["events"][-1])
    )
    assert_file_row_counts_bounded(warehouse.events)
    assert_same_rows(warehouse.events.read(), events_to_store(raw))


def test_merge_skips_join_for_events_after_watermark_and_is_restartable(
    spark, warehouse, raw, monkeypatch
):
    upsert_spy = Mock(wraps=incremental.upsert)
    monkeypatch.setattr(incremental, "upsert", upsert_spy)
    incremental.merge_events(warehouse, raw.filter("timestamp <= '2026-01-04 02:00'"))
    warehouse.events = FailAfterNewestDateTable(**vars(warehouse.events))
    with pytest.raises(InjectedFailure):
        incremental.merge_events(warehouse, raw)
    assert max(values(upsert_spy.call_args.args[1], "event_timestamp")) == datetime(
        2026, 1, 4, 2
    )

    incremental.merge_events(Warehouse(spark, warehouse.root), raw)
    assert_same_rows(warehouse.events.read(), events_to_store(raw))


def test_dropping_column_rewrites_files_in_bounded_partitions(warehouse, raw):
    max_partition_sizes = []

    class RecordingTable(Table):
        def _write(self, df, folder):
            max_partition_sizes.append(max_partition_rows(df))
            super()._write(df, folder)

    readings_df = raw.union(raw.withColumn("device_id", upper("device_id")))
    readings_df = readings_df.union(
        create_readings_df(raw.sparkSession, reading("2026-01-20 10:00"))
    )
    incremental.merge_events(warehouse, readings_df)
    warehouse.events = RecordingTable(**vars(warehouse.events))
    incremental.merge_events(
        warehouse, readings_df, model=lambda df: events_to_store(df).drop("source_file")
    )
    assert max(max_partition_sizes) < 3 * ROWS_PER_TASK
    assert not any(
        "source_file" in pq.read_schema(path).names
        for path in list_data_files(warehouse.events)
    )
    assert_same_rows(
        warehouse.events.read(), events_to_store(readings_df).drop("source_file")
    )


def test_hourly_refresh_scales_shuffle_partitions_with_event_count(
    narrow_warehouse, raw, writes
):
    for readings_df, tasks in [(raw.filter("timestamp < '2026-01-03'"), 2), (raw, 4)]:
        incremental.merge_events(narrow_warehouse, readings_df)
        build.refresh_hourly(narrow_warehouse)
        assert [
            f", {tasks}), " in shuffle
            for shuffle in get_shuffle_exchanges(writes["device_hourly_energy"][-1])
        ] == [True] * 2
    assert_same_rows(narrow_warehouse.hourly.read(), hourly_energy(clean_events(raw)))


def test_baseline_refresh_scales_shuffle_partitions_with_event_count(
    narrow_warehouse, raw, writes
):
    for readings_df, tasks in [(raw.filter("timestamp < '2026-01-03'"), 2), (raw, 4)]:
        incremental.merge_events(narrow_warehouse, readings_df)
        refresh_baselines(narrow_warehouse)
        assert [
            f", {tasks}), " in shuffle
            for shuffle in get_shuffle_exchanges(writes["device_daily_moments"][-1])
        ] == [True] * 3
    assert_same_rows(
        read_baselines(narrow_warehouse),
        device_baselines(hourly_energy(clean_events(raw))),
    )
