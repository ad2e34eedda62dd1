import shutil
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import list_data_files, frame, values
from wattloom.plans.build import rebuild_events
from wattloom.plans.compaction import compact
from wattloom.plans.drills import (
    InjectedFailure,
    FailAfterNewestDateTable,
    FailAfterSomeRowsTable,
)
from wattloom.plans.refresh import refresh
from wattloom.sources import files
from wattloom.sources.dataset import read_readings
from wattloom.sources.scratch import materialized, get_shared_folder
from wattloom.sources.table import Table

MONDAY, TUESDAY = "2026-01-05", "2026-01-06"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), "event_date", ("key",))


@pytest.fixture
def rows(spark):
    def create_df(*pairs: tuple):
        return frame(
            spark,
            [(day and date.fromisoformat(day), key) for day, key in pairs],
            "event_date date, key int",
        )

    return create_df


def read_with_failing_row(table: Table):
    return table.read().withColumn(
        "key", when(col("key") == 1, 9).otherwise(raise_error("task failed"))
    )


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == [("event_date", "date"), ("key", "int")]
    assert table.read().isEmpty()


def test_replace_overwrites_all_existing_rows(table, rows):
    table.replace(rows((MONDAY, 1), (None, 2)))
    table.replace(rows((TUESDAY, 3)))
    assert values(table.read(), "key") == [3]


def test_replace_rejects_directory_with_unrelated_files(table, rows):
    Path(table.path).mkdir()
    Path(table.path, "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        table.replace(rows((MONDAY, 1)))
    assert Path(table.path, "notes.txt").exists()


def test_orphaned_staging_directory_is_retired_without_being_committed(table, rows):
    table.append(rows((MONDAY, 1)))
    # Simulate staged output from a writer that was killed before committing.
    shutil.copytree(table.location(), Path(table.path, "staged-killed"))
    table.append(rows((MONDAY, 2)))
    assert values(table.read(), "key") == [1, 2]
    assert [path.parent.name for path in Path(table.path).rglob("staged-*")] == [
        "retired"
    ]


def test_failed_replace_leaves_table_unchanged(table, rows):
    table.replace(rows((MONDAY, 1), (TUESDAY, 2)))
    paths_before = set(Path(table.path).rglob("*"))
    with pytest.raises(PySparkException):
        table.replace(read_with_failing_row(table))
    with pytest.raises(InjectedFailure):
        FailAfterSomeRowsTable(**vars(table)).replace(
            rows((MONDAY, 3), (TUESDAY, 4), (None, 5))
        )
    assert values(table.read(), "key") == [1, 2]
    assert set(Path(table.path).rglob("*")) == paths_before


def test_reader_opened_before_replace_sees_previous_snapshot(table, rows):
    table.replace(rows((MONDAY, 0)))
    table.replace(rows((MONDAY, 1), (TUESDAY, 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("key", col("key") + 2))
    assert (values(snapshot_df, "key"), values(table.read(), "key")) == ([1, 2], [3, 4])
    assert len(list(Path(table.path).glob("data-*"))) == 2


def test_corrupt_state_falls_back_to_backup_or_raises(table, rows):
    table.replace(rows((MONDAY, 1)))
    state_path, backup_path = (
        Path(table.path, "notes", name) for name in ("state.json", "state_copy.json")
    )
    # Simulate a partially written state file.
    state_path.write_text('{"data": "da')
    assert values(table.read(), "key") == [1]
    table.upsert(rows((TUESDAY, 2)), ["key"])
    assert values(table.read(), "key") == [1, 2]

    state_path.write_text("")
    for invalidate_backup in (lambda: backup_path.write_text(""), backup_path.unlink):
        invalidate_backup()
        with pytest.raises(OSError):
            table.exists()
        with pytest.raises(OSError):
            table.replace(rows((TUESDAY, 2)))


def test_replace_partitions_clears_partitions_without_new_rows(table, rows):
    table.replace(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    monday_files = list_data_files(table, MONDAY)
    table.replace_partitions(rows((TUESDAY, 4)), [TUESDAY, None])
    assert values(table.read(), "key") == [1, 4]
    assert list_data_files(table, MONDAY) == monday_files


def test_upsert_moves_row_to_new_partition(table, rows):
    table.upsert(rows((MONDAY, 1), (None, 2)), ["key"])
    monday_files = list_data_files(table, MONDAY)
    table.upsert(rows((TUESDAY, 2)), ["key"])
    assert list_data_files(table, MONDAY) == monday_files
    assert values(table.read(), "event_date", "key") == [
        (date(2026, 1, 5), 1),
        (date(2026, 1, 6), 2),
    ]


def test_task_failure_during_partition_overwrite_leaves_table_unchanged(table, rows):
    table.replace(rows((MONDAY, 1), (TUESDAY, 2)))
    with pytest.raises(PySparkException):
        table.replace_partitions(read_with_failing_row(table), [MONDAY, TUESDAY])
    table.recover()
    assert values(table.read(), "key") == [1, 2]


@pytest.mark.parametrize("by_file", [False, True])
def test_swap_recovers_from_failure_after_each_rename(
    table, rows, monkeypatch, by_file
):
    table.append(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.append(rows((MONDAY, 4)))
    updates_df = rows((MONDAY, 2), (MONDAY, 4), ("2026-01-07", 3))
    original_move = files.move
    restarts = 0

    def move_then_fail(*args):
        original_move(*args)
        raise InjectedFailure("stopped after a rename")

    monkeypatch.setattr(files, "move", move_then_fail)
    with pytest.raises(InjectedFailure):
        (
            table.upsert(updates_df, ["key"])
            if by_file
            else table.replace_partitions(updates_df, [MONDAY, TUESDAY, None])
        )
    while "swap" in table.note("state"):
        restarts += 1
        with suppress(InjectedFailure):
            table.recover()
    assert restarts == 5
    assert values(table.read(), "key") == [1, 2, 3, 4][not by_file :]


def test_interrupted_compaction_preserves_all_rows(table, rows):
    for batch in range(3):
        table.append(
            rows(
                *[
                    (day, key)
                    for day in (MONDAY, TUESDAY, None)
                    for key in range(batch, 90, 3)
                ]
            )
        )
    expected = values(table.read(), "event_date", "key")
    with pytest.raises(InjectedFailure):
        compact(FailAfterNewestDateTable(**vars(table)))
    assert values(table.read(), "event_date", "key") == expected
    table.recover()
    assert values(table.read(), "event_date", "key") == expected
    assert len(list_data_files(table)) == 3


def test_compaction_splits_skewed_keys_into_bounded_ranges(table, rows):
    table.append(rows(*[(MONDAY, key) for key in [*range(300), *[150] * 300]]))
    compact(replace(table, rows_per_file=100))
    keys_per_file = sorted(
        pq.read_table(path)["key"].to_pylist() for path in list_data_files(table)
    )
    assert max(map(len, keys_per_file)) < 150
    assert [key for keys in keys_per_file for key in keys] == sorted(
        [*range(300), *[150] * 300]
    )


@pytest.mark.parametrize(
    ("write", "arguments"),
    [
        ("replace", []),
        ("append", []),
        ("replace_partitions", [[MONDAY]]),
        ("upsert", [["key"]]),
    ],
)
def test_tasks_write_disjoint_key_ranges_within_date_partition(
    spark, table, write, arguments
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(300).selectExpr(
        f"date'{MONDAY}' AS event_date", "id * 7 % 300 AS key"
    )
    getattr(replace(table, spark=session), write)(unsorted_df, *arguments)
    keys_per_file = sorted(
        pq.read_table(path)["key"].to_pylist() for path in list_data_files(table)
    )
    assert len(keys_per_file) == 4
    assert [key for keys in keys_per_file for key in keys] == list(range(300))


def test_event_files_are_sorted_by_building_device_and_status(
    spark, warehouse, awkward_dir
):
    rebuild_events(warehouse, read_readings(spark, awkward_dir))
    assert len(list_data_files(warehouse.events)) > 20
    for path in list_data_files(warehouse.events):
        file_rows = (
            pq.ParquetFile(path)
            .read(["building_id", "device_id", "status_normalized"])
            .to_pylist()
        )
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_incremental_refresh_recomputes_only_changed_partitions(
    spark, table, rows, tmp_path
):
    derived = Table(spark, str(tmp_path / "derived"))
    requested_dates = []

    def derive(dates):
        requested_dates.append(dates)
        return table.read(dates)

    def fail(dates):
        raise InjectedFailure(f"stopped before deriving {dates}")

    table.replace(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    refresh(derived, [table], derive)
    refresh(derived, [table], derive)
    table.replace_partitions(rows(), [None])
    with pytest.raises(InjectedFailure):
        refresh(derived, [table], fail)
    table.replace_partitions(table.read([TUESDAY]).withColumn("key", lit(4)), [TUESDAY])
    refresh(derived, [table], derive)
    assert requested_dates == [None, {None, TUESDAY}]
    assert values(derived.read(), "key") == [1, 4]


def test_materialized_writes_to_shared_folder_and_cleans_up(spark, rows):
    with materialized(rows((MONDAY, 1))) as materialized_df:
        (path,) = (
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        )
        assert path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_register_does_not_overwrite_unrelated_catalog_table(
    spark, table, rows, tmp_path
):
    spark.sql(f"CREATE DATABASE others LOCATION '{tmp_path}/others'")
    spark.range(3).write.saveAsTable("others.numbers")
    table.replace(rows((MONDAY, 1)))
    with pytest.raises(FileExistsError):
        table.register("others.numbers")
    table.append(rows((MONDAY, 2)))
    assert values(spark.table("others.numbers"), "id") == [0, 1, 2]


def test_metadata_is_replaced_when_filesystem_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "note.json")
    files.write_metadata(spark, path, "old")
    fs, location = files._resolve_note(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr(
            files,
            "_resolve_note",
            lambda *_: (Mock(wraps=fs, rename=lambda *_: False), location),
        )
        files.write_metadata(spark, path, "new")
    assert files.read_metadata(spark, path) == "new"
    assert [entry.name for entry in tmp_path.iterdir()] == ["note.json"]
