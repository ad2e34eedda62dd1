from datetime import date, datetime

import pytest

from tests.builders import list_data_files, reading, create_readings_df, values
from wattloom.models.events import events_to_store
from wattloom.models.views import publish_table
from wattloom.plans.build import (
    backfill,
    build_models,
    rebuild_events,
    refresh_hourly,
    refresh_kpis,
)
from wattloom.plans.drills import InjectedFailure, FailAfterNewestDateTable
from wattloom.plans.incremental import merge_events, merge_with_change_feed
from wattloom.plans.purge import purge_future
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse

LATER = "2026-01-20"
EXISTING_READINGS = [
    reading("2026-01-01 10:00", 1.0),
    reading("2026-01-09 10:00", 2.0),
    reading("2026-01-10 10:00", 3.0),
]


@pytest.fixture
def merged(spark, warehouse):
    """Load the existing readings and provide a helper that merges them with extra rows and returns all energy values."""

    def merge(*extra_rows: dict) -> list:
        merge_events(
            warehouse, create_readings_df(spark, *EXISTING_READINGS, *extra_rows)
        )
        return values(warehouse.events.read(), "energy_consumption_kwh")

    merge()
    return merge


def test_lookback_window_is_exactly_two_days(warehouse, merged):
    old_files = list_data_files(warehouse.events, "2026-01-01")
    late_readings = [
        reading("2026-01-08 10:00", 4.0),
        reading("2026-01-08 09:59:59.999999", 5.0),
        reading(None, 6.0),
    ]
    assert merged(*late_readings) == [1.0, 2.0, 3.0, 4.0]
    assert merged(*late_readings) == [1.0, 2.0, 3.0, 4.0]
    assert list_data_files(warehouse.events, "2026-01-01") == old_files


def test_merge_preserves_events_missing_from_raw_table(spark, warehouse, merged):
    merge_events(warehouse, create_readings_df(spark, reading("2026-01-10 11:00", 4.0)))
    assert values(warehouse.events.read(), "energy_consumption_kwh") == [
        1.0,
        2.0,
        3.0,
        4.0,
    ]


def test_partial_merge_does_not_advance_watermark(spark, warehouse, merged):
    raw_df = create_readings_df(
        spark,
        *EXISTING_READINGS,
        reading("2026-01-09 11:00", 4.0),
        reading("2026-01-19 10:00", 5.0)
    )
    warehouse.events = FailAfterNewestDateTable(**vars(warehouse.events))
    with pytest.raises(InjectedFailure):
        merge_events(warehouse, raw_df)
    assert values(warehouse.events.read(), "energy_consumption_kwh") == [
        1.0,
        2.0,
        3.0,
        5.0,
    ]

    merge_events(Warehouse(spark, warehouse.root), raw_df)
    assert values(warehouse.events.read(), "energy_consumption_kwh") == [
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
    ]
    assert None not in values(warehouse.events.read(), "event_sk")


def test_hourly_row_is_removed_when_no_valid_energy_remains(warehouse, merged):
    refresh_hourly(warehouse)
    old_files = list_data_files(warehouse.hourly, "2026-01-01")
    merged(reading("2026-01-09 10:00", -2.0, ingested_at=LATER))
    refresh_hourly(warehouse)
    assert values(warehouse.hourly.read(), "avg_energy_kwh") == [1.0, 3.0]
    assert list_data_files(warehouse.hourly, "2026-01-01") == old_files


def test_backfill_rewrites_only_partitions_in_date_range(spark, warehouse, merged):
    refresh_hourly(warehouse)
    refresh_kpis(warehouse)
    tables = (warehouse.events, warehouse.hourly, warehouse.kpis)
    out_of_range_files = [list_data_files(table, "2026-01-09") for table in tables]
    corrections = [
        reading(time, 7.0, ingested_at=LATER)
        for time in ("2026-01-01 10:00", "2026-01-09 10:00")
    ]
    backfill(
        warehouse,
        create_readings_df(spark, *EXISTING_READINGS, *corrections),
        date(2025, 12, 30),
        date(2026, 1, 1),
    )
    assert values(warehouse.kpis.read(), "building_avg_energy_kwh") == [2.0, 3.0, 7.0]
    assert [
        list_data_files(table, "2026-01-09") for table in tables
    ] == out_of_range_files


def test_merge_with_change_feed_is_idempotent(spark, warehouse, merged):
    raw_df = create_readings_df(
        spark,
        *EXISTING_READINGS,
        reading("2026-01-09 10:00", 7.0, ingested_at=LATER),
        reading("2026-01-11", 8.0)
    )
    for _ in range(2):
        merge_with_change_feed(warehouse, raw_df, datetime(2026, 1, 20, 1))
    changes = values(
        warehouse.event_changes.read(),
        "change_type",
        "old_energy_kwh",
        "new_energy_kwh",
    )
    assert changes == [("insert", None, 8.0), ("update", 2.0, 7.0)]
    assert values(warehouse.events.read(), "energy_consumption_kwh") == [
        1.0,
        3.0,
        7.0,
        8.0,
    ]


def test_re_adding_dropped_column_does_not_rewrite_old_partitions_or_restore_values(
    spark, warehouse, merged
):
    raw_df = create_readings_df(spark, *EXISTING_READINGS)
    table_name = publish_table(warehouse, warehouse.events)
    merge_events(
        warehouse, raw_df, model=lambda df: events_to_store(df).drop("source_file")
    )
    assert "source_file" not in spark.table(table_name).columns
    old_files = list_data_files(warehouse.events, "2026-01-01")
    merge_events(warehouse, raw_df)
    assert list_data_files(warehouse.events, "2026-01-01") == old_files
    assert values(spark.table(table_name), "source_file") == [
        None,
        *[EXISTING_READINGS[0]["source_file"]] * 2,
    ]


def test_purge_merges_readings_blocked_by_future_event(spark, warehouse):
    def make_next_day_arrival(day: int, energy: float) -> dict:
        return reading(
            datetime(2026, 1, day), energy, ingested_at=datetime(2026, 1, day + 1)
        )

    future_readings = [
        reading("2027-01-01", 9.0),
        reading("2026-01-03", 8.0, ingested_at="2026-01-02 23:59:59.999999"),
    ]
    existing = [
        make_next_day_arrival(1, 1.0),
        reading("2026-01-08", 2.0, ingested_at="2026-01-08"),
        *future_readings,
    ]
    raw_df = create_readings_df(
        spark, *existing, make_next_day_arrival(9, 3.0), make_next_day_arrival(5, 7.0)
    )
    build_models(warehouse, create_readings_df(spark, *existing))
    old_files = [
        list_data_files(table, "2026-01-01")
        for table in (warehouse.events, warehouse.kpis)
    ]
    for _ in range(2):
        purge_future(warehouse, raw_df)
        assert values(warehouse.kpis.read(), "building_avg_energy_kwh") == [
            1.0,
            2.0,
            3.0,
        ]
        assert values(warehouse.future_readings.read(), "energy_consumption") == [
            8.0,
            9.0,
        ]
    assert [
        list_data_files(table, "2026-01-01")
        for table in (warehouse.events, warehouse.kpis)
    ] == old_files


def test_merge_writes_rows_once_and_drops_column_from_old_partitions_without_shuffle(
    spark, warehouse, merged
):
    writes = []

    class SpyTable(Table):
        def _write(self, df, path):
            has_shuffle = (
                "Exchange" in df._jdf.queryExecution().executedPlan().toString()
            )
            writes.append((values(df, "energy_consumption_kwh"), has_shuffle))
            super()._write(df, path)

    warehouse.events = SpyTable(**vars(warehouse.events))
    merge_events(
        warehouse,
        create_readings_df(spark, *EXISTING_READINGS),
        model=lambda df: events_to_store(df).drop("source_file"),
    )
    assert writes == [([2.0, 3.0], True), ([1.0], False)]
