from datetime import datetime

from tests.builders import DEVICE_ID, reading, create_readings_df, values
from wattloom.quality.completeness import (
    daily_completeness,
    reading_grid,
    uniform_registry,
)
from wattloom.quality.queries import expected_reading_grid

LAST_SLOT = datetime(2026, 1, 1, 10)


def test_ids_are_zero_padded_to_three_digits_without_truncation(spark):
    devices = values(uniform_registry(spark, 2, 1000), "building_id", "device_id")
    assert len(set(devices)) == 2000
    assert {("BLD-001", "BLD-001-DEV-001"), ("BLD-002", "BLD-002-DEV-1000")} <= set(
        devices
    )


def test_grid_matches_on_event_id_and_completeness_on_timestamp(spark):
    shifted_df = create_readings_df(
        spark, reading("2026-01-01 09:29:59", event_id=f"{DEVICE_ID}_202601011000")
    )
    registry_df = uniform_registry(spark, 2, 2)

    grid_df = reading_grid(shifted_df, registry_df, LAST_SLOT, 4)
    assert grid_df.count() == 16
    assert values(grid_df.filter("received"), "device_id", "slot_time") == [
        (DEVICE_ID, LAST_SLOT)
    ]
    daily_df = daily_completeness(shifted_df, registry_df, LAST_SLOT, 5)
    assert values(daily_df, "missing_slots", "longest_missing_run") == [
        (4, 3),
        (5, 5),
        (5, 5),
        (5, 5),
    ]


def test_grid_is_generated_from_fleet_size_without_registry(spark, awkward_dir):
    grid_df = expected_reading_grid(spark, awkward_dir, slots=4, uniform_fleet=(2, 3))
    assert (grid_df.count(), grid_df.select("device_id").distinct().count()) == (24, 6)
