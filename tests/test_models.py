from datetime import date, datetime

import pytest

from tests.builders import frame, reading, create_readings_df, values
from tests.comparison import assert_same_rows
from wattloom.models.anomalies import hourly_anomalies, with_z_scores
from wattloom.models.events import (
    to_readings,
    clean_events,
    events_to_store,
    deduplicate_readings,
)
from wattloom.models.rollups import (
    building_kpis,
    building_quality,
    daily_quality,
    hourly_energy,
)
from wattloom.models.status import latest_states, latest_states_from_readings
from wattloom.sources.dataset import read_readings


@pytest.fixture
def events(spark):
    return lambda *rows: clean_events(create_readings_df(spark, *rows))


def test_negative_energy_is_nulled_but_not_flagged_as_null_metric(events):
    cleaned_df = events(
        reading("2026-01-01 10:00", 0.0),
        reading("2026-01-01 10:15", -1.0),
        reading("2026-01-01 10:30", -1.0, temperature=None),
        reading("2026-01-01 10:45", None),
    )
    actual = values(
        cleaned_df,
        "event_timestamp",
        "energy_consumption_kwh",
        "had_negative_energy",
        "had_null_metric",
    )
    expected = [
        (0.0, False, False),
        (None, True, False),
        (None, True, True),
        (None, False, True),
    ]
    assert [row[1:] for row in actual] == expected


def test_deduplication_keeps_entire_latest_ingested_row(events):
    deduplicated_df = events(
        reading(energy=9.0),
        reading(energy=2.0, temperature=None, ingested_at="2026-01-03"),
    )
    assert values(deduplicated_df, "energy_consumption_kwh", "temperature_celsius") == [
        (2.0, None)
    ]


def test_same_event_id_with_different_timestamp_is_not_a_duplicate(events):
    original = reading("2026-01-01 10:00")
    assert (
        events(
            original,
            original,
            reading("2026-01-01 04:00", event_id=original["event_id"]),
        ).count()
        == 2
    )


def test_clean_events_ignores_duplicates_and_row_order(spark, awkward_dir):
    raw_df = read_readings(spark, awkward_dir)
    assert_same_rows(
        clean_events(raw_df.union(raw_df).repartition(7)), clean_events(raw_df)
    )


def test_stored_events_round_trip_to_deduplicated_readings(spark, awkward_dir):
    raw_df = read_readings(spark, awkward_dir)
    assert_same_rows(to_readings(events_to_store(raw_df)), deduplicate_readings(raw_df))


def test_latest_states_from_readings_and_events_match(spark, awkward_dir):
    raw_df = read_readings(spark, awkward_dir)
    assert_same_rows(
        latest_states_from_readings(raw_df), latest_states(clean_events(raw_df))
    )


def test_kpis_weight_hours_equally(events):
    df = events(
        reading("2026-01-01 10:00", 1.0),
        reading("2026-01-01 10:15", 3.0),
        reading("2026-01-01 11:00", 8.0),
    )
    kpis_df = building_kpis(hourly_energy(df), daily_quality(df))
    assert values(
        kpis_df, "building_avg_energy_kwh", "building_peak_energy_kwh", "total_events"
    ) == [(5.0, 8.0, 3)]


def test_day_without_usable_energy_has_quality_metrics_but_no_kpis(events):
    df = events(reading("2026-01-01 10:00", -1.0), reading("2026-01-02 10:00", 1.0))
    assert values(
        building_kpis(hourly_energy(df), daily_quality(df)), "event_date"
    ) == [date(2026, 1, 2)]
    assert values(building_quality(df), "event_date", "has_usable_energy") == [
        (date(2026, 1, 1), False),
        (date(2026, 1, 2), True),
    ]


def test_null_ratio_rounds_half_up(events):
    df = events(
        *[
            reading(datetime(2026, 1, 1, 0, minute), 1.0 if minute else None)
            for minute in range(32)
        ]
    )
    assert values(daily_quality(df), "null_ratio") == [0.0313]


def test_devices_without_variance_have_no_anomalies(events):
    constant_readings = [reading(datetime(2026, 1, 1, hour), 0.1) for hour in range(24)]
    scored_df = hourly_anomalies(
        hourly_energy(events(*constant_readings, reading(device_id="seen once")))
    )
    assert set(values(scored_df, "z_score", "is_anomaly")) == {(None, False)}


def test_z_score_anomaly_threshold_is_inclusive(spark):
    hourly_rows = [(energy, 5.0, 1.5) for energy in (2.0, 7.999, 8.0)]
    df = frame(
        spark,
        hourly_rows,
        "avg_energy_kwh double, mean_energy_kwh double, stddev_energy_kwh double",
    )
    assert values(with_z_scores(df), "avg_energy_kwh", "is_anomaly") == [
        (2.0, True),
        (7.999, False),
        (8.0, True),
    ]
