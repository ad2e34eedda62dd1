"""Boundary tests for reports and audits, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import DEVICE_ID, to_arrow_table, reading, values
from wattloom.catalog import discover_queries
from wattloom.functions.times import HOUR, SLOT, TICK
from wattloom.schemas import DATASET_TABLES

START = datetime(2025, 12, 20)
QUERIES = discover_queries()


def hour(number: float) -> datetime:
    return START + number * HOUR


def slot(number: int) -> datetime:
    return START + number * SLOT


def hourly(*energies: float, **fields) -> list[dict]:
    return [
        reading(hour(number), energy, **fields)
        for number, energy in enumerate(energies)
    ]


def make_run_rows(*start_times: datetime) -> list[tuple]:
    return [
        (run_id, start.date(), 1, start) for run_id, start in enumerate(start_times)
    ]


def version(
    scd_id: str, status: str, valid_from: datetime, valid_to: datetime | None
) -> tuple:
    return scd_id, scd_id[0], "BLD-001", status, None, valid_from, valid_from, valid_to


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, columns: str, meter_readings=(), **tables) -> list:
        for table, rows in (tables | {"meter_readings": meter_readings}).items():
            pq.write_table(
                to_arrow_table(rows, DATASET_TABLES[table]),
                tmp_path / f"{table}.parquet",
            )
        return values(QUERIES[name](spark, str(tmp_path)), *columns.split())

    return run_query


def test_reporting_gap_requires_more_than_sixty_minutes(result):
    rows = [
        reading(hour(0)),
        reading(hour(1), None),
        reading(hour(2) + TICK, status="0"),
    ]
    actual = result(
        "reporting_gaps", "gap_start gap_minutes status_before status_after", rows
    )
    assert actual == [(hour(1), 60, "online", "offline")]


def test_flapping_window_excludes_flip_exactly_six_hours_earlier(result):
    def make_flapping_rows(device_id: str, last_flip_at: datetime) -> list[dict]:
        times = [hour(-1), *map(slot, range(7)), last_flip_at]
        return [
            reading(time, device_id=device_id, status=str(number % 2))
            for number, time in enumerate(times)
        ]

    rows = [
        *make_flapping_rows("at the limit", hour(6)),
        *make_flapping_rows("within", hour(6) - TICK),
    ]
    actual = result(
        "flapping_devices", "device_id max_burst max_burst_at total_flips", rows
    )
    assert actual == [("within", 8, hour(6) - TICK, 8)]


def test_stuck_meter_run_requires_eight_events_and_ignores_nulls(result):
    rows = hourly(*[2.0] * 7, *[0.0] * 4, None, *[0.0] * 4) + hourly(2.0)
    assert result("stuck_meter_runs", "run_start run_end events energy_kwh", rows) == [
        (hour(7), hour(15), 8, 0.0)
    ]


def test_status_duration_is_capped_at_fifteen_minutes_and_attributed_to_event_date(
    result,
):
    rows = [
        reading(hour(0)),
        reading(hour(23.9), status="0"),
        reading(hour(24.025), status="?"),
    ]
    columns = "event_date online_seconds offline_seconds unknown_seconds availability"
    actual = result("device_availability", columns, rows)
    assert actual == [
        (date(2025, 12, 20), 900.0, 450.0, 0.0, 2 / 3),
        (date(2025, 12, 21), 0.0, 0.0, 900.0, None),
    ]


def test_device_moves_ignore_events_with_null_building(result):
    rows = [
        reading(hour(number), building_id=name)
        for number, name in enumerate(["a", None, "a", None, "b"])
    ]
    actual = result(
        "device_moves",
        "from_building_id to_building_id last_seen_before moved_at",
        rows,
    )
    assert actual == [("a", "b", hour(2), hour(4))]


def test_interpolates_only_gaps_of_up_to_eight_slots(result):
    rows = [
        reading(slot(0), 0.0),
        reading(slot(9), 8.0),
        reading(slot(10) - TICK, 10.0),
        reading(slot(19), 1.0),
    ]
    filled = [
        (slot(number), pytest.approx(number), 0 < number < 9) for number in range(10)
    ]
    assert result("gap_filled_energy", "slot_time energy_kwh is_filled", rows) == [
        *filled,
        (slot(19), 1.0, False),
    ]


def test_peak_demand_breaks_ties_by_earliest_slot(result):
    rows = [
        *hourly(1.0, 3.0, 1.5),
        reading(hour(0) + TICK, 3.0),
        *hourly(1.0, device_id="other"),
    ]
    actual = result(
        "building_peak_demand",
        "peak_slot peak_demand_kw devices_at_peak load_factor",
        rows,
    )
    assert actual == [(hour(0), 12.0, 2, pytest.approx(2.5 / 3))]


def test_top_consumers_break_ties_by_lowest_device_id(result):
    rows = [
        reading(energy=energy, device_id=name)
        for name, energy in zip("abcB", (1.0, 4.0, 2.0, 1.0))
    ]
    actual = result(
        "top_consuming_devices", "energy_rank device_id building_share", rows
    )
    assert actual == [(1, "b", 0.5), (2, "c", 0.25), (3, "B", 0.125)]


def test_moving_average_spans_seven_days_and_ignores_missing_days(result):
    rows = [
        reading(hour(24 * day), energy)
        for day, energy in ((0, 2.0), (6, 4.0), (7, 8.0))
    ]
    actual = result(
        "building_energy_trend", "moving_avg_kwh days_in_window week_ratio", rows
    )
    assert actual == [(2.0, 1, None), (3.0, 2, None), (6.0, 2, 4.0)]


def test_outage_requires_at_least_half_and_at_least_two_devices_offline(result):
    statuses_by_slot = {95: "0011", 96: "1001", 97: "00111", 99: "01"}
    rows = [
        reading(slot(number), device_id=device_id, status=status)
        for number, statuses in statuses_by_slot.items()
        for device_id, status in zip("abcde", statuses)
    ]
    actual = result(
        "building_outages",
        "outage_start outage_end peak_offline_devices affected_devices",
        rows,
    )
    assert actual == [(slot(95), slot(97), 2, 3)]


def test_scd_version_includes_valid_from_and_excludes_valid_to(result):
    noon = datetime(2025, 12, 14, 12)
    history = [
        version("a1", "online", noon - HOUR, noon),
        version("a2", "offline", noon, None),
        version("b1", "unknown", noon + TICK, None),
    ]
    actual = result(
        "fleet_status_by_day",
        "status_date status_normalized devices",
        status_history=history,
    )
    next_day = date(2025, 12, 15)
    assert actual == [
        (noon.date(), "offline", 1),
        (next_day, "offline", 1),
        (next_day, "unknown", 1),
    ]


def test_recorded_status_takes_effect_at_run_start(result):
    rows = [
        reading(hour(0), 1.0, status="0", ingested_at=hour(1)),
        reading(hour(1), 2.0),
        reading(None, 4.0),
    ]
    columns = "recorded_status reported_status energy_kwh"
    actual = result(
        "energy_by_recorded_status",
        columns,
        rows,
        scheduled_runs=make_run_rows(hour(1)),
    )
    assert actual == [
        (None, "offline", 1.0),
        (None, "online", 4.0),
        ("offline", "online", 2.0),
    ]


def test_snapshot_replay_misses_changes_reverted_between_runs(result):
    rows = [
        reading(hour(number), status=status, ingested_at=hour(number))
        for number, status in enumerate("10110")
    ]
    columns = "valid_from valid_to status_normalized"
    schedule = make_run_rows(hour(0), hour(3), hour(4))
    replayed = result("status_snapshot_replay", columns, rows, scheduled_runs=schedule)
    assert replayed == [(hour(0), hour(4), "online"), (hour(4), None, "offline")]
    changes = result("status_change_history", "valid_from events", rows)
    assert changes == [(hour(0), 1), (hour(1), 1), (hour(2), 2), (hour(4), 1)]


def test_trailing_z_score_requires_twenty_four_baseline_hours_within_a_week(result):
    rows = [*hourly(*[1.0, 3.0] * 12, 5.0), reading(hour(169)), reading(hour(171))]
    actual = result(
        "anomalies_trailing", "event_hour baseline_hours z_score is_anomaly", rows
    )
    assert actual[23:25] == [
        (hour(23), 23, None, False),
        (hour(24), 24, pytest.approx(3 / (24 / 23) ** 0.5), True),
    ]
    assert [(hours, z_score is None) for _, hours, z_score, _ in actual[25:]] == [
        (24, False),
        (23, True),
    ]


def test_anomaly_episode_spans_midnight_and_ends_at_normal_hour(result):
    energies = [11.0 if number in (23, 24, 26) else 1.0 for number in range(30)]
    rows = [*hourly(*energies), *hourly(*energies[:24], device_id="other")]
    actual = result(
        "anomaly_episodes",
        "device_id episode_start episode_end excess_kwh concurrent_devices",
        rows,
    )
    assert actual[:2] == [
        (DEVICE_ID, hour(23), hour(25), 72.0, 1),
        (DEVICE_ID, hour(26), hour(27), 36.0, 0),
    ]


def test_cumulative_drift_alarms_above_twenty_and_resets(result):
    # The baseline has mean 2 and stddev 1, so an hourly value of 9.5 adds 7 to the score and 0 subtracts 2.5.
    later = [
        reading(hour(48 + number), energy)
        for number, energy in enumerate([0.0, *[9.5] * 4, 0.0, *[9.5] * 3])
    ]
    actual = result(
        "energy_drift_alarms",
        "alarm_number alarm_hour drift_score",
        hourly(*[1.0, 3.0] * 12, 2.0) + later,
    )
    assert actual == [
        (1, hour(51), pytest.approx(21)),
        (2, hour(56), pytest.approx(25.5)),
    ]


def test_temperature_regression_requires_twenty_four_hours_and_nonzero_variance(result):
    def make_linear_rows(device_id: str, hours: int, slope: float) -> list[dict]:
        return [
            reading(hour(n), 1 + slope * n, temperature=n, device_id=device_id)
            for n in range(hours)
        ]

    rows = [
        *make_linear_rows("rising", 24, 0.5),
        *make_linear_rows("short", 23, 0.5),
        *make_linear_rows("flat", 24, 0),
    ]
    rows += hourly(*range(24), device_id="even")
    assert result(
        "temperature_response",
        "device_id slope_kwh_per_degree intercept_kwh r_squared",
        rows,
    ) == [
        ("even", None, None, None),
        ("flat", 0.0, 1.0, None),
        pytest.approx(("rising", 0.5, 1.0, 1.0)),
    ]


def test_source_freshness_warns_after_six_hours_and_errors_after_twelve(result):
    schedule = make_run_rows(
        hour(0) - TICK, hour(6), hour(6) + TICK, hour(12), hour(12) + TICK
    )
    actual = result(
        "source_freshness",
        "run_id status",
        [reading(ingested_at=hour(0))],
        scheduled_runs=schedule,
    )
    assert [status for _, status in actual] == [
        "error",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_recency_check_fails_after_six_hours_and_passes_without_data(result):
    rows = [reading(hour(0), ingested_at=hour(1))]
    schedule = make_run_rows(hour(0), hour(6), hour(6) + TICK)
    actual = result(
        "check_recent_data", "run_id is_stale", rows, scheduled_runs=schedule
    )
    assert actual == [(0, False), (1, False), (2, True)]


def test_lookback_window_start_is_inclusive(result):
    late_rows = [
        reading(time, ingested_at=hour(80)) for time in (hour(2), hour(2) - TICK, None)
    ]
    rows = [
        reading(time, ingested_at=hour(51)) for time in (hour(0), hour(50))
    ] + late_rows
    columns = "window_start new_rows rows_in_window new_rows_skipped"
    actual = result(
        "lookback_windows",
        columns,
        rows,
        scheduled_runs=make_run_rows(hour(51), hour(80)),
    )
    assert actual == [(None, 2, 2, 0), (hour(2), 3, 2, 2)]


def test_only_in_service_devices_are_reported_as_stale(result):
    now = datetime(2026, 1, 5, 1)
    last_seen = {"in time": now - 6 * HOUR, "late": now - 6 * HOUR - TICK}
    service_periods = {
        "in time": (None, None),
        "late": (None, None),
        "new": (now, None),
        "retired": (None, now),
    }
    registry = [
        (name, "BLD-001", None, *period) for name, period in service_periods.items()
    ]
    rows = [
        reading(time, device_id=name, ingested_at=now)
        for name, time in last_seen.items()
    ]
    actual = result(
        "stale_devices", "device_id silent_minutes", rows, device_registry=registry
    )
    assert actual == [("late", 360), ("new", None)]


def test_history_integrity_check_reports_each_violation(result):
    history = [
        version("a1", "online", hour(0), hour(1)),
        version("a2", "offline", hour(1), hour(2) - TICK),
        version("a3", "online", hour(2), None),
        version("a4", "online", hour(3), hour(3)),
    ]
    assert result(
        "check_history_integrity", "scd_id problem", status_history=history
    ) == [
        ("a2", "gap"),
        ("a3", "overlap"),
        ("a3", "same_status"),
        ("a4", "empty_interval"),
        ("a4", "not_open"),
    ]


def test_service_period_includes_install_time_and_excludes_retirement_time(result):
    rows = [
        *hourly(1.0, 1.0, 1.0),
        reading(None, building_id="other"),
        reading(hour(1), device_id="stranger"),
    ]
    registry = [(DEVICE_ID, "BLD-001", None, hour(1), hour(2))]
    assert result(
        "check_registry_references",
        "problem events first_event_at",
        rows,
        device_registry=registry,
    ) == [
        ("after_retirement", 1, hour(2)),
        ("before_install", 1, hour(0)),
        ("unregistered", 1, hour(1)),
        ("wrong_building", 1, None),
    ]


def test_duplicates_conflict_only_when_normalized_values_differ(result):
    equivalent = [reading(hour(0), status=status) for status in ("online", "TRUE")]
    corrected = [
        reading(hour(1), 5.0),
        reading(hour(1), -1.0, ingested_at="2026-01-03"),
    ]
    tied = [reading(hour(2), energy) for energy in (None, 2.0, 2.0)]
    columns = "event_timestamp copies contents loads decided_by_tie kept_energy_kwh"
    actual = result("conflicting_copies", columns, equivalent + corrected + tied)
    assert actual == [(hour(1), 2, 2, 2, False, None), (hour(2), 3, 2, 1, True, 2.0)]


def test_arrival_lag_is_floored_to_whole_days(result):
    day = timedelta(days=1)
    rows = [reading(hour(0), ingested_at=hour(0) + lag) for lag in (day - TICK, day)]
    rows.append(reading(hour(1), ingested_at=hour(1) - TICK))
    actual = result(
        "late_arrival_profile",
        "lag_days first_arrivals final_arrivals share_arrived share_final",
        rows,
    )
    assert actual == [(-1, 1, 1, 0.5, 0.5), (0, 1, 0, 1.0, 0.5), (1, 0, 1, 1.0, 1.0)]


def test_event_time_shift_is_floored_to_whole_minutes(result):
    times = [hour(0), hour(6) - TICK, hour(6) + timedelta(seconds=59)]
    rows = [reading(time, event_id=f"{DEVICE_ID}_202512200600") for time in times]
    assert result("shifted_event_times", "shift_minutes also_unshifted", rows) == [
        (-360, 1),
        (-1, 1),
    ]


def test_late_rows_add_remove_and_revise_published_kpis(result):
    cutoff = datetime(2025, 12, 30, 12)
    published = [reading(hour(24 * day), ingested_at=cutoff) for day in (0, 1, 2)]
    late = {0: 1.0, 1: 3.0, 2: None, 3: 4.0, 10: 5.0}
    rows = published + [
        reading(hour(24 * day), energy, ingested_at=cutoff + TICK)
        for day, energy in late.items()
    ]
    actual = result(
        "kpi_restatements", "change_type old_avg_energy_kwh new_avg_energy_kwh", rows
    )
    assert actual == [
        ("added", None, 4.0),
        ("removed", 1.0, None),
        ("revised", 1.0, 3.0),
    ]


def test_only_key_collisions_remain_after_deduplication(result):
    rows = [
        *[reading()] * 3,
        reading(event_id="a-b", device_id="c"),
        reading(event_id="a", device_id="b-c"),
    ]
    assert result("check_unique", "layer occurrences", rows) == [
        ("events", 2),
        ("raw", 2),
        ("raw", 3),
    ]


def test_null_ratio_of_exactly_fifteen_percent_passes(result):
    rows = hourly(*[None] * 3, *[1.0] * 17) + hourly(
        *[None] * 3, *[-1.0] * 16, device_id="above"
    )
    assert result("check_null_ratio", "device_id null_ratio", rows) == [
        ("above", 0.1579)
    ]
