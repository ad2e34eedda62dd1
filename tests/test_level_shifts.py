"""Compare binary segmentation with a brute-force reference implementation."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import frame, values
from tests.comparison import run_sql
from wattloom.analytics.changes import detect_level_shifts
from wattloom.analytics.queries import energy_level_shifts
from wattloom.sqlfiles import render_sql


def cost(levels) -> float:
    return float(np.var(levels) * len(levels))


def reference_splits(days: list, levels: list[float], depth: int = 1) -> list[tuple]:
    costs = {
        idx: cost(levels[:idx]) + cost(levels[idx:])
        for idx in range(3, len(levels) - 2)
    }
    if not costs:
        return []
    idx = min(idx for idx in costs if costs[idx] <= min(costs.values()) + 1e-9)
    mean_before = np.mean(levels[:idx])
    mean_after = np.mean(levels[idx:])
    if costs[idx] >= cost(levels) / 2 or abs(mean_after - mean_before) <= 0.2 * np.mean(
        levels
    ):
        return []
    split = (days[idx], depth, pytest.approx(mean_before), pytest.approx(mean_after))
    return [
        *reference_splits(days[:idx], levels[:idx], depth + 1),
        split,
        *reference_splits(days[idx:], levels[idx:], depth + 1),
    ]


def test_level_shifts_match_reference_on_dataset(spark, any_dir):
    sql = f"""
        SELECT device_id, list(event_date ORDER BY event_date) AS days, list(level ORDER BY event_date) AS levels
        FROM (SELECT device_id, event_date, avg(energy_consumption_kwh) AS level FROM ({render_sql("stage_events")})
              WHERE device_id IS NOT NULL AND event_date IS NOT NULL
              GROUP BY ALL HAVING count(energy_consumption_kwh) >= 48)
        GROUP BY ALL ORDER BY ALL"""
    series = run_sql(sql, any_dir).to_pylist()
    expected = [
        (row["device_id"], *split)
        for row in series
        for split in reference_splits(row["days"], row["levels"])
    ]
    actual_df = energy_level_shifts(spark, any_dir)
    assert values(actual_df, *actual_df.columns) == expected


def test_level_shifts_match_reference_on_nested_tied_and_flat_series(spark):
    rng = random.Random(1)
    days = [date(2026, 1, 1) + timedelta(2 * i) for i in range(40)]
    series = {
        "flat": [0.1] * 12,
        "idle": [0.0] * 12,
        "short": [1.0, 1.0, 9.0, 9.0, 9.0],
        "stairs": [float(4 ** (i // 4)) for i in range(24)],
        "tied": [1.0] * 3 + [2.0] * 3 + [3.0] * 3,
    }
    for i in range(30):
        base_levels = [
            level
            for level in rng.choices([0, 1, 2, 5], k=5)
            for _ in range(rng.randint(1, 8))
        ]
        series[f"uneven {i:02}"] = [level + rng.random() for level in base_levels]
    rows = [
        (device, *daily_level)
        for device, levels in series.items()
        for daily_level in zip(days, levels)
    ]
    rows_with_nulls = [
        (None, days[0], 1.0),
        ("flat", None, 9.0),
        ("flat", days[20], None),
    ]
    events_df = frame(
        spark,
        rows + rows_with_nulls,
        "device_id string, event_date date, energy_consumption_kwh double",
    )

    expected = [
        (device, *split)
        for device, levels in series.items()
        for split in reference_splits(days, levels)
    ]
    assert max(depth for _, _, depth, *_ in expected) >= 4
    actual_df = detect_level_shifts(events_df, min_events=1)
    assert values(actual_df, *actual_df.columns) == expected
