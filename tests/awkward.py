"""Edge-case dataset with rows that tend to break queries. All added data is synthetic, including corrupt lines."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import to_json_line, reading, write_dataset

_EDGE_CASE_DEVICES = ["bld-7 é\n", "", "😀", None]
_DEVICES = [
    "BLD-007-DEV-001",
    "BLD-007-DEV-002",
    "BLD-007-DEV-0003",
    "BLD-1000-DEV-004",
    *_EDGE_CASE_DEVICES,
]
_BUILDINGS = ["BLD-007"] * 12 + ["BLD-007\n", "", None]
_INVALID_STATUSES = [" online", "", "ｏｎｌｉｎｅ", 'a"\\\n ', None]
_STATUSES = [
    "online",
    "OFFLINE",
    "1",
    "0",
    "TRUE",
    "False",
    "offline",
    *_INVALID_STATUSES,
]
_FILES = [
    "iot_energy_20251224000000_000900.jsonl",
    "iot_energy_20251332000000.jsonl",
    "IOT_ENERGY_20251224000000.JSONL",
    "iot_energy_",
    "iot_energy_202",
    "_é/%2F *[a]{b}+~=@1.jsonl",
    "",
]
_LOAD_TIMES = [
    datetime(2025, 12, 10),
    datetime(2025, 12, 21, 8),
    datetime(2025, 12, 23, 12),
    datetime(2025, 12, 23, 12, 0, 0, 1),
    datetime(2025, 12, 30, 12),
    datetime(2025, 12, 31),
    datetime(2026, 1, 5, 3),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30, 0, 120),
    datetime(2025, 12, 29),
    datetime(2026, 1, 5, 9),
]


def _generate_readings(rng: random.Random, num_events: int) -> list[dict]:
    rows = []
    for _ in range(num_events):
        interval_start = datetime(2025, 12, 27, 12) + timedelta(
            minutes=15 * rng.randrange(250)
        )
        event = reading(interval_start, device_id=rng.choice(_DEVICES))
        offset = timedelta(seconds=rng.choice([0] * 8 + [0.25, -0.000001, 899, -21600]))
        event["timestamp"] = (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.04
            else interval_start + offset
        )
        event["event_id"] = rng.choice(
            [event["event_id"]] * 20 + [None, "", "x_202512321000", "_202512280007"]
        )
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            overrides = {
                "building_id": rng.choice(_BUILDINGS),
                "energy_consumption": rng.choice(
                    [None, -1.5, 0.0, 1.25, 1.25, 1.25, round(rng.random(), 3)]
                ),
                "temperature": rng.choice([None, 20.0, 21.5]),
                "status": rng.choice(_STATUSES),
                "ingestion_batch_id": rng.choice(["20251229000000", "a/b", ""]),
                "ingested_at": rng.choice(_LOAD_TIMES),
                "source_file": rng.choice(_FILES),
            }
            rows.append(event | overrides)
    return rows


def _constant_energy_readings() -> list[dict]:
    hours = [datetime(2025, 12, 19) + timedelta(hours=hour) for hour in range(280)]
    return [
        reading(
            hour, energy, device_id=device_id, ingested_at=hour + timedelta(hours=1)
        )
        for device_id, energy in (("BLD-001-DEV-001", 0.1), ("BLD-001-DEV-002", 0.0))
        for hour in hours
    ]


def _key_collision_readings() -> list[dict]:
    colliding_rows = [
        reading(event_id="a-b", device_id="c"),
        reading(event_id="a", device_id="b-c"),
    ]
    return [
        *colliding_rows,
        reading(device_id=" bld007-dev-001", ingestion_batch_id="é" * 300),
    ]


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [to_json_line(row) for row in _generate_readings(rng, 40)]
    invalid_value_lines = [
        '{"timestamp": "2026-02-30T00:00:00"}',
        '{"temperature": 1e999}',
    ]
    invalid_lines = [
        '{"status": 1}',
        '{"Status": null}',
        "{} {}",
        "null",
        *invalid_value_lines,
    ]
    return [
        *[
            (_FILES[-2], 3 * index + 2, text)
            for index, text in enumerate([*valid_lines, "{}", " \t"])
        ],
        *[
            ("", 99_998 + index, text)
            for index, text in enumerate([*valid_lines[:5], *invalid_lines])
        ],
        ("only blanks.jsonl", 1, ""),
        *[("電" * 85 + suffix, 1, valid_lines[1]) for suffix in ("", "/" * 5000)],
        ("# not a header", 1, f"#{'0' * 64} name"),
        *[
            ("far apart.tmp", line_number, valid_lines[0])
            for line_number in (-7, 0, 10**15 + 99_999)
        ],
        (".marked", 1, "﻿{}"),
    ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Return the edge-case rows to append, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_readings(rng, 1500)
    noon = datetime(2025, 11, 1, 12)
    return {
        "meter_readings": [
            *events,
            *events[:1] * 500,
            *_constant_energy_readings(),
            *_key_collision_readings(),
        ],
        "landing_lines": _generate_landing_lines(rng),
        "landing_files": [(name, noon, 0) for name in _FILES[1:5]],
        "device_registry": [
            (_DEVICES[0], "BLD-007", "", None, None),
            (
                _DEVICES[1],
                "BLD-008",
                None,
                datetime(2025, 12, 28, 0, 0, 0, 1),
                datetime(2025, 12, 29),
            ),
            (
                _DEVICES[2],
                "BLD-007",
                "kitchen",
                datetime(2025, 12, 29),
                datetime(2025, 12, 28),
            ),
            (_DEVICES[4], "BLD-007", None, datetime(2026, 1, 5), None),
            ("", "", None, datetime(1960, 1, 1), datetime(2026, 1, 5, 1)),
            ("BLD-001-DEV-002", "BLD-001", "idle", datetime(2030, 1, 1), None),
        ],
        "status_history": [
            ("v1", _DEVICES[0], None, "online", None, noon, noon, None),
            (
                "v2",
                _DEVICES[0],
                "BLD-007",
                "offline",
                None,
                noon,
                noon + timedelta(seconds=1),
                None,
            ),
            (
                "v3",
                _DEVICES[0],
                "BLD-007",
                "offline",
                None,
                noon,
                noon + timedelta(days=2),
                noon + timedelta(days=1),
            ),
            (
                "v4",
                _DEVICES[1],
                "BLD-007",
                "Online",
                None,
                noon,
                noon,
                noon + timedelta(days=3),
            ),
            (
                "v5",
                _DEVICES[1],
                "BLD-007",
                "unknown",
                None,
                noon,
                noon + timedelta(days=5),
                datetime(2026, 1, 2),
            ),
        ],
        "fault_reviews": [
            (-1, "never heard of", datetime(2025, 12, 30), True, noon),
            (
                -2,
                "never heard of",
                datetime(2025, 12, 30),
                None,
                noon + timedelta(days=1),
            ),
            (-3, "never heard of", datetime(2025, 12, 30), False, noon),
        ],
        "scheduled_runs": [
            (1, date(2025, 12, 1), 1, datetime(2025, 12, 1)),
            (2, date(2025, 12, 2), 1, datetime(2025, 12, 2)),
            (3, date(2025, 12, 23), 1, datetime(2025, 12, 23, 12)),
            (4, date(2025, 12, 23), 2, datetime(2025, 12, 23, 12)),
        ],
    }


def write_edge_case_dataset(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Copy the dataset from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    write_dataset(source_dir, target_dir, generate_edge_case_rows(seed))
