"""Build a skewed dataset in which each hot key holds about a third of the rows. The added rows are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import to_json_line, reading, write_dataset

_HOT_DEVICE = "BLD-100-DEV-001"
_HOT_FILE = "iot_energy_20260105000000_000999.jsonl"
_START = datetime(2026, 1, 4)


def write_skewed_dataset(source: Path, target: Path) -> int:
    """Triple the readings of ``source`` by adding two hot keys, and return the row count per hot key.

    One key holds conflicting duplicates of a single event. The other holds one day of readings from
    a flapping device, under one event id. Both share the same device, building, batch and file.
    """
    num_rows = pq.read_metadata(source / "meter_readings.parquet").num_rows
    step = timedelta(days=1) / num_rows
    hot_keys = {
        "device_id": _HOT_DEVICE,
        "building_id": "BLD-100",
        "source_file": _HOT_FILE,
    }
    statuses = ("online", "offline", "online")
    duplicates = [
        reading(
            _START,
            n / num_rows,
            **hot_keys,
            status=statuses[n % 3],
            ingested_at=_START + n * step,
        )
        for n in range(num_rows)
    ]
    flapping_readings = [
        row
        | {"timestamp": row["ingested_at"], "ingested_at": _START + timedelta(days=1)}
        for row in duplicates
    ]
    version_starts = [
        datetime(2025, 10, 20) + n * step * 30 for n in range(num_rows + 1)
    ]
    extra_rows = {
        "meter_readings": [
            row for pair in zip(duplicates, flapping_readings) for row in pair
        ],
        "landing_lines": [
            (_HOT_FILE, n + 1, to_json_line(row)) for n, row in enumerate(duplicates)
        ],
        "status_history": [
            (f"v{n}", "chattering", "BLD-100", statuses[n % 3], None, start, start, end)
            for n, (start, end) in enumerate(zip(version_starts, version_starts[1:]))
        ],
        "fault_reviews": [
            (-n - 1, _HOT_DEVICE, _START, n % 2 == 0, _START + n * step)
            for n in range(num_rows)
        ],
    }
    write_dataset(source, target, extra_rows, rows_per_group=num_rows // 8)
    return num_rows
