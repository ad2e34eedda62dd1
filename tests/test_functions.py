import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit, unix_micros

from tests.builders import frame, to_datetime
from wattloom.functions import cleaning, identifiers, times

# In the test session's time zone, the second timestamp falls in a DST gap and the third in a DST overlap.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 44, 59, 999_999),
    datetime(2026, 1, 5, 0, 0, 7, 120),
]


@pytest.fixture
def mapped(spark):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def evaluate(expression, inputs, data_type: str = "string") -> dict:
        df = frame(spark, [(value,) for value in inputs], f"value {data_type}")
        return dict(df.select("value", expression(col("value"))).collect())

    return evaluate


def test_normalize_status_ignores_case_but_not_whitespace(mapped):
    expected = {
        **dict.fromkeys(["online", "ONLINE", "1", "True"], "online"),
        **dict.fromkeys(["Offline", "0", "FALSE"], "offline"),
        **dict.fromkeys(
            [None, "", " online ", "online\n", "01", "degraded"], "unknown"
        ),
    }
    assert mapped(cleaning.normalize_status, expected) == expected


def test_key_text_uses_variable_fractional_second_precision(mapped):
    assert list(mapped(identifiers.key_text, TIMES, "timestamp_ntz").values()) == [
        "1969-12-31 23:59:59.500+00",
        "2025-03-09 02:30:00+00",
        "2025-11-02 01:44:59.999999+00",
        "2026-01-05 00:00:07.000120+00",
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(mapped):
    hash_inputs = {"é": "é-x", "": "-x", None: "_surrogate_key_null_-x"}
    expected = {
        part: hashlib.md5(text.encode()).hexdigest()
        for part, text in hash_inputs.items()
    }
    assert (
        mapped(lambda part: identifiers.surrogate_key(part, lit("x")), hash_inputs)
        == expected
    )


def test_floor_time_rounds_down_in_utc(mapped):
    slots = mapped(
        lambda time: times.floor_time(time, times.SLOT), TIMES, "timestamp_ntz"
    )
    assert slots == {
        time: time.replace(minute=time.minute // 15 * 15, second=0, microsecond=0)
        for time in TIMES
    }


def test_to_zoned_timestamp_interprets_input_as_utc(mapped):
    microseconds = mapped(
        lambda time: unix_micros(times.to_zoned_timestamp(time)), TIMES, "timestamp_ntz"
    )
    assert microseconds == {time: (time - times.EPOCH) // times.TICK for time in TIMES}


def test_negative_durations_are_rounded_down(mapped):
    start = TIMES[2]
    minutes = mapped(
        lambda end: times.whole_units_between(times.at(start), end, times.MINUTE),
        TIMES,
        "timestamp_ntz",
    )
    assert minutes == {end: (end - start) // times.MINUTE for end in TIMES}


def test_event_and_batch_ids_encode_timestamp(mapped):
    def build_ids(time):
        batch_file = identifiers.format_file_name(identifiers.format_batch_id(time))
        return array(identifiers.format_event_id(lit("D"), time), batch_file)

    expected = {
        time: [f"D_{time:%Y%m%d%H%M}", f"iot_energy_{time:%Y%m%d%H%M%S}.jsonl"]
        for time in TIMES
    }
    assert mapped(build_ids, TIMES, "timestamp_ntz") == expected


def test_parses_only_valid_timestamps_from_event_ids(mapped):
    out_of_range = [
        "D_202502290000",
        "D_202501012400",
        "D_202501010060",
        "D_000001010000",
    ]
    malformed = [
        "D202501010000",
        "D_20250101000",
        "D_202501010000\n",
        "D_2025+1010000",
        "D_２02501010000",
        "",
        None,
    ]
    expected = {
        "_202402292359": to_datetime("2024-02-29 23:59"),
        **dict.fromkeys(out_of_range + malformed),
    }
    assert mapped(identifiers.time_in_event_id, expected) == expected


def test_parses_only_valid_timestamps_from_file_names(mapped):
    invalid_names = [
        "iot_energy_20250309023060.jsonl",
        "IOT_ENERGY_20250309023000",
        "x_iot_energy_20250309023000",
    ]
    expected = {
        "iot_energy_202503090230591.jsonl": to_datetime("2025-03-09 02:30:59"),
        **dict.fromkeys(invalid_names),
    }
    assert mapped(identifiers.batch_time_in_file_name, expected) == expected
