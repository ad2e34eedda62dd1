"""Compare operators with plain Python references and check that results do not depend on time bucket size."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import accumulate, groupby, zip_longest

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tests.builders import frame, values
from wattloom.operators import intervals, merge, sequences
from wattloom.operators.history import apply_snapshot
from wattloom.operators.moments import with_trailing_moments
from wattloom.operators.ranking import (
    GREATEST,
    SMALLEST,
    first_per_key,
    to_min_sort_key,
)
from wattloom.operators.repeats import find_duplicate_candidates
from wattloom.schemas import DATASET_TABLES

START = datetime(2025, 3, 8, 20)
HOUR = timedelta(hours=1)

parametrize_span = pytest.mark.parametrize(
    "span",
    [timedelta(minutes=7), 6 * HOUR, timedelta(days=3650), sequences.SPAN_COLUMN],
)


def _generate_series(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    gaps = rng.choices([0.001, 1, 5, 5, 15, 60, 61, 900], k=length)
    return [
        (START + timedelta(minutes=minutes), rng.choice([*"aaaaab", None]))
        for minutes in accumulate(gaps)
    ]


SERIES = {
    "hot": _generate_series(1, 400),
    "other": _generate_series(2, 30),
    "single": _generate_series(3, 1),
}


@pytest.fixture(scope="module")
def rows(spark):
    records = [(key, *row) for key, series in SERIES.items() for row in series]
    random.Random(4).shuffle(records)
    input_df = frame(spark, records, "key string, time timestamp_ntz, value string")
    return sequences.with_spans(input_df, input_df, ["key"], "time", rows_per_slice=3)


def neighbours() -> list[tuple]:
    return [
        (key, time, value, *next_row)
        for key, series in SERIES.items()
        for (time, value), next_row in zip_longest(
            series, series[1:], fillvalue=(None, None)
        )
    ]


def test_only_hot_keys_get_shorter_spans(spark):
    records = [("hot", START + timedelta(seconds=second)) for second in range(600)] + [
        ("quiet", START),
        ("hot", None),
    ]
    df = frame(spark, records, "key string, time timestamp_ntz")
    span_dfs = [
        sequences.with_spans(df, df, ["key"], "time", rows_per_slice)
        for rows_per_slice in (600, 100, 1)
    ]
    spans = [
        dict(values(span_df, "key", sequences.SPAN_COLUMN)) for span_df in span_dfs
    ]
    assert spans == [{"hot": seconds, "quiet": 21_600} for seconds in (21_600, 100, 1)]


@parametrize_span
def test_with_next(rows, span):
    value_changed = ~col("next.value").eqNullSafe(col("value"))
    actual_df = sequences.with_next(
        rows, ["key"], "time", ["time", "value"], value_changed, span
    )
    expected = [
        (key, ts, next_ts)
        for key, ts, value, next_ts, next_value in neighbours()
        if value != next_value
    ]
    assert values(actual_df, "key", "time", "next.time") == expected


@parametrize_span
def test_with_next_within(rows, span):
    actual_df = sequences.with_next_within(rows, ["key"], "time", ["time"], HOUR, span)
    expected = [
        (key, ts, next_ts if next_ts and next_ts - ts <= HOUR else None)
        for key, ts, _, next_ts, _ in neighbours()
    ]
    assert values(actual_df, "key", "time", "next.time") == expected


@parametrize_span
@pytest.mark.parametrize("min_length", [1, 4])
def test_equal_value_runs(rows, span, min_length):
    expected = []
    for key, series in SERIES.items():
        runs = [
            [time for time, _ in run]
            for _, run in groupby(series, key=lambda row: row[1])
        ]
        for run, next_run in zip_longest(runs, runs[1:], fillvalue=[None]):
            if len(run) >= min_length:
                expected.append((key, run[0], run[-1], len(run), next_run[0]))
    actual_df = sequences.equal_value_runs(
        rows, ["key"], "time", "value", min_length=min_length, span=span
    )
    assert (
        values(actual_df, "key", "run_start", "run_end", "run_length", "next_start")
        == expected
    )


@parametrize_span
def test_with_trailing_count(rows, span):
    expected = [
        (key, time, sum(time - HOUR < other_time <= time for other_time, _ in series))
        for key, series in SERIES.items()
        for time, _ in series
    ]
    assert (
        values(
            sequences.with_trailing_count(rows, ["key"], "time", HOUR, "n", span),
            "key",
            "time",
            "n",
        )
        == expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_with_boundary_count(spark, rows, inclusive):
    boundaries = [SERIES["hot"][index][0] for index in (40, 41, 41, 200, 300)]
    boundaries_df = frame(
        spark, [(boundary,) for boundary in [*boundaries, None]], "mark timestamp_ntz"
    )
    actual_df = intervals.with_boundary_count(
        rows, "time", boundaries_df, "n", inclusive=inclusive
    )
    expected = [
        (
            key,
            time,
            sum(
                boundary < time or (inclusive and boundary == time)
                for boundary in boundaries
            ),
        )
        for key, time, *_ in neighbours()
    ]
    assert values(actual_df, "key", "time", "n") == expected


def test_sessions_can_be_merged_incrementally(rows):
    def sessionize(df):
        return intervals.merge_spans(
            intervals.activity_spans(df, ["key"], "time", HOUR), ["key"], HOUR
        )

    partial_dfs = [
        sessionize(rows.filter(predicate))
        for predicate in (F.hash("time") < 0, F.hash("time") >= 0)
    ]
    sessions_df = intervals.merge_spans(merge.union_by_name(partial_dfs), ["key"], HOUR)
    expected_ends = [
        (key, ts)
        for key, ts, _, next_ts, _ in neighbours()
        if next_ts is None or next_ts - ts > HOUR
    ]
    assert values(sessions_df, "key", "session_end") == expected_ends
    assert sum(values(sessions_df, "row_count")) == len(neighbours())


def test_trailing_moments_are_unaffected_by_outlier_outside_window(spark):
    series = {
        step: 1e9 if step == 3 else 0.1 if step < 25 else step / 7
        for step in range(-5, 60)
        if step % 7
    }
    df = frame(
        spark,
        [("k", *item) for item in series.items()],
        "key string, step long, value double",
    )
    actual = with_trailing_moments(df, ["key"], col("step"), "value", 10).collect()
    assert len(actual) == len(series)
    for row in actual:
        window = [
            value for step, value in series.items() if row.step - 10 <= step < row.step
        ]
        assert row.trailing_count == len(window)
        assert row.trailing_mean == pytest.approx(
            statistics.mean(window) if window else None
        )
        assert row.trailing_stddev == pytest.approx(
            statistics.stdev(window) if len(window) > 1 else None
        )


@pytest.mark.parametrize("wins", [GREATEST, SMALLEST])
def test_first_per_key_matches_min_by_aggregation(rows, wins):
    precedence = {"value": SMALLEST, "time": wins}
    aggregated_df = rows.groupBy("key").agg(
        min_by("time", to_min_sort_key(rows, precedence)).alias("time")
    )
    assert values(first_per_key(rows, ["key"], precedence), "key", "time") == values(
        aggregated_df, "key", "time"
    )


def test_upsert_matches_null_keys_and_uses_source_schema(spark):
    target_df = frame(
        spark,
        [(None, 1, "x"), ("a", 2, "x"), ("b", 3, "x")],
        "key string, value int, dropped string",
    )
    source_df = frame(
        spark,
        [(None, 4, "y"), ("b", 5, "y"), ("c", 6, "y")],
        "key string, value int, added string",
    )
    merged_df = merge.upsert(target_df, source_df, ["key"])
    assert values(merged_df, *merged_df.columns) == [
        (None, 4, "y"),
        ("a", 2, None),
        ("b", 5, "y"),
        ("c", 6, "y"),
    ]


def test_duplicate_candidates_include_null_keys(spark):
    df = frame(spark, [(None,), (None,), ("a",), ("b",), ("b",)], "key string")
    assert values(find_duplicate_candidates(df, ["key"]), "key") == [
        None,
        None,
        "b",
        "b",
    ]


def test_snapshot_adds_scd_version_only_for_new_or_changed_status(spark):
    now = START + HOUR
    versions = [
        (name, name, "old", "online", START, START, START, None)
        for name in ("changed", "gone", "moved")
    ]
    states = [
        ("changed", "old", "offline"),
        ("moved", "new", "online"),
        ("new", "new", "online"),
        (None, "", "online"),
    ]
    schema = "device_id string, building_id string, status_normalized string, observed_at timestamp_ntz"
    current_df = frame(spark, [(*state, now) for state in states], schema)

    def update_history(history_df):
        return apply_snapshot(
            history_df, current_df, "device_id", ["status_normalized"], now
        )

    updated_df = update_history(
        frame(spark, versions, DATASET_TABLES["status_history"])
    )
    assert values(updated_df, "device_id", "valid_from", "valid_to", "building_id") == [
        ("changed", START, now, "old"),
        ("changed", now, None, "old"),
        ("gone", START, None, "old"),
        ("moved", START, None, "old"),
        ("new", now, None, "new"),
    ]
    assert len(set(values(updated_df, "scd_id"))) == 5
    assert values(update_history(updated_df), *updated_df.columns) == values(
        updated_df, *updated_df.columns
    )
