from datetime import datetime, timedelta

import pytest

from tests.builders import frame, values
from wattloom.quality import rules
from wattloom.quality.integrity import find_history_violations
from wattloom.quality.repairs import repair_history
from wattloom.sources.dataset import read_table

NOON = datetime(2026, 1, 2, 12)
SCHEMA = "day int, key string, status string, amount double, time timestamp_ntz"


def checks(as_of: datetime) -> list[rules.Check]:
    return [
        rules.not_null("model", "key"),
        rules.unique("model", "key"),
        rules.accepted_values("model", "status", ["ok"]),
        rules.non_negative("model", "amount"),
        rules.null_ratio("model", "amount", 0.15),
        rules.recent_data("model", "time", as_of, timedelta(hours=6)),
    ]


@pytest.mark.parametrize("parts", [[], ["day"]])
@pytest.mark.parametrize(
    ("age", "stale"), [(timedelta(hours=6), 0), (timedelta(hours=6, microseconds=1), 1)]
)
def test_check_results_match_with_and_without_partitioning(spark, parts, age, stale):
    rows = [
        *[(1, "a", "odd", -1.0, NOON - timedelta(days=1))] * 3,
        (1, None, None, 0.15, None),
        (2, None, "odd", 0.1501, NOON),
        (None, "b", "OK", 0.0, None),
    ]
    model_checks = checks(NOON + age)
    results = rules.outcomes(
        model_checks,
        rules.findings(model_checks, {"model": frame(spark, rows, SCHEMA)}, parts),
    )
    assert dict(values(results, "check_name", "failing_rows")) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        "non_negative": 3,
        "null_ratio": 1,
        "recent_data": stale,
    }


def test_empty_model_passes_all_checks(spark):
    results = rules.evaluate(checks(NOON), {"model": frame(spark, [], SCHEMA)})
    assert values(results, "status") == [rules.PASS] * 6
    assert rules.all_passed(results)


def test_repaired_history_has_no_violations(spark, awkward_dir):
    history = read_table(spark, awkward_dir, "status_history")
    assert not find_history_violations(history).isEmpty()
    assert find_history_violations(repair_history(history)).isEmpty()
