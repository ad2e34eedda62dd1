"""Check the physical plan properties that the core models rely on for performance."""

import re

import pytest

from wattloom.analytics.queries import device_availability
from wattloom.defaults import AS_OF
from wattloom.models.events import to_events, clean_events
from wattloom.models.queries import building_quality_rollup, latest_device_status
from wattloom.operators.merge import union_by_name
from wattloom.quality.queries import stale_devices
from wattloom.quality.rules import evaluate
from wattloom.quality.suite import declared_checks, summaries_for_checks
from wattloom.sources.dataset import read_readings


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    for df in (
        clean_events(read_readings(spark, awkward_dir)),
        latest_device_status(spark, awkward_dir),
    ):
        _, before_shuffle = plan_of(df).split("Exchange")
        assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_rollups_do_not_compute_event_keys(spark, awkward_dir, plan_of):
    assert "md5" not in plan_of(building_quality_rollup(spark, awkward_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(stale_devices(spark, awkward_dir), "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ingested_at", plan)
    assert (
        "ReadSchema: struct<device_id:string,timestamp:timestamp_ntz,ingested_at:timestamp_ntz>"
        in plan
    )


def executed_plan(plan_of, df) -> str:
    df.collect()
    return plan_of(df).partition("== Initial Plan ==")[0]


def test_check_suite_scans_readings_once(spark, awkward_dir, plan_of):
    summaries = summaries_for_checks(
        clean_events(read_readings(spark, awkward_dir)), declared_checks(AS_OF)
    )
    assert (
        executed_plan(plan_of, union_by_name(summaries.values())).count("FileScan") == 1
    )


def test_event_checks_scan_stored_events_twice(spark, awkward_dir, plan_of):
    checks = [check for check in declared_checks(AS_OF) if check.model == "events"]
    events_df = to_events(read_readings(spark, awkward_dir))
    assert plan_of(evaluate(checks, {"events": events_df})).count("FileScan") == 2


def test_device_availability_scans_readings_once(spark, awkward_dir, plan_of):
    plan = executed_plan(plan_of, device_availability(spark, awkward_dir))
    assert len(re.findall("FileScan .*ingested_at", plan)) == 1
