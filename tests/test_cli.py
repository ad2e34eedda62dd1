import pytest

from tests.builders import reading, create_readings_df, upload, values
from wattloom.cli import main
from wattloom.plans.build import rebuild_events
from wattloom.sources.warehouse import Warehouse


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_nightly_steps_run_as_separate_commands(
    spark, warehouse, landing_dir, tmp_path, run
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "result"
    create_readings_df(
        spark, reading("2026-01-01 23:00", 2.0), reading("2026-01-01 23:15", 4.0)
    ).write.parquet(str(feed_dir))
    assert (
        run(
            "ingest",
            "--feed",
            feed_dir,
            "--landing",
            landing_dir,
            "--run-at",
            "2026-01-02T01:00",
        )
        == 0
    )
    for command in ("compact", "build", "snapshot"):
        assert run(command) == 0
    assert values(warehouse.status_history.read(), "status_normalized") == ["online"]

    assert run("check", "--run-at", "2026-01-02T03:00-03:00") == 1
    assert run("check", "--run-at", "2026-01-02T06:00", "--max-age-hours", 7) == 0
    assert [
        run("freshness", "--run-at", time)
        for time in ("2026-01-02T13:00", "2026-01-02T13:01")
    ] == [0, 1]

    statement = """SELECT building_avg_energy_kwh, events_received FROM mart_building_energy_kpis
                   JOIN intermediate_device_daily_quality USING (building_id, event_date)"""
    assert run("sql", statement, "--output", output_dir) == 0
    assert [tuple(row) for row in spark.read.parquet(str(output_dir)).collect()] == [
        (3.0, 2)
    ]


def test_replay_rebuilds_warehouse_from_streamed_files(
    spark, warehouse, landing_dir, tmp_path, run
):
    upload(landing_dir, "1.jsonl", reading(energy=2.0), reading(energy=3.0))
    assert run("stream", "--landing", landing_dir) == 0
    replayed = Warehouse(spark, str(tmp_path / "replayed"))
    assert (
        main(["replay", "--warehouse", replayed.root, "--landing", str(landing_dir)])
        == 0
    )
    for target in (warehouse, replayed):
        assert values(target.events.read(), "energy_consumption_kwh") == [3.0]


def test_query_runs_by_name(spark, awkward_dir, capsys):
    assert main(["query", "latest_device_status", "--data", awkward_dir]) == 0
    assert "observed_at" in capsys.readouterr().out


def test_nightly_applies_limits_from_cli_options(
    spark, warehouse, landing_dir, tmp_path, run, capsys
):
    rebuild_events(
        warehouse,
        create_readings_df(
            spark, reading("2026-01-09 15:00", ingested_at="2026-01-10")
        ),
    )
    feed = [
        reading(time, ingested_at="2026-01-10")
        for time in ("2026-01-04 15:00", "2026-01-04 14:45", "2027-01-01")
    ]
    create_readings_df(spark, *feed).write.parquet(str(tmp_path / "feed"))
    limit_args = [
        "--lookback-days",
        5,
        "--max-age-hours",
        10,
        "--skip-future",
        "--reset-attempts",
    ]
    nightly_args = [
        "--landing",
        landing_dir,
        "--land",
        tmp_path / "feed",
        "--run-at",
        "2026-01-10T01:00",
    ]
    assert (
        run("nightly", *nightly_args, *limit_args)
        == run("purge")
        == run("publish", "--name", "fleet")
        == 0
    )
    assert "fleet_mart.building_energy_kpis" in capsys.readouterr().out
    assert spark.table("fleet_staging.events").count() == 2
