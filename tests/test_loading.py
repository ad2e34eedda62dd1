"""Test writing, listing and reading landing files. All files are synthetic, including corrupted ones."""

import gzip
import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import (
    frame,
    to_json_line,
    reading,
    create_readings_df,
    upload,
    values,
)
from tests.comparison import assert_same_rows
from wattloom.schemas import DATASET_TABLES
from wattloom.sources.landing import (
    land_lines,
    land_readings,
    list_uploads,
    parsed_uploads,
    read_landed_readings,
    scan_lines,
)

RUN_AT = datetime(2026, 1, 2, 1)
NEXT_RUN_AT = RUN_AT + timedelta(days=1)


def test_landed_lines_have_all_fields(spark, landing_dir):
    row = reading("2025-03-09 02:30:00.000120", None, status=None)
    land_readings(create_readings_df(spark, row), str(landing_dir))
    (path,) = landing_dir.glob("year=2026/month=01/*/*.json.gz")
    timestamps = {
        "timestamp": "2025-03-09T02:30:00.000120",
        "ingested_at": "2026-01-02T00:30:00.000000",
    }
    assert json.loads(gzip.decompress(path.read_bytes())) == row | timestamps


def test_overwriting_batch_preserves_other_batches(spark, landing_dir):
    first, second = (
        reading(energy=1.0, ingestion_batch_id=batch)
        for batch in ("20260102000000", "20260103000000")
    )
    land_readings(create_readings_df(spark, first, second), str(landing_dir))
    land_readings(
        create_readings_df(spark, second | {"energy_consumption": 2.0}),
        str(landing_dir),
    )
    assert values(
        read_landed_readings(spark, str(landing_dir)), "energy_consumption"
    ) == [1.0, 2.0]


def test_failed_write_leaves_landing_dir_unchanged(spark, landing_dir):
    batch_df = create_readings_df(spark, reading())
    land_readings(batch_df, str(landing_dir))
    paths_before = set(landing_dir.rglob("*"))
    with pytest.raises(Exception, match="feed broke"):
        land_readings(
            batch_df.repartition(1).withColumn("status", raise_error("feed broke")),
            str(landing_dir),
        )
    assert set(landing_dir.rglob("*")) == paths_before


def test_list_uploads_recurses_and_handles_special_characters(spark, tmp_path):
    root = tmp_path / "é + 100% [landing]"
    names = [
        "a.jsonl",
        "year=2020/b.jsonl",
        "year=2020/month=01/c d.jsonl",
        "year=2026/month=01/x/y/z.jsonl",
    ]
    for name in [
        *names,
        "_temporary/0/e.jsonl",
        "year=2026/month=01/x/.hidden/f.jsonl",
    ]:
        upload(root, name, reading())
    actual = values(list_uploads(spark, str(root)), "upload", "paths")
    assert actual == [(name, [f"file://{root / name}"]) for name in names]


def test_large_batch_is_split_into_multiple_compressed_files(
    spark, landing_dir, monkeypatch
):
    monkeypatch.setattr("wattloom.sources.landing.LINES_PER_FILE", 40)
    batch_df = create_readings_df(spark, *[reading(energy=i) for i in range(100)])
    land_readings(batch_df, str(landing_dir))
    line_counts = [
        gzip.decompress(path.read_bytes()).count(b"\n")
        for path in landing_dir.rglob("part-*")
    ]
    assert sorted(line_counts) == [20, 40, 40]
    assert_same_rows(
        read_landed_readings(spark, str(landing_dir)),
        batch_df,
        ignore=["batch_year", "batch_month"],
    )


def test_multipart_uploads_are_compressed_and_lines_numbered_without_shuffle(
    spark, landing_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = [
        ("a.jsonl", line_no, to_json_line(reading(energy=line_no)))
        for line_no in (1, 3)
    ]
    land_lines(frame(session, lines, DATASET_TABLES["landing_lines"]), str(landing_dir))
    (path,) = landing_dir.rglob("part-*.gz")
    with parsed_uploads(scan_lines(session, [str(path)]), str(landing_dir)) as uploads:
        assert values(
            uploads.lines.filter("outcome = 'loaded'"), "line_no", "energy_consumption"
        ) == [(1, 1), (3, 3)]
        uploads.lines.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
