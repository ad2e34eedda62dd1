"""Test WARC round trips and compatibility with other tools. All pages and the corrupted bundle are synthetic."""

import base64
import hashlib
import shutil
from datetime import datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tests.builders import frame, values
from tests.llm.corpora import generate_text, with_conflicting_columns
from wattloom.llm.warc import ArchiveLayout, read_records, write_archive

CAPTURED_AT = datetime(2026, 1, 5)
SMALL_LAYOUT = ArchiveLayout(frame_bytes=3000, bundle_bytes=12_000)
PAGES_SCHEMA = "page_id long, url string, html string"

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n日本語\x00"
DISTINCT_PAYLOADS = [
    *(generate_text(seed) for seed in range(60)),
    WARC_LIKE_PAYLOAD,
    generate_text(0, 300_000),
]
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(DISTINCT_PAYLOADS)
    ),
    (70, "https://example.org/ä b\r\nWARC-Type: x", DISTINCT_PAYLOADS[3]),
    (None, None, DISTINCT_PAYLOADS[3]),
    *[(71, None, DISTINCT_PAYLOADS[3])] * 2,
    (81, "", None),
    (80, None, ""),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("crawl") / "an archive é"
    write_archive(
        with_conflicting_columns(frame(spark, PAGES, PAGES_SCHEMA)),
        str(archive_dir),
        CAPTURED_AT,
        SMALL_LAYOUT,
    )
    return archive_dir


def test_payloads_are_stored_once_with_duplicates_as_revisit_records(spark, archive):
    records = read_records(spark, str(archive)).collect()
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    assert {row.page_id: row.payload.decode() for row in responses.values()} == {
        **dict(enumerate(DISTINCT_PAYLOADS)),
        80: "",
    }
    revisits = [record for record in records if record.record_type == "revisit"]
    assert sorted(
        (row.page_id or -1, responses[row.refers_to_record].page_id, row.url)
        for row in revisits
    ) == [
        (-1, 3, "about:blank"),
        (70, 3, "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x"),
        (71, 3, "about:blank"),
        (71, 3, "about:blank"),
        (81, 80, "about:blank"),
    ]
    for record in records:
        payload = responses[record.refers_to_record or record.record_id].payload
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()


def test_bundle_is_valid_zstandard_with_trailing_seek_table(archive):
    bundles = [path.read_bytes() for path in archive.glob("bundles/*.warc.zst")]
    decompressor = zstandard.ZstdDecompressor()
    contents = [
        decompressor.stream_reader(bundle, read_across_frames=True).read()
        for bundle in bundles
    ]
    assert len(bundles) > 3 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert sum(
        content.count(b"\r\nWARC-Date: 2026-01-05T00:00:00Z\r\n")
        for content in contents
    ) == len(PAGES)
    assert all(bundle.endswith(bytes.fromhex("00b1ea928f")) for bundle in bundles)
    assert max(int.from_bytes(bundle[-9:-5], "little") for bundle in bundles) > 2


def test_index_lookup_reads_only_requested_frames(spark, archive, tmp_path):
    corrupted_dir = shutil.copytree(archive, tmp_path / "damaged")
    for path in corrupted_dir.glob("bundles/*.warc.zst"):
        path.write_bytes(bytes(20) + path.read_bytes()[20:])
    (corrupted_dir / "bundles/left by a lost task.warc.zst").write_bytes(b"half")
    index_df = spark.read.parquet(str(corrupted_dir / "index")).filter("frame > 0")
    assert (
        values(read_records(spark, str(corrupted_dir), index_df), "record_id")
        == values(index_df, "record_id")
        != []
    )
    with pytest.raises(PythonException):
        read_records(spark, str(corrupted_dir)).collect()


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException):
        write_archive(frame(spark, [], PAGES_SCHEMA), str(archive), CAPTURED_AT)
