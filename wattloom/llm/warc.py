"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to a bundle, a
frame and an offset within that frame. Tasks write the bundles through ``pyarrow.fs``, and Spark commits the index.
Only indexed records belong to the archive, so orphan files from failed or retried tasks are never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.seekable import FrameReader, FrameWriter
from wattloom.sources.files import escape_glob, full_uri, resolve_arrow_filesystem
from wattloom.sources.scratch import materialized

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# The standard WARC profile for a revisit record whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_CHUNK = 256
_BYTES_PER_READER = 64 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Uncompressed target sizes: ``frame_bytes`` per frame, which a lookup decompresses, and ``bundle_bytes`` per file."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 128 << 20
    level: int = 3


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive in ``archive_dir`` on shared storage.

    Payloads are deduplicated: the smallest page_id gets a response record, and the others get revisit records with no
    payload. ``captured_at`` is the record date in UTC. The write fails if the directory already contains an archive.

    Null html is written as an empty payload, and an oversized page gets its own frame. A null URL is stored as
    about:blank, and whitespace and non-ASCII characters in URLs are percent-encoded. A null page_id sorts last. Rows
    with the same page_id and html are all written under the same record id. Other columns are ignored, and empty
    input produces an empty archive.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("long").alias("page_id")
    page_key = struct(page_id, unhex(sha2(payload, 256)).alias("content")).alias("page")
    keyed_pages = pages.select(page_key, "url", payload.alias("payload"))

    with materialized(keyed_pages.select("page", "page.*")) as keys:
        payload_groups = keys.groupBy("content").agg(
            F.min("page_id").alias("original"), count("*").alias("copies")
        )
        with materialized(payload_groups.where("copies > 1")) as duplicate_groups:
            duplicates = keys.join(duplicate_groups, "content").where(
                ~col("page_id").eqNullSafe(col("original"))
            )
            with materialized(
                duplicates.select("page", "original").distinct()
            ) as revisits:
                records = keyed_pages.join(revisits, "page", "left").select(
                    "page.page_id", "url", "payload", "original"
                )
                write_partition = partial(
                    _write_bundles,
                    full_uri(spark, f"{archive_dir}/bundles"),
                    captured_at,
                    layout,
                )
                records.mapInArrow(
                    write_partition, from_arrow_schema(_INDEX_SCHEMA)
                ).write.parquet(f"{archive_dir}/index")


def read_records(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose record_id is in ``record_ids``. Only the required frames are read.

    The columns are record_id, record_type, page_id, url, refers_to_record, payload_digest and payload, which is null
    for revisit records. A corrupt frame or a payload digest mismatch fails the read.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        escape_glob(f"{archive_dir}/index")
    )
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_READER, spark.sparkContext.defaultParallelism
    )
    sorted_index = index.repartitionByRange(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    read_partition = partial(_read_frames, full_uri(spark, f"{archive_dir}/bundles"))
    return sorted_index.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[str, bytes]:
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _UNKNOWN_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return fields["WARC-Record-ID"], b"".join(
        [header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _digest(payload) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def _write_bundles(
    uri: str,
    captured_at: datetime,
    layout: ArchiveLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages and yield their index entries. Each completed bundle is renamed to its content hash."""
    filesystem, bundle_dir = resolve_arrow_filesystem(uri)
    filesystem.create_dir(bundle_dir)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    records = (_format_record(date, **page) for page in _iter_rows(batches))
    for first_record in records:
        temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}.tmp"
        entries = []
        size = 0
        content_hash = hashlib.sha1()
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            writer = FrameWriter(file, layout.frame_bytes, layout.level)
            for record_id, record in chain([first_record], records):
                entries.append((record_id, *writer.add(record), len(record)))
                content_hash.update(record)
                size += len(record)
                if size >= layout.bundle_bytes:
                    break
            writer.finish()
        bundle_name = f"{content_hash.hexdigest()}.warc.zst"
        filesystem.move(temp_path, f"{bundle_dir}/{bundle_name}")
        yield pa.record_batch(
            [*zip(*entries), [bundle_name] * len(entries)], schema=_INDEX_SCHEMA
        )


def _read_frames(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, bundle_dir = resolve_arrow_filesystem(uri)
    for bundle_name, bundle_entries in groupby(
        _iter_rows(batches), itemgetter("bundle")
    ):
        with filesystem.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
            reader = FrameReader(file)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                frame = reader.frame(frame_index)
                records = (
                    frame[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, records)), schema=_RECORD_SCHEMA
                )
