"""Landing folder I/O: replayable JSON Lines files, partitioned by their batch's ``year=YYYY/month=MM``.

An upload is normally a single file, identified by its path relative to the landing folder. A multipart
upload has one folder per part, ``upload=<file name digest>@<part's first line number>``, each holding one
file that starts with the header ``#<digest> <URL-encoded file name>``. This layout lets Spark write an upload
of any name, since it can't choose output file names and shouldn't write a huge file in a single task.
In-progress uploads (``*.tmp``) are ignored, as are files starting with ``.`` or ``_``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    instr,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    replace,
    sequence,
    sha2,
    substr,
    timestamp_millis,
    unix_micros,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from wattloom.functions.identifiers import extract_batch_year_month
from wattloom.functions.times import EPOCH, TICK, at, to_utc_date, to_naive_utc
from wattloom.operators.placement import in_even_ranges, can_write_without_shuffle
from wattloom.schemas import READING_COLUMNS, READING_TYPES, TEXT, build_schema
from wattloom.sources import files
from wattloom.sources.jsonl import WRITE_OPTIONS, is_bad, is_loaded, parse_lines
from wattloom.sources.listing import list_files
from wattloom.sources.scratch import materialized

# An upload is keyed by its path (the file name digest for multipart uploads) and its upload time, because the same
# name can be re-uploaded with new content.
UPLOAD_KEY = ("upload", "uploaded_at")

# By default, the file stream source ignores files more than a week older than the latest one it has seen, and
# processes the entire backlog in a single micro-batch.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 64 * 2**30}

# The fields of Spark's file metadata that identify a file block (input split).
_BLOCK_KEY = ["file_path", "file_modification_time", "file_block_start"]
_PART_FOLDER_PATTERN = r"/upload=([0-9a-f]{64})@(-?[0-9]+)/[^/]+\z"
_PART_HEADER_PATTERN = r"\A#([0-9a-f]{64}) (\S*)\z"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# JSON Lines repeats every field name, so files are compressed. Gzip isn't splittable: one task reads each file.
_COMPRESSION = "gzip"
LINES_PER_FILE = 250_000


def _to_folder_name(text: Column) -> Column:
    """URL-encode ``text`` with ``~`` in place of ``%``, so that it is safe in any file system path or URI."""
    return replace(replace(url_encode(text), lit("*"), lit("%2A")), lit("%"), lit("~"))


def _from_folder_name(name: Column) -> Column:
    return url_decode(replace(name, lit("~"), lit("%")))


def _month_folders(file_name: Column) -> dict[str, Column]:
    year, month = extract_batch_year_month(file_name)
    return {"year": _to_folder_name(year), "month": _to_folder_name(month)}


@contextmanager
def _arriving(spark: SparkSession, landing_dir: str, depth: int) -> Iterator[str]:
    """Yield a hidden staging folder and, on success, commit its partitions at ``depth`` to ``landing_dir``.

    Landed files may be the only copy of their readings, so replaced partitions are archived under ``_replaced``.
    """
    staging = files.ManagedFolder(spark, landing_dir, "_arriving")

    def commit_partitions(parent: str, remaining_depth: int) -> None:
        for name in files.list_names(spark, staging.path + parent, "*=*"):
            folder = f"{parent}/{name}"
            if files.exists(spark, landing_dir + folder):
                if remaining_depth > 1:
                    commit_partitions(folder, remaining_depth - 1)
                    continue
                files.move(
                    spark,
                    landing_dir + folder,
                    f"{landing_dir}/_replaced/by{staging.name}{folder}",
                )
            files.move(spark, staging.path + folder, landing_dir + folder)

    try:
        yield staging.path
        commit_partitions("", depth)
    finally:
        staging.delete()


def land_readings(readings: DataFrame, landing_dir: str, delivery_id: str = "") -> None:
    """Write ``readings`` as gzipped JSON Lines, with one partition per batch and ``delivery_id``.

    Rewriting a batch for the same delivery replaces only that partition; its old files are archived under
    ``_replaced``. Partition names combine a batch ID prefix with a hash, which distinguishes IDs of any length.

    Readings are shuffled into partitions of bounded size only if the input partitions are too large or span too many
    output partitions.
    """
    batch_id = col("ingestion_batch_id")
    batch = concat_ws(
        "-",
        _to_folder_name(left(batch_id, lit(14))),
        F.hex(xxhash64(batch_id, lit(delivery_id))),
    )
    partition_columns = {**_month_folders(col("source_file")), "batch": batch}
    df = readings.select(*READING_COLUMNS)
    partition_key = [*extract_batch_year_month(col("source_file")), batch_id]
    if not can_write_without_shuffle(df, partition_key):
        df = in_even_ranges(df, [*partition_key, "device_id", "timestamp"], df.count())
    output_df = df.withColumns(partition_columns)
    with _arriving(
        readings.sparkSession, landing_dir, len(partition_columns)
    ) as staging_dir:
        writer = output_df.write.mode("append").options(
            **WRITE_OPTIONS, maxRecordsPerFile=LINES_PER_FILE
        )
        writer.partitionBy(*partition_columns).json(
            staging_dir, compression=_COMPRESSION
        )


def land_delivery(readings: DataFrame, landing_dir: str, run_at: datetime) -> None:
    """Append the ``readings`` of the run at ``run_at`` to the landing folder, keeping earlier files of the same batches.

    The write is idempotent for the same rows and run time, so a retry doesn't modify files that may have been loaded.
    """
    spark = readings.sparkSession
    checksum = readings.agg(
        F.sum(xxhash64(*READING_COLUMNS).cast("decimal(38, 0)"))
    ).first()[0]
    delivery_id = f"{to_naive_utc(run_at):%Y%m%dT%H%M%S%f}_{checksum}"
    marker_path = f"{landing_dir}/_deliveries/{delivery_id}.json"
    if not files.exists(spark, marker_path):
        land_readings(readings, landing_dir, delivery_id)
        files.write_metadata(spark, marker_path, "landed")


def read_landed_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the output of :func:`land_readings`, with the partition values as ``batch_year`` and ``batch_month``.

    The job fails on the first malformed line. Use :func:`parsed_uploads` for files from other producers.
    """
    schema = build_schema(**READING_TYPES, year=TEXT, month=TEXT, batch=TEXT)
    readings = spark.read.schema(schema).json(
        files.escape_glob(landing_dir), mode="FAILFAST"
    )
    return readings.select(
        *READING_COLUMNS,
        _from_folder_name(col("year")).alias("batch_year"),
        _from_folder_name(col("month")).alias("batch_month"),
    )


def land_lines(
    lines: DataFrame, landing_dir: str, lines_per_part: int = 100_000
) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as multipart uploads.

    Gaps in ``line_no`` are padded with blank lines to preserve line numbers.
    """
    line_no = col("line_no")
    position = col("position")
    digest = sha2("file_name", 256)
    header = concat(lit("#"), digest, lit(" "), url_encode("file_name"))
    text = (
        when(position == line_no, col("line_text"))
        .when(position == col("first_line"), header)
        .otherwise("")
    )
    part_window = Window.partitionBy("file_name", "part").orderBy(line_no)
    first_line = first(line_no).over(part_window) - 1
    partition_columns = {
        **_month_folders(col("file_name")),
        "upload": concat_ws("@", digest, "first_line"),
    }
    padded_lines = (
        lines.withColumn("part", line_no - pmod(line_no, lit(lines_per_part)))
        .withColumns(
            {
                "first_line": first_line,
                "gap_start": coalesce(lag(line_no).over(part_window) + 1, first_line),
            }
        )
        .withColumns(partition_columns)
        .withColumn("position", explode(sequence("gap_start", line_no)))
        .sortWithinPartitions(*partition_columns, "position")
        .select(*partition_columns, text.alias("value"))
    )
    with _arriving(
        lines.sparkSession, landing_dir, len(partition_columns)
    ) as staging_dir:
        padded_lines.write.mode("append").partitionBy(*partition_columns).text(
            staging_dir, compression=_COMPRESSION, lineSep="\n"
        )


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _file_columns(
    spark: SparkSession, landing_dir: str, uri: Column, modified: Column
) -> list[Column]:
    """Return the columns for a file's ``upload``, its ``first_line`` within that upload, and ``modified_at``."""
    path = _decode_uri(uri)
    root = _decode_uri(
        lit(files.absolute_uri_path(spark, landing_dir).rstrip("/") + "/")
    )
    relative_path = substr(path, instr(path, root) + length(root))
    first_line = regexp_extract(uri, _PART_FOLDER_PATTERN, 2).try_cast("long")
    return [
        when(first_line.isNull(), relative_path)
        .otherwise(regexp_extract(uri, _PART_FOLDER_PATTERN, 1))
        .alias("upload"),
        coalesce(first_line, lit(1)).alias("first_line"),
        (at(EPOCH) + lit(TICK) * unix_micros(modified)).alias("modified_at"),
    ]


def _is_complete(name: Column) -> Column:
    return ~name.endswith(".tmp") & ~name.endswith("._COPYING_")


def list_uploads(spark: SparkSession, landing_dir: str, folders: str = "") -> DataFrame:
    """Return one row per ``upload``, with ``uploaded_at`` and the ``paths`` of its parts, without opening any files.

    Month partitions are listed in parallel. Pass a glob such as ``year=2026/month={01,02}`` as ``folders`` to
    restrict the listing.
    """
    uri = col("uri")
    return (
        list_files(spark, landing_dir, folders)
        .filter(_is_complete(uri) & (col("size") > 0))
        .select(
            uri,
            *_file_columns(
                spark, landing_dir, uri, timestamp_millis("modified_millis")
            ),
        )
        .groupBy("upload")
        .agg(
            F.max("modified_at").alias("uploaded_at"),
            collect_list(_decode_uri(uri)).alias("paths"),
        )
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    block_columns = [f"_metadata.{name}" for name in _BLOCK_KEY]
    return text_df.filter(_is_complete(col("_metadata.file_name"))).select(
        *block_columns, col("value").alias("line_text")
    )


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the files at ``paths`` as input for :func:`parsed_uploads`."""
    return _select_lines_with_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(
            [files.escape_glob(path) for path in paths]
        )
    )


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of files arriving in ``landing_dir``. Pass each micro-batch to :func:`parsed_uploads`."""
    reader = spark.readStream.options(**STREAM_OPTIONS, **_TEXT_OPTIONS)
    return _select_lines_with_metadata(reader.text(landing_dir))


@dataclass(frozen=True)
class ParsedUploads:
    """Parsed uploads. Both DataFrames have ``file_name``, ``uploaded_at`` and the upload's ``bad_lines`` count.

    ``lines`` has one row per line, with ``line_no`` and the columns from :func:`~wattloom.sources.jsonl.parse_lines`.
    ``blocks`` has one row per file block (input split), with its ``upload``, its ``good_lines`` count and their
    ``event_dates``. Use it for cheap file-level queries.
    """

    lines: DataFrame
    blocks: DataFrame


def _strip_headers(scanned: DataFrame) -> DataFrame:
    """Blank out each part's header line and extract its file name into ``declared_name``."""
    text = col("line_text")
    digest_matches_folder = regexp_extract(
        text, _PART_HEADER_PATTERN, 1
    ) == regexp_extract("file_path", _PART_FOLDER_PATTERN, 1)
    is_header = (
        text.startswith("#") & text.rlike(_PART_HEADER_PATTERN) & digest_matches_folder
    )
    declared_name = when(
        is_header, url_decode(regexp_extract(text, _PART_HEADER_PATTERN, 2))
    )
    return scanned.withColumns(
        {
            "declared_name": declared_name,
            "line_text": when(is_header, "").otherwise(text),
        }
    )


def _block_summaries(parsed_lines: DataFrame, landing_dir: str) -> DataFrame:
    upload_window = Window.partitionBy("upload")
    part_window = Window.partitionBy("upload", "first_line").orderBy("file_block_start")
    preceding_line_count = F.sum("lines").over(part_window) - col("lines")
    return (
        parsed_lines.groupBy(*_BLOCK_KEY)
        .agg(
            F.min("position").alias("start"),
            F.max("declared_name").alias("declared_name"),
            count("*").alias("lines"),
            count_if(is_loaded()).alias("good_lines"),
            count_if(is_bad()).alias("bad"),
            collect_set(to_utc_date(col("timestamp"))).alias("event_dates"),
        )
        .select(
            "*",
            *_file_columns(
                parsed_lines.sparkSession, landing_dir, *map(col, _BLOCK_KEY[:2])
            ),
        )
        .withColumn(
            "file_name", coalesce(F.max("declared_name").over(upload_window), "upload")
        )
        .withColumns(
            {
                "uploaded_at": F.max("modified_at").over(upload_window),
                "bad_lines": F.sum("bad").over(upload_window),
            }
        )
        .withColumn("shift", col("first_line") + preceding_line_count - col("start"))
        .drop("start", "declared_name", "lines", "bad")
    )


@contextmanager
def parsed_uploads(scanned: DataFrame, landing_dir: str) -> Iterator[ParsedUploads]:
    """Parse and number freshly ``scanned`` lines once. The result is only valid inside the ``with`` block.

    Large files are split into blocks across tasks, so a line's number is its position within its block plus
    the line counts of the preceding blocks.
    """
    indexed_lines = _strip_headers(scanned).withColumn(
        "position", monotonically_increasing_id()
    )
    with (
        materialized(parse_lines(indexed_lines)) as parsed_lines,
        materialized(_block_summaries(parsed_lines, landing_dir)) as blocks,
    ):
        line_no = (col("position") + col("shift")).alias("line_no")
        columns = [
            "file_name",
            "uploaded_at",
            line_no,
            "bad_lines",
            "outcome",
            *READING_COLUMNS,
            "rejected_text",
        ]
        # Broadcast the block summaries (roughly one row per file) to avoid shuffling the lines.
        yield ParsedUploads(
            parsed_lines.join(broadcast(blocks), _BLOCK_KEY).select(*columns), blocks
        )
