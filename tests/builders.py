"""Helpers for building small test DataFrames. All readings are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schemas import DATASET_TABLES, READING_SCHEMA
from wattloom.sources.table import Table

DEVICE_ID = "BLD-001-DEV-001"


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def reading(
    time: str | datetime | None = "2026-01-01 10:00",
    energy: float | None = 1.0,
    **overrides,
) -> dict:
    """Build a valid reading, with ``overrides`` replacing the default field values."""
    timestamp = to_datetime(time)
    device_id = overrides.get("device_id", DEVICE_ID)
    row = {
        "ingestion_batch_id": "20260102000000",
        "event_id": f"{device_id}_{timestamp:%Y%m%d%H%M}" if timestamp else None,
        "device_id": device_id,
        "building_id": "BLD-001",
        "timestamp": timestamp,
        "energy_consumption": energy,
        "temperature": 20.0,
        "status": "online",
        "ingested_at": "2026-01-02 00:30",
        "source_file": "iot_energy_20260102000000.jsonl",
    } | overrides
    return row | {"ingested_at": to_datetime(row["ingested_at"])}


def to_json_line(row: dict) -> str:
    return json.dumps(row, default=datetime.isoformat)


def to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_dataset(
    source_dir: Path,
    target_dir: Path,
    extra_rows: dict[str, list],
    rows_per_group: int | None = None,
) -> None:
    """Copy the dataset from ``source_dir`` to ``target_dir``, appending ``extra_rows`` (keyed by table name)."""
    for name, schema in DATASET_TABLES.items():
        extra_table = to_arrow_table(extra_rows.get(name, []), schema)
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            extra_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            target_dir / f"{name}.parquet",
            rows_per_group,
        )


def frame(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_readings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, READING_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def upload(landing_dir: Path, name: str, *lines: dict | str) -> None:
    """Write a file to the landing directory to simulate a gateway upload."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else to_json_line(line)}\n"
            for line in lines
        ),
        "utf-8",
    )


def list_data_files(table: Table, partition: str = "*") -> set[Path]:
    return set(
        Path(table.location()).glob(f"{table.partition_by}={partition}/*.parquet")
    )
