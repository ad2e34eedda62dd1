"""Explicit schemas for the input tables. All timestamps are ``timestamp_ntz`` values in UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The ten fields of a reading, shared by the landing files and the raw table.
READING_TYPES = {
    "ingestion_batch_id": TEXT,
    "event_id": TEXT,
    "device_id": TEXT,
    "building_id": TEXT,
    "timestamp": TIME,
    "energy_consumption": NUMBER,
    "temperature": NUMBER,
    "status": TEXT,
    "ingested_at": TIME,
    "source_file": TEXT,
}
READING_SCHEMA = build_schema(**READING_TYPES)
READING_COLUMNS = tuple(READING_TYPES)

DATASET_TABLES = {
    "meter_readings": READING_SCHEMA,
    "pilot_readings": READING_SCHEMA,
    "landing_lines": build_schema(file_name=TEXT, line_no=COUNT, line_text=TEXT),
    "landing_files": build_schema(file_name=TEXT, uploaded_at=TIME, size_bytes=COUNT),
    "device_registry": build_schema(
        device_id=TEXT,
        building_id=TEXT,
        device_kind=TEXT,
        installed_at=TIME,
        retired_at=TIME,
    ),
    "status_history": build_schema(
        scd_id=TEXT,
        device_id=TEXT,
        building_id=TEXT,
        status_normalized=TEXT,
        observed_at=TIME,
        updated_at=TIME,
        valid_from=TIME,
        valid_to=TIME,
    ),
    "fault_reviews": build_schema(
        review_id=COUNT,
        device_id=TEXT,
        event_hour=TIME,
        is_fault=BooleanType(),
        reviewed_at=TIME,
    ),
    "scheduled_runs": build_schema(
        run_id=COUNT, execution_date=DATE, attempt=IntegerType(), started_at=TIME
    ),
}
