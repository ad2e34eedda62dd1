"""Publish a warehouse to the Spark catalog, with one database per layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wattloom.functions.times import to_utc_date
from wattloom.models.rollups import daily_quality_sql
from wattloom.operators.merge import union_by_name
from wattloom.sources.registration import create_database
from wattloom.sources.table import Table
from wattloom.sources.warehouse import Warehouse

QUALITY_VIEW = "intermediate/device_daily_quality"

# Maps each main relation to its model name and date column.
_MAIN_RELATIONS = {
    "events": ("events", "event_date"),
    "device_hourly_energy": ("hourly", "event_date"),
    "device_daily_quality": ("quality", "event_date"),
    "building_energy_kpis": ("kpis", "event_date"),
    "energy_anomalies": ("anomalies", "event_date"),
    "device_status": ("history", "valid_from"),
}


def publish_table(warehouse: Warehouse, table: Table) -> str:
    """Register ``table`` in the catalog and return its catalog name. Writers keep the entry up to date."""
    name = warehouse.catalog_name(warehouse.place_of(table))
    table.register(name)
    return name


def publish_quality_view(warehouse: Warehouse) -> DataFrame:
    """Create the daily quality view if missing and return it. It queries events by table name, so is never stale."""
    spark = warehouse.spark
    view_name = warehouse.catalog_name(QUALITY_VIEW)
    events_table = publish_table(warehouse, warehouse.events)
    create_database(spark, view_name, warehouse.folder(QUALITY_VIEW))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view_name} AS {daily_quality_sql(events_table)}"
    )
    return spark.table(view_name)


def publish_warehouse(warehouse: Warehouse) -> dict[str, str]:
    """Publish every stored table and the quality view, and return their catalog names keyed by ``<layer>_<table>``."""
    names = {
        short_name: publish_table(warehouse, table)
        for short_name, table in warehouse.stored_tables().items()
    }
    if warehouse.events.exists():
        publish_quality_view(warehouse)
        names[QUALITY_VIEW.replace("/", "_")] = warehouse.catalog_name(QUALITY_VIEW)
    return names


def catalog_inventory(spark: SparkSession, warehouse_name: str) -> DataFrame:
    """Return the layer, materialization, row count and latest date of each main relation, using only the catalog."""
    return union_by_name(
        spark.table(f"{database.name}.{relation.name}").agg(
            lit(model).alias("model"),
            lit(database.name.rpartition("_")[2]).alias("layer"),
            lit("view" if relation.tableType == "VIEW" else "table").alias(
                "materialized"
            ),
            count("*").alias("row_count"),
            to_utc_date(F.max(date_col)).alias("newest_date"),
        )
        for database in spark.catalog.listDatabases(f"{warehouse_name}_*")
        if database.name.rpartition("_")[0] == warehouse_name.lower()
        for relation in spark.catalog.listTables(database.name)
        if relation.name in _MAIN_RELATIONS and not relation.isTemporary
        for model, date_col in [_MAIN_RELATIONS[relation.name]]
    )
