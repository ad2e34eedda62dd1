"""Registration of stored tables in the Spark catalog. The tables are external, so dropping one deletes no files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wattloom.sources.files import absolute_path


def create_database(spark: SparkSession, relation_name: str, folder: str) -> None:
    """Create the database for ``relation_name`` if it doesn't exist, located in the parent of the relation's ``folder``."""
    database = relation_name.rpartition(".")[0]
    parent_dir = absolute_path(spark, folder).rpartition("/")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(parent_dir)}"
    )


def register_external_table(
    spark: SparkSession, name: str, folder: str, schema: StructType, partition_by: str
) -> None:
    """Create or update the external table ``name`` so that it and its views read the current files in ``folder``.

    Partitions are discovered from the folder layout rather than registered in the catalog. Partition pruning still
    applies, and a single location change switches the whole table. Setting the location also invalidates the session's
    cached file listing without eagerly relisting the files, as a refresh would.
    """
    schema = StructType(
        sorted(schema.fields, key=lambda field: field.name == partition_by)
    )
    location = _quote_sql_string(absolute_path(spark, folder))
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"the catalog's {name} isn't a table of this library")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        catalog_schema = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
        }
        if catalog_schema != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
