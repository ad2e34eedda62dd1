"""Row filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.functions.cleaning import any_null


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(~any_null(*map(col, columns)))
