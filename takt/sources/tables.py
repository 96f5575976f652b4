"""Reading the stored factory tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a stored columnar table by name, with its saved schema."""
    return spark.read.parquet(table_path(folder, name))
