"""Typed tables in the session catalog.

The order database declared its tables with fixed types and keys.  Here each
table is an external Parquet table with the same columns and types; keys are
checked by the integrity jobs instead of being enforced on insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt import schemas

DOMAIN_TABLES = {
    "production_orders": schemas.ORDERS,
    "activities": schemas.ACTIVITIES_LOG,
    "workplaces": schemas.WORKPLACES,
    "line_capacity": schemas.LINE_CAPACITY,
    "finance": schemas.FINANCE,
    "employees": schemas.EMPLOYEES_TEXT,
    "scan_requests": schemas.SCAN_REQUESTS,
}


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create every domain table, empty and typed, under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for name, schema in DOMAIN_TABLES.items():
        full = f"{database}.{name}"
        spark.catalog.createTable(full, path=f"{location.rstrip('/')}/{name}", source="parquet",
                                  schema=schema)
        names.append(full)
    return names


def insert(df: DataFrame, table: str) -> None:
    """Append ``df`` to a catalog table, binding columns by name and casting to its types."""
    target = df.sparkSession.table(table).schema
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name)
                for f in target.fields]).write.insertInto(table)
