"""Columnar snapshots of source tables.

The planning jobs never read the order database directly: an extract is typed,
written as a Parquet snapshot (replacing the previous one) and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns to ``schema``'s names and types: by name where all names are there, else by position.

    Missing trailing columns become NULL, so a 12-column extract of a 13-column
    table still binds.  Casts are ANSI ``try_cast``: a value that does not fit
    becomes NULL instead of failing the job.
    """
    if {f.name for f in schema.fields} <= set(df.columns):
        df = df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
    cols = []
    for i, field in enumerate(schema.fields):
        if i < len(df.columns):
            src = F.col(f"`{df.columns[i]}`")
            if df.schema.fields[i].dataType != field.dataType:
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def bind_positional(rows: DataFrame, values_col: str, schema: T.StructType) -> DataFrame:
    """Bind an array of text values per row to ``schema`` by position.

    Rows shorter than the schema get NULL for the missing trailing fields.
    """
    vals = F.col(values_col)
    return rows.select(*[
        F.get(vals, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df``; never appends."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a snapshot; with ``schema``, bind its columns to it by position."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def refresh_snapshot(spark: SparkSession, source: DataFrame, schema: T.StructType,
                     path: str) -> DataFrame:
    """Type ``source``, overwrite the snapshot at ``path`` and reload it."""
    write_snapshot(conform(source, schema), path)
    return read_snapshot(spark, path)
