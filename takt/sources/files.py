"""Text file sources and sinks: CSV with and without a header, JSON Lines.

CSV follows RFC 4180: fields containing the delimiter, quotes or line breaks
are quoted, and quotes inside are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spaces around values are data (titles and dates may carry them), so nothing is trimmed.
_CSV = {"quote": '"', "escape": '"', "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_with_header(spark: SparkSession, path: str, columns: list[str],
                         multiline: bool = True) -> DataFrame:
    """Read CSV files with a header row, every column as text, picked by name.

    ``multiline`` allows quoted line breaks; it reads each file as one unit, so
    large exports should be written as many files.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("multiLine", multiline).options(**_CSV).csv(path))
    return df.select(*[F.col(f"`{c}`") for c in columns])


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType,
                        multiline: bool = False) -> DataFrame:
    """Read headerless CSV files by column position into ``schema``."""
    return (spark.read.schema(schema).option("header", False)
            .option("multiLine", multiline).option("mode", "PERMISSIVE")
            .options(**_CSV).csv(path))


def write_csv(df: DataFrame, path: str, header: bool, mode: str = "append") -> None:
    """Write CSV; NULL becomes an empty field.  ``mode`` is append or overwrite."""
    (df.write.mode(mode).option("header", header).options(**_CSV)
     .option("nullValue", "").csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; timestamps as ISO-8601 with offset."""
    (df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", True).json(path))
