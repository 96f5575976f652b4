"""Loading jobs: staff export cleaning, CSV files, workplaces and JSON export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt import schemas
from takt.operators import employees as emp
from takt.operators.capacity import capacity_long
from takt.operators import integrity
from takt.session import scratch_folder
from takt.sources import catalog, files
from takt.sources.snapshots import conform
from takt.sources.tables import read_table


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees_raw")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct staff date text with its date or a rejection."""
    return emp.date_texts(_employees(spark, folder))


def employees_clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean staff dates; write clean rows and a quarantine of rejected rows.

    One pass writes both, as the partitions ``rejected=false`` and ``rejected=true``.
    """
    cleaned = emp.clean_dates(_employees(spark, folder)).withColumn(
        "rejected", F.col("rejected_fields").isNotNull())
    path = scratch_folder(spark, "staff")
    cleaned.write.partitionBy("rejected").parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path).select(
        "EmpID", "StartDate", "ExitDate", "DOB", "rejected_fields")


def employees_load(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staff dimension, written as a table."""
    path = scratch_folder(spark, "staff")
    emp.staff_dimension(_employees(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append the accepted clean staff rows twice to a headerless CSV folder."""
    cleaned = emp.clean_dates(_employees(spark, folder)).where(F.col("rejected_fields").isNull())
    rows = cleaned.select(*[
        F.date_format(c, "yyyy-MM-dd").alias(c) if c in schemas.EMPLOYEE_DATE_COLUMNS
        else F.col(c).cast("string").alias(c)
        for c in schemas.EMPLOYEE_COLUMNS])
    path = scratch_folder(spark, "staff-csv")
    for _ in range(2):
        files.write_csv(rows, path, header=False, mode="append")
    back = files.read_csv_positional(spark, path, schemas.EMPLOYEES_TEXT, multiline=True)
    return back.select("EmpID", "StartDate", "ExitDate", "DOB")


def load_workplaces(spark: SparkSession, folder: str) -> DataFrame:
    """Load good workplace rows and set bad ones aside with a reason."""
    wp = conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES)
    lines = read_table(spark, folder, "line_capacity_wide").select("LineID")
    checked = integrity.workplace_rejects(wp, lines)
    store = scratch_folder(spark, "workplaces-store")
    rejects = scratch_folder(spark, "workplaces-rejects")
    checked.where("accepted").drop("accepted", "reason").write.mode("append").parquet(store)
    checked.where(~F.col("accepted")).drop("accepted").write.mode("append").parquet(rejects)
    return checked.select(F.col("WorkplaceID").cast("bigint"), "accepted", "reason")


def activities_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export every activity as JSON Lines and read the lines back."""
    acts = conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES)
    path = scratch_folder(spark, "activities-json")
    files.write_json_lines(acts, path)
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", "$.ActivityID").cast("bigint").alias("ActivityID"),
        F.col("value").alias("json"))


def create_domain_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed domain tables in the catalog and load the stored tables into them.

    Returns one row per catalog table with its column count and loaded rows.
    """
    database = f"plant_{uuid.uuid4().hex[:8]}"
    catalog.create_tables(spark, database, scratch_folder(spark, "domain-tables"))
    sources = {
        "production_orders": conform(read_table(spark, folder, "production_orders"), schemas.ORDERS),
        "activities": conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES),
        "workplaces": conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES),
        "line_capacity": capacity_long(conform(read_table(spark, folder, "line_capacity_wide"),
                                               schemas.LINE_CAPACITY_WIDE)),
        "finance": conform(read_table(spark, folder, "finance"), schemas.FINANCE),
        "employees": _employees(spark, folder).select(
            *[F.col(c).cast("string") for c in schemas.EMPLOYEE_COLUMNS]),
        "scan_requests": conform(read_table(spark, folder, "scan_requests"), schemas.SCAN_REQUESTS),
    }
    rows = []
    for name, df in sources.items():
        catalog.insert(df, f"{database}.{name}")
        t = spark.table(f"{database}.{name}")
        rows.append((name, len(t.columns), t.count()))
    return spark.createDataFrame(rows, "table_name string, n_columns int, n_rows long")
