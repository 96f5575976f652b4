"""Data-quality jobs: broken references, duplicate keys and unplannable orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takt import schemas
from takt.operators import activities as act
from takt.operators import integrity
from takt.session import scratch_folder
from takt.sources.snapshots import conform
from takt.sources.tables import read_table


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of unknown managers, finance rows of unknown orders, workplaces of unknown lines."""
    orders = read_table(spark, folder, "production_orders")
    employees = read_table(spark, folder, "employees_raw")
    finance = read_table(spark, folder, "finance")
    workplaces = read_table(spark, folder, "workplaces")
    lines = read_table(spark, folder, "line_capacity_wide")
    return integrity.union_all([
        integrity.orphans(orders, "OrderID", "ProjectManager", employees, "EmpID",
                          "orders_manager"),
        integrity.orphans(finance, "OrderID", "OrderID", orders, "OrderID", "finance_order"),
        integrity.orphans(workplaces, "WorkplaceID", "LineID", lines, "LineID", "workplace_line"),
    ])


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate or NULL primary keys of every keyed table."""
    return integrity.union_all([
        integrity.duplicate_keys(read_table(spark, folder, table), key, table)
        for table, key in schemas.PRIMARY_KEYS.items()])


def orders_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orders that cannot be planned, with all their reasons."""
    orders = conform(read_table(spark, folder, "production_orders"), schemas.ORDERS)
    problems = integrity.order_problems(
        orders, read_table(spark, folder, "line_capacity_wide"),
        read_table(spark, folder, "employees_raw"))
    path = scratch_folder(spark, "orders-quarantine")
    problems.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def activity_cap_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Elements with more stored records than the two the scan rules allow."""
    acts = conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES)
    return act.cap_violations(acts)
