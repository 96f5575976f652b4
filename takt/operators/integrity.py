"""Key and reference checks that the order database used to enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.schemas import SLOT_COLUMNS


def orphans(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str,
            relation: str) -> DataFrame:
    """Child rows whose non-null ``ref`` matches no ``parent_key``, distinct."""
    keys = parent.select(F.col(parent_key).alias("_parent")).distinct()
    c = child.where(F.col(ref).isNotNull()).select(
        F.col(child_key).cast("bigint").alias("child_key"),
        F.col(ref).cast("bigint").alias("missing_value"))
    return (c.join(keys, c.missing_value == keys._parent, "left_anti").distinct()
            .select(F.lit(relation).alias("relation"), "child_key", "missing_value"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values in two or more rows, and one row for NULL keys if any."""
    counts = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col("key_value").isNull()).select(
        F.lit(table_name).alias("table_name"), "key_value", "n_rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def order_problems(orders: DataFrame, lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders that cannot be planned, with every failed check in order.

    NULL_DATE, REVERSED, NO_HOURS, NO_LINE, UNKNOWN_LINE, UNKNOWN_MANAGER.
    """
    line_ids = lines.select(F.col("LineID").alias("_line")).distinct() \
                    .withColumn("_line_known", F.lit(True))
    emp_ids = employees.select(F.col("EmpID").cast("bigint").alias("_emp")).distinct() \
                       .withColumn("_emp_known", F.lit(True))
    o = orders.select("OrderID", "StartDate", "EndDate", "ManHoursOffer", "ProductionLine",
                      "ProjectManager")
    o = o.join(line_ids, o.ProductionLine == line_ids._line, "left") \
         .join(emp_ids, o.ProjectManager == emp_ids._emp, "left")
    checks = [
        ("NULL_DATE", F.col("StartDate").isNull() | F.col("EndDate").isNull()),
        ("REVERSED", F.col("StartDate") > F.col("EndDate")),
        ("NO_HOURS", F.col("ManHoursOffer").isNull() | (F.col("ManHoursOffer") <= 0)),
        ("NO_LINE", F.col("ProductionLine").isNull()),
        ("UNKNOWN_LINE", F.col("ProductionLine").isNotNull() & F.col("_line_known").isNull()),
        ("UNKNOWN_MANAGER", F.col("ProjectManager").isNotNull() & F.col("_emp_known").isNull()),
    ]
    reasons = F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in checks])
    return o.select(F.col("OrderID").cast("bigint"), reasons.alias("reasons")) \
            .where(F.col("reasons") != "")


def workplace_rejects(workplaces: DataFrame, lines: DataFrame) -> DataFrame:
    """Every workplace row with ``accepted`` and the first failed check as ``reason``."""
    line_ids = lines.select(F.col("LineID").alias("_line")).distinct() \
                    .withColumn("_line_known", F.lit(True))
    cols = ["WorkplaceID", "LineID", *SLOT_COLUMNS]
    w = workplaces.join(line_ids, workplaces.LineID == line_ids._line, "left")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    reason = (F.when(any_null, F.lit("NULL_FIELD"))
              .when(F.col("_line_known").isNull(), F.lit("UNKNOWN_LINE")))
    return w.select(*cols, reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull())
