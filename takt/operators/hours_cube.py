"""Planned hours by client, line and quarter, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt.functions import calendar as cal
from takt.operators.calendar import calendar_for, with_day_counts, working_days
from takt.operators.orders import client_key


def planned_hours_cube(spark: SparkSession, orders: DataFrame, holiday_year: int) -> DataFrame:
    """Each order's hours spread over its working days and summed in every combination of the three columns.

    Orders are first reduced to one row per client, line and quarter.  An order
    counts in each of its quarters, but once where quarters are summed over, so
    its first quarter with a working day is counted apart: both counts can be
    added up, and the subtotals are taken from the reduced rows alone.
    """
    days = calendar_for(spark, orders, ["StartDate", "EndDate"], holiday_year)
    planned = orders.where("StartDate <= EndDate and ManHoursOffer is not null").select(
        "OrderID", client_key(F.col("Client")).alias("client_key"), F.col("ProductionLine").alias("line"),
        F.col("ManHoursOffer").cast("double").alias("hours"), "StartDate", "EndDate")
    planned = with_day_counts(with_day_counts(planned, "StartDate", days, cal.CORRECTED, "s_"), "EndDate", days, cal.CORRECTED, "e_")
    planned = planned.withColumn("days", F.col("e_through") - F.col("s_before")).where("days > 0")

    quarter = F.explode(F.sequence(F.trunc("StartDate", "quarter"), F.col("EndDate"), F.expr("interval 3 months")))
    last = F.least("EndDate", F.date_sub(F.add_months("quarter", 3), 1))
    shares = planned.withColumn("quarter", quarter).withColumn("last", last)
    shares = with_day_counts(shares, "last", days, cal.CORRECTED, "q_")
    first = F.greatest("StartDate", "quarter")
    shares = with_day_counts(shares.withColumn("first", first), "first", days, cal.CORRECTED, "f_")
    worked = working_days(F.col("first"), F.col("last"), F.col("f_before"), F.col("q_through"))
    shares = shares.withColumn("worked", worked).where("worked > 0")
    # No working day of the order comes before those of its first quarter.
    begins = (F.col("f_before") == F.col("s_before")).cast("long")
    reduced = shares.groupBy("client_key", "line", "quarter").agg(
        F.sum(F.col("hours") * F.col("worked") / F.col("days")).alias("hours"), F.count("*").alias("orders"),
        F.sum(begins).alias("begun"))
    return reduced.cube("client_key", "line", "quarter").agg(
        *[F.grouping(c).cast("boolean").alias(name) for c, name in (
            ("client_key", "all_clients"), ("line", "all_lines"), ("quarter", "all_quarters"))],
        F.sum("hours").alias("planned_hours"),
        F.when(F.grouping("quarter") == 1, F.sum("begun")).otherwise(F.sum("orders")).alias("n_orders"))
