"""Line capacity: the wide weekly layout, its long form, and load against it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takt.operators.joins import bounded_broadcast
from takt.schemas import WEEK_COLUMNS


def capacity_long(wide: DataFrame) -> DataFrame:
    """One row per line and week 1-52; NULL and zero capacities are kept.

    ``RealManHours`` starts NULL; it is filled later from recorded work.
    """
    long = wide.select("LineID", *WEEK_COLUMNS).unpivot(
        "LineID", WEEK_COLUMNS, "week_column", "AvailableManHours")
    week = F.regexp_extract("week_column", r"(\d+)$", 1).cast("int")
    return long.select(
        F.col("LineID").cast("bigint").alias("LineID"),
        week.alias("Week"),
        F.col("AvailableManHours").cast("float").alias("AvailableManHours"),
        F.lit(None).cast("float").alias("RealManHours"))


def line_utilization(grid: DataFrame, wide: DataFrame) -> DataFrame:
    """Planned load beside capacity for every capacity line and week 1-52.

    ``grid`` is a weekly load grid ``(line, week, total_hours)``; the capacity
    table drives the rows, so weeks without load keep a NULL ``planned_hours``.
    """
    cap = capacity_long(wide).select(
        F.col("LineID").alias("line"), F.col("Week").alias("week"),
        F.col("AvailableManHours").alias("available"))
    planned = grid.select("line", "week", F.col("total_hours").alias("planned_hours"))
    out = cap.join(planned, ["line", "week"], "left")
    ratio = F.when(F.col("available") != 0,
                   F.col("planned_hours") / F.col("available").cast("double"))
    return out.select("line", "week", F.col("planned_hours").cast("double"),
                      "available", ratio.alias("utilization"))


def overloaded_weeks(utilization: DataFrame) -> DataFrame:
    """Line-weeks whose planned load exceeds the available hours, with the excess."""
    return utilization.where(
        F.col("planned_hours").isNotNull() & F.col("available").isNotNull()
        & (F.col("planned_hours") > F.col("available"))
    ).select("line", "week", "planned_hours", "available",
             (F.col("planned_hours") - F.col("available")).alias("excess"))


#: More hours than any line can work in a year, and than it can work in a week.  Larger values count as these.
MOST_HOURS, MOST_WEEKLY_HOURS = 6e9, 1e8
EXACT = "decimal(20,9)"  # sums don't depend on the order of rows


def due_orders(orders: DataFrame, first_monday: dt.date) -> DataFrame:
    """Orders with hours to work that start in the 52 weeks from ``first_monday``: their line, dates, week and hours."""
    hours = F.least(F.col("ManHoursOffer").cast("double"), F.lit(MOST_HOURS)).cast(EXACT)
    return orders.where(
        F.col("StartDate").between(F.lit(first_monday), F.lit(_last_day(first_monday))) & (F.col("ManHoursOffer") > 0)).select(
        "OrderID", F.col("ProductionLine").alias("line"), "StartDate", "EndDate",
        (F.floor(F.datediff("StartDate", F.lit(first_monday)) / 7) + 1).cast("int").alias("week"), hours.alias("hours"))


def available_hours(wide: DataFrame) -> DataFrame:
    """``line, week, available``: the hours that a line can work, none where they are NULL or negative."""
    hours = F.least(F.coalesce("AvailableManHours", F.lit(0)).cast("double"), F.lit(MOST_WEEKLY_HOURS))
    return capacity_long(wide).groupBy(F.col("LineID").alias("line"), F.col("Week").alias("week")).agg(
        F.greatest(F.lit(0), F.max(hours.cast(EXACT))).cast(EXACT).alias("available"))


def _last_day(first_monday: dt.date) -> dt.date:
    return first_monday + dt.timedelta(days=52 * 7 - 1)


def is_late(finish_week: Column, end: Column, first_monday: dt.date) -> Column:
    """Whether the week of finish begins after ``end``; NULL where the 52 weeks don't tell."""
    begins = F.date_add(F.lit(first_monday), 7 * (finish_week - 1))
    return F.when(finish_week.isNotNull(), begins > end).when(end <= F.lit(_last_day(first_monday)), True)


def delivery_forecast(orders: DataFrame, wide: DataFrame, first_monday: dt.date) -> DataFrame:
    """The week in which each line finishes its orders with only its available hours.

    A line works its orders one after another by start date and id, none before
    the week of its start.  Unfinished hours carry over, unused ones are lost.
    With X the running sum of hours arrived less hours available, the backlog
    after a week is X less the smallest X so far (0 included), so each line needs
    one window over its 52 weeks.  An order is finished once the line's work
    covers the hours up to and with it; those are summed per start day, so a
    busy line spreads over many tasks.
    """
    total = "decimal(30,9)"
    due = due_orders(orders, first_monday)
    days = due.groupBy("line", "StartDate").agg(F.sum("hours").alias("arrived"))
    by_day = Window.partitionBy("line").orderBy("StartDate")
    earlier = days.select("line", "StartDate", (F.sum("arrived").over(by_day) - F.col("arrived")).cast(total).alias("earlier"))

    arrived = due.groupBy("line", "week").agg(F.sum("hours").cast(total).alias("arrived"))
    available = available_hours(wide)
    by_week = Window.partitionBy("line").orderBy("week")
    weeks = available.join(arrived, ["line", "week"], "left").withColumn("arrived", F.coalesce("arrived", F.lit(0).cast(total)))
    weeks = weeks.select("line", "week", F.sum("arrived").over(by_week).cast(total).alias("so_far"),
                         F.sum(F.col("arrived") - F.col("available")).over(by_week).cast(total).alias("x"))
    weeks = weeks.withColumn("least", F.least(F.lit(0).cast(total), F.min("x").over(by_week)))
    worked = weeks.groupBy("line").agg(F.sort_array(F.collect_list(F.struct(
        "week", (F.col("so_far") - (F.col("x") - F.col("least"))).cast(total).alias("hours")))).alias("worked"))

    same_day = Window.partitionBy("line", "StartDate").orderBy("OrderID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = due.withColumn("today", F.sum("hours").over(same_day)).join(earlier, ["line", "StartDate"]).withColumn(
        "needed", (F.col("today") + F.col("earlier")).cast(total)).join(bounded_broadcast(worked), "line")
    finish = F.size(F.filter("worked", lambda w: w["hours"] < F.col("needed"))) + 1
    found = queued.withColumn("finish_week", F.when(finish <= 52, finish).cast("int"))
    return found.select("OrderID", "line", "finish_week", is_late(F.col("finish_week"), F.col("EndDate"), first_monday).alias("late"))
