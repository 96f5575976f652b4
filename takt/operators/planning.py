"""Capacity planning: spread each order's quoted man-hours over its working days.

An order's *share* of a week is ``ManHoursOffer / order_days * overlap_days``:
its quote divided by its working days in ``[StartDate, EndDate]``, times its
working days inside the week.  The share is NULL when the order has no working
day or no quote.  A week's *load* on a line is the sum of the non-null shares of
the line's orders that overlap the week, ends included.

The plans never run Python per row: working-day counts come from equi-joins
against a broadcast day calendar, and weeks from a generated sequence of
Mondays joined to a week table of at most 54 rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt.functions import calendar as cal
from takt.operators.calendar import (DayCalendar, calendar_for, with_day_counts,
                                     working_days)

DAY = dt.timedelta(days=1)


def overlapping_week(orders: DataFrame, line: int, week_start: dt.date,
                     week_end: dt.date) -> DataFrame:
    """Orders of ``line`` touching ``[week_start, week_end]``, both ends included.

    NULL lines or dates never match; status, hours and reversed ranges are not
    looked at.  All three predicates reach the Parquet scan.
    """
    return orders.where(
        (F.col("ProductionLine") == F.lit(line))
        & (F.col("StartDate") <= F.lit(week_end))
        & (F.col("EndDate") >= F.lit(week_start)))


def weekly_line_load(spark: SparkSession, orders: DataFrame, line: int, year: int,
                     week: int, mode: str = cal.REFERENCE,
                     holiday_year: int | None = None) -> DataFrame:
    """One row ``(line, year, week, total_hours)``; NULL when no share exists."""
    holiday_year = year if holiday_year is None else holiday_year
    ws = cal.week_start(year, week, mode)
    we = ws + 6 * DAY
    matched = overlapping_week(
        orders.select("OrderID", "ProductionLine", "StartDate", "EndDate", "ManHoursOffer"),
        line, ws, we)
    calendar = calendar_for(spark, matched, ["StartDate", "EndDate"], holiday_year,
                            extra_years=(ws.year, we.year))
    shares = order_shares_in_range(matched, calendar, mode, F.lit(ws), F.lit(we))
    return shares.agg(F.sum("weekly_hours").alias("total_hours")).select(
        F.lit(line).cast("bigint").alias("line"),
        F.lit(year).cast("int").alias("year"),
        F.lit(week).cast("int").alias("week"),
        F.col("total_hours").cast("double").alias("total_hours"))


def order_shares_in_range(orders: DataFrame, calendar: DayCalendar, mode: str,
                          range_start, range_end) -> DataFrame:
    """Add ``order_days``, ``overlap_days`` and ``weekly_hours`` for one range."""
    o = with_day_counts(orders, "StartDate", calendar, mode, "s_")
    o = with_day_counts(o, "EndDate", calendar, mode, "e_")
    lo = F.greatest(F.col("StartDate"), range_start)
    hi = F.least(F.col("EndDate"), range_end)
    o = with_day_counts(o.withColumn("_lo", lo), "_lo", calendar, mode, "l_")
    o = with_day_counts(o.withColumn("_hi", hi), "_hi", calendar, mode, "h_")
    order_days = working_days(F.col("StartDate"), F.col("EndDate"),
                              F.col("s_before"), F.col("e_through"))
    overlap_days = working_days(F.col("_lo"), F.col("_hi"), F.col("l_before"),
                                F.col("h_through"))
    return (o.withColumn("order_days", order_days)
             .withColumn("overlap_days", overlap_days)
             .withColumn("weekly_hours", share(F.col("ManHoursOffer"), F.col("order_days"),
                                               F.col("overlap_days"))))


def _monday(day):
    return F.date_sub(day, cal.weekday(day).cast("int"))


def share(hours, order_days, overlap_days):
    """Quote per working day times the working days in the overlap, in double."""
    return F.when(order_days > 0,
                  hours.cast("double") / order_days * overlap_days)


def week_table(spark: SparkSession, year: int, mode: str) -> DataFrame:
    """``(week, week_start, week_end)`` for every week of ``year`` (at most 54 rows)."""
    rows = [(w, s, s + 6 * DAY) for w, s in cal.weeks_of_year(year, mode)]
    return spark.createDataFrame(rows, "week int, week_start date, week_end date")


def order_week_shares(spark: SparkSession, orders: DataFrame, year: int,
                      mode: str = cal.REFERENCE, holiday_year: int | None = None) -> DataFrame:
    """One row per (order, week of ``year``) the order's closed range overlaps.

    Reversed and undated orders overlap nothing.  Rows carry ``ProductionLine``,
    ``week``, ``week_start``, ``order_days``, ``overlap_days`` and ``weekly_hours``.
    """
    holiday_year = year if holiday_year is None else holiday_year
    weeks_py = cal.weeks_of_year(year, mode)
    grid_start = weeks_py[0][1]
    grid_end = weeks_py[-1][1] + 6 * DAY
    dated = orders.select("OrderID", "ProductionLine", "StartDate", "EndDate",
                          "ManHoursOffer").where(
        (F.col("StartDate") <= F.col("EndDate"))
        & (F.col("StartDate") <= F.lit(grid_end))
        & (F.col("EndDate") >= F.lit(grid_start)))
    calendar = calendar_for(spark, dated, ["StartDate", "EndDate"], holiday_year,
                            extra_years=(grid_start.year, grid_end.year))
    o = with_day_counts(dated, "StartDate", calendar, mode, "s_")
    o = with_day_counts(o, "EndDate", calendar, mode, "e_")
    lo = F.greatest(F.col("StartDate"), F.lit(grid_start))
    hi = F.least(F.col("EndDate"), F.lit(grid_end))
    o = o.withColumn("week_start", F.explode(
        F.sequence(_monday(lo), _monday(hi), F.expr("INTERVAL 7 DAYS"))))
    weeks = week_table(spark, year, mode)
    weeks = with_day_counts(weeks, "week_start", calendar, mode, "ws_")
    weeks = with_day_counts(weeks, "week_end", calendar, mode, "we_")
    o = o.join(F.broadcast(weeks), "week_start")  # at most 54 rows, fixed by the year
    before_lo = F.when(F.col("StartDate") > F.col("week_start"), F.col("s_before")) \
                 .otherwise(F.col("ws_before"))
    through_hi = F.when(F.col("EndDate") < F.col("week_end"), F.col("e_through")) \
                  .otherwise(F.col("we_through"))
    order_days = working_days(F.col("StartDate"), F.col("EndDate"),
                              F.col("s_before"), F.col("e_through"))
    overlap_days = F.greatest(F.lit(0), through_hi - before_lo).cast("int")
    return o.select(
        "OrderID", "ProductionLine", "week", "week_start",
        order_days.alias("order_days"),
        overlap_days.alias("overlap_days"),
        share(F.col("ManHoursOffer"), order_days, overlap_days).alias("weekly_hours"))


def weekly_load_grid(spark: SparkSession, orders: DataFrame, year: int,
                     mode: str = cal.REFERENCE, holiday_year: int | None = None) -> DataFrame:
    """Load of every (line, week) of ``year`` that at least one order overlaps.

    The aggregation is partial (map-side) before the shuffle on (line, week),
    so a hot line costs one pre-aggregated row per task.
    """
    shares = order_week_shares(spark, orders.where(F.col("ProductionLine").isNotNull()),
                               year, mode, holiday_year)
    return (shares.groupBy(F.col("ProductionLine").alias("line"), "week", "week_start")
            .agg(F.sum("weekly_hours").alias("total_hours"))
            .select(F.col("line").cast("bigint"), F.col("week").cast("int"), "week_start",
                    F.col("total_hours").cast("double")))


def order_working_days(spark: SparkSession, orders: DataFrame,
                       holiday_year: int = 2024) -> DataFrame:
    """Working days of every order in both calendar modes."""
    o = orders.select("OrderID", "StartDate", "EndDate")
    calendar = calendar_for(spark, o, ["StartDate", "EndDate"], holiday_year,
                            extra_years=(holiday_year,))
    out = o
    for mode in cal.MODES:
        out = with_day_counts(out, "StartDate", calendar, mode, f"s{mode[0]}_")
        out = with_day_counts(out, "EndDate", calendar, mode, f"e{mode[0]}_")
    return out.select(
        "OrderID",
        working_days(F.col("StartDate"), F.col("EndDate"), F.col("sr_before"),
                     F.col("er_through")).alias("days_reference"),
        working_days(F.col("StartDate"), F.col("EndDate"), F.col("sc_before"),
                     F.col("ec_through")).alias("days_corrected"))
