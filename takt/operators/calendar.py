"""Day calendars and working-day counts.

A day calendar holds one row per date over a span of whole years, with the
weekday, holiday flags and working flags of both calendar modes, and running
counts of working days (``through_*``: working days from the first row up to and
including the date).  The working days in a closed range ``[a, b]`` are then
``through[b] - before[a]`` with ``before = through - working``: two equi-joins
against a calendar whose size is bounded by the date span, not by the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takt.functions import calendar as cal
from takt.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class DayCalendar:
    """A calendar DataFrame and its row count, known without running a job."""

    df: DataFrame
    first_day: dt.date
    last_day: dt.date
    holiday_year: int

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def lookup_side(self) -> DataFrame:
        """The calendar as the build side of a join: broadcast when small enough."""
        return bounded_broadcast(self.df, known_rows=self.n_days)


def day_calendar(spark: SparkSession, first_year: int, last_year: int,
                 holiday_year: int) -> DayCalendar:
    """Calendar of every date from 1 Jan ``first_year`` to 31 Dec ``last_year``."""
    first = dt.date(first_year, 1, 1)
    last = dt.date(last_year, 12, 31)
    n = (last - first).days + 1
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    days = spark.range(0, n, numPartitions=1).select(day.alias("day"))
    work_ref = cal.is_working_day(F.col("day"), cal.REFERENCE, holiday_year)
    work_cor = cal.is_working_day(F.col("day"), cal.CORRECTED, holiday_year)
    # The running window has no partition key on purpose: the calendar is
    # bounded by its span of years (366 rows a year), never by the data.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (
        days.select(
            "day",
            cal.weekday(F.col("day")).cast("int").alias("weekday"),
            cal.is_reference_holiday(F.col("day"), holiday_year).alias("holiday_reference"),
            cal.is_corrected_holiday(F.col("day")).alias("holiday_corrected"),
            work_ref.alias("working_reference"),
            work_cor.alias("working_corrected"),
        )
        .withColumn("through_reference",
                    F.sum(F.col("working_reference").cast("int")).over(running).cast("int"))
        .withColumn("through_corrected",
                    F.sum(F.col("working_corrected").cast("int")).over(running).cast("int"))
    )
    return DayCalendar(df, first, last, holiday_year)


def date_span_years(df: DataFrame, columns: list[str]) -> tuple[int, int] | None:
    """Years of the earliest and latest non-null value over date ``columns``."""
    cols = [F.col(c) for c in columns]
    lo = F.least(*cols) if len(cols) > 1 else cols[0]
    hi = F.greatest(*cols) if len(cols) > 1 else cols[0]
    row = df.agg(F.min(lo).alias("lo"), F.max(hi).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"].year, row["hi"].year


def calendar_for(spark: SparkSession, df: DataFrame, columns: list[str],
                 holiday_year: int, extra_years: tuple[int, ...] = ()) -> DayCalendar:
    """A calendar spanning every date in ``columns`` of ``df`` and ``extra_years``."""
    span = date_span_years(df, columns)
    years = list(extra_years) + (list(span) if span else [])
    if not years:
        years = [holiday_year]
    return day_calendar(spark, min(years), max(years), holiday_year)


def day_counts(calendar: DayCalendar, mode: str, prefix: str) -> DataFrame:
    """``(<prefix>day, <prefix>through, <prefix>before)`` for one mode, ready to join."""
    through = F.col(f"through_{mode}")
    working = F.col(f"working_{mode}").cast("int")
    return calendar.lookup_side().select(
        F.col("day").alias(f"{prefix}day"),
        through.alias(f"{prefix}through"),
        (through - working).alias(f"{prefix}before"),
    )


def with_day_counts(df: DataFrame, date_col: str, calendar: DayCalendar, mode: str,
                    prefix: str) -> DataFrame:
    """Left-join the running counts of ``date_col``; NULL dates get NULL counts."""
    side = day_counts(calendar, mode, prefix)
    return df.join(side, df[date_col] == side[f"{prefix}day"], "left").drop(f"{prefix}day")


def working_days(start: Column, end: Column, before_start: Column,
                 through_end: Column) -> Column:
    """Working days in the closed range; 0 when reversed, NULL when a date is NULL."""
    return F.when(start.isNull() | end.isNull(), F.lit(None)).otherwise(
        F.greatest(F.lit(0), through_end - before_start)).cast("int")
