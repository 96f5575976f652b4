"""Planning jobs: snapshots, working days, weekly loads and capacity use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt import schemas
from takt.functions import calendar as cal
from takt.functions.sql import register_working_days
from takt.operators import capacity, hours_cube, planning, schedule
from takt.operators.client_names import name_variants
from takt.operators.calendar import calendar_for, date_span_years
from takt.session import scratch_folder
from takt.sources.snapshots import conform, read_snapshot, refresh_snapshot
from takt.sources.tables import read_table, table_path

# The plant's standing question: the load of line 1 in week 10 of 2024.
DEFAULT_LINE, DEFAULT_YEAR, DEFAULT_WEEK = 1, 2024, 10


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders snapshot, bound to the 13 typed order columns."""
    return read_snapshot(spark, table_path(folder, "production_orders"), schemas.ORDERS)


def orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every order, type it, overwrite the snapshot and reload it."""
    source = read_table(spark, folder, "production_orders")
    return refresh_snapshot(spark, source, schemas.ORDERS,
                            scratch_folder(spark, "orders-snapshot"))


def weekly_line_load(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours of line 1 in reference week 10 of 2024."""
    return planning.weekly_line_load(spark, orders(spark, folder), DEFAULT_LINE,
                                     DEFAULT_YEAR, DEFAULT_WEEK, cal.REFERENCE)


def weekly_line_load_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours of line 1 in ISO week 10 of 2024, corrected calendar."""
    return planning.weekly_line_load(spark, orders(spark, folder), DEFAULT_LINE,
                                     DEFAULT_YEAR, DEFAULT_WEEK, cal.CORRECTED)


def _grid(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    grid = planning.weekly_load_grid(spark, orders(spark, folder), DEFAULT_YEAR, mode)
    path = scratch_folder(spark, f"load-grid-{mode}")
    grid.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def weekly_load_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Load of every line and reference week of 2024, written as a table."""
    return _grid(spark, folder, cal.REFERENCE)


def weekly_load_grid_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Load of every line and ISO week of 2024 in the corrected calendar."""
    return _grid(spark, folder, cal.CORRECTED)


def order_weekly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's share of every reference week of 2024 it overlaps."""
    shares = planning.order_week_shares(spark, orders(spark, folder), DEFAULT_YEAR,
                                        cal.REFERENCE)
    return shares.select(F.col("OrderID").cast("bigint"), "week", "order_days",
                         "overlap_days", "weekly_hours")


def orders_overlapping_week(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of line 1 touching reference week 10 of 2024."""
    ws = cal.reference_week_start(DEFAULT_YEAR, DEFAULT_WEEK)
    we = ws + planning.DAY * 6
    return planning.overlapping_week(orders(spark, folder), DEFAULT_LINE, ws, we).select(
        "OrderID", "StartDate", "EndDate", "ManHoursOffer")


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Day calendar over the years of the orders, both modes, 2024 holidays."""
    o = orders(spark, folder).select("StartDate", "EndDate")
    return calendar_for(spark, o, ["StartDate", "EndDate"], DEFAULT_YEAR).df


def order_working_days(spark: SparkSession, folder: str) -> DataFrame:
    """Working days of every order in the reference and corrected calendars."""
    return planning.order_working_days(spark, orders(spark, folder), DEFAULT_YEAR)


def working_days_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The registered SQL working-day function applied to every order."""
    name = register_working_days(spark, DEFAULT_YEAR)
    orders(spark, folder).createOrReplaceTempView("planning_orders")
    return spark.sql(
        f"SELECT OrderID, {name}(CAST(StartDate AS STRING), CAST(EndDate AS STRING)) "
        "AS working_days FROM planning_orders")


def column_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of quoted man-hours over all orders: the cluster smoke check."""
    hours = F.col("ManHoursOffer").cast("double")
    return read_table(spark, folder, "production_orders").agg(
        F.sum(hours).alias("total_offer"), F.count(hours).alias("n_values"))


def load_line_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the 52 weekly capacities and append them to the long table."""
    wide = conform(read_table(spark, folder, "line_capacity_wide"),
                   schemas.LINE_CAPACITY_WIDE)
    path = scratch_folder(spark, "line-capacity")
    capacity.capacity_long(wide).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def line_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Planned 2024 load against available hours for every line and week."""
    grid = planning.weekly_load_grid(spark, orders(spark, folder), DEFAULT_YEAR,
                                     cal.REFERENCE)
    wide = conform(read_table(spark, folder, "line_capacity_wide"),
                   schemas.LINE_CAPACITY_WIDE)
    return capacity.line_utilization(grid, wide)


def overloaded_line_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Line-weeks of 2024 whose planned load exceeds the available hours."""
    return capacity.overloaded_weeks(line_utilization(spark, folder))


def capacity_delivery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The ISO week of 2024 in which each order is finished with the line's available hours, and whether that is late."""
    wide = conform(read_table(spark, folder, "line_capacity_wide"), schemas.LINE_CAPACITY_WIDE)
    return capacity.delivery_forecast(orders(spark, folder), wide, cal.week_start(DEFAULT_YEAR, 1, cal.CORRECTED))


def due_date_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's orders of 2024 worked by earliest end date, and the end dates that can't be met."""
    wide = conform(read_table(spark, folder, "line_capacity_wide"), schemas.LINE_CAPACITY_WIDE)
    return schedule.deadline_schedule(orders(spark, folder), wide, cal.week_start(DEFAULT_YEAR, 1, cal.CORRECTED))


def planned_hours_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours by client, line and quarter, with all subtotals and the grand total."""
    return hours_cube.planned_hours_cube(spark, orders(spark, folder), DEFAULT_YEAR)


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Client names that are probably misspellings of one another."""
    return name_variants(orders(spark, folder))


def week_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Monday and Sunday of every week, in both numberings, of every year the orders touch."""
    o = orders(spark, folder).select("StartDate", "EndDate")
    span = planning_calendar_years(o)
    rows = [(mode, year, week, start, start + planning.DAY * 6)
            for year in span for mode in cal.MODES
            for week, start in cal.weeks_of_year(year, mode)]
    return spark.createDataFrame(
        rows, "mode string, year int, week int, week_start date, week_end date")


def planning_calendar_years(o: DataFrame) -> list[int]:
    span = date_span_years(o, ["StartDate", "EndDate"])
    return list(range(span[0], span[1] + 1)) if span else []
