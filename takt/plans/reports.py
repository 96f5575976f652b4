"""Reporting jobs over activities, orders and capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt import schemas
from takt.operators import activities as act
from takt.operators import capacity, durations, effects, man_hours, orders as order_ops
from takt.session import scratch_folder
from takt.sources.snapshots import conform
from takt.sources.tables import read_table


def _activities(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "production_orders"), schemas.ORDERS)


def element_work_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Start, finish and work time of every element with two records."""
    return act.work_durations(_activities(spark, folder))


def operator_workplace_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How fast operators work, corrected for the workplaces at which they work."""
    return effects.operator_effects(element_work_durations(spark, folder))


def open_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Elements started and never finished, with their line."""
    wp = conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES)
    return act.open_elements(_activities(spark, folder), wp)


def element_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of work time per workplace."""
    return act.duration_quantiles(act.work_durations(_activities(spark, folder)))


def distinct_elements_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct elements per workplace and month."""
    return act.distinct_elements_by_month(_activities(spark, folder))


def employee_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, elements and period of every operator."""
    return act.operator_summary(_activities(spark, folder))


def order_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Elements started and finished per order name."""
    return act.order_progress(_activities(spark, folder), _orders(spark, folder))


def client_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and quoted hours per client."""
    return order_ops.client_summary(_orders(spark, folder))


def estimate_accuracy_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against quoted hours per line."""
    return order_ops.estimate_accuracy(_orders(spark, folder))


def order_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Actual hours, profit and profitability per order."""
    finance = conform(read_table(spark, folder, "finance"), schemas.FINANCE)
    return order_ops.profitability(_orders(spark, folder), finance)


def line_real_vs_available(spark: SparkSession, folder: str) -> DataFrame:
    """Real worked hours beside available hours per line and week; fills the long table."""
    wide = conform(read_table(spark, folder, "line_capacity_wide"), schemas.LINE_CAPACITY_WIDE)
    wp = conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES)
    real = act.real_hours_by_line_week(act.work_durations(_activities(spark, folder)), wp)
    long = capacity.capacity_long(wide).drop("RealManHours")
    filled = long.join(real, ["LineID", "Week"], "left").select(
        "LineID", "Week", "AvailableManHours", F.col("RealManHours").cast("double"))
    path = scratch_folder(spark, "line-capacity-real")
    filled.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def line_work_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Open elements per line at the end of every day with a start or finish."""
    wp = conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES)
    return act.work_in_progress(_activities(spark, folder), wp)


def element_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Typical work time per workplace, with the elements that are still open."""
    return durations.survival(_activities(spark, folder))


def duration_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each workplace became faster or slower most clearly."""
    return durations.change_points(_activities(spark, folder))


def order_true_man_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Man-hours really spent on each order, an operator's time counted once."""
    return man_hours.true_man_hours(act.work_durations(_activities(spark, folder)))
