"""Reports over the activity log: element work times, progress and operators.

An element is identified by ``(WorkplaceNumber, OrderName, PositionName,
ElementNumber)`` with text compared exactly.  Its first record (by Timestamp,
then ActivityID) is its start and the second its finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takt.operators.slots import utc_day

ELEMENT = ["WorkplaceNumber", "OrderName", "PositionName", "ElementNumber"]


def _record():
    return F.struct(F.col("Timestamp").alias("ts"), F.col("ActivityID").alias("id"),
                    F.col("EmpID").alias("emp"))


def first_two_records(activities: DataFrame) -> DataFrame:
    """Per element: first record, second record (NULL if none), and ``n_rows``, 1 for a single record or more.

    The records are shuffled once.  Spark drops those beyond an element's first
    two before that, so an element with very many doesn't fill a task.
    """
    order = Window.partitionBy(*ELEMENT).orderBy(_record())
    early = activities.select(*ELEMENT, "Timestamp", "ActivityID", "EmpID", F.dense_rank().over(order).alias("place")).where("place <= 2")
    return early.groupBy(*ELEMENT).agg(
        F.min(_record()).alias("first"), F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(F.col("place") == 2, _record())).alias("second"))


def work_durations(activities: DataFrame) -> DataFrame:
    """Start, finish and duration in seconds of every element with two records."""
    r = first_two_records(activities).where(F.col("n_rows") >= 2)
    micros = F.unix_micros(F.col("second.ts")) - F.unix_micros(F.col("first.ts"))
    return r.select(*ELEMENT, F.col("first.ts").alias("start_ts"),
                    F.col("second.ts").alias("finish_ts"),
                    (micros / F.lit(1e6)).alias("duration_s"),
                    F.col("first.emp").alias("operator"))


def open_elements(activities: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Elements started but not finished: exactly one record."""
    one = activities.groupBy(*ELEMENT).agg(F.count(F.lit(1)).alias("n"),
                                           F.min(_record()).alias("r")).where(F.col("n") == 1)
    wp = workplaces.select(F.col("WorkplaceID").alias("WorkplaceNumber"), "LineID")
    return one.join(wp, "WorkplaceNumber", "left").select(
        *ELEMENT, F.col("r.ts").alias("start_ts"), F.col("r.emp").alias("operator"), "LineID")


def cap_violations(activities: DataFrame, cap: int = 2) -> DataFrame:
    """Elements with more than ``cap`` records."""
    g = activities.groupBy(*ELEMENT).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("Timestamp").alias("first_ts"),
        F.max("Timestamp").alias("last_ts"), F.countDistinct("EmpID").alias("n_operators"))
    return g.where(F.col("n_rows") > cap)


def duration_quantiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of work time per workplace."""
    d = F.col("duration_s")
    return durations.groupBy("WorkplaceNumber").agg(
        F.count(d).alias("n"),
        F.percentile_approx(d, 0.5, accuracy).alias("p50_s"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90_s"))


def distinct_elements_by_month(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct elements and exact rows per workplace and UTC month."""
    month = F.trunc(utc_day(F.col("Timestamp")), "month")
    return activities.groupBy("WorkplaceNumber", month.alias("month")).agg(
        F.approx_count_distinct(F.struct(*ELEMENT), rsd).alias("approx_elements"),
        F.count(F.lit(1)).alias("n_rows"))


def operator_summary(activities: DataFrame) -> DataFrame:
    """Records, distinct elements and period of every known operator."""
    return activities.where(F.col("EmpID").isNotNull()).groupBy("EmpID").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct(F.struct(*ELEMENT)).alias("n_elements"),
        F.min("Timestamp").alias("first_ts"), F.max("Timestamp").alias("last_ts"))


def order_progress(activities: DataFrame, orders: DataFrame) -> DataFrame:
    """Elements started and finished per OrderName, and whether the order exists."""
    per_element = activities.groupBy(*ELEMENT).agg(F.count(F.lit(1)).alias("n"))
    per_order = per_element.groupBy("OrderName").agg(
        F.count(F.lit(1)).alias("started"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).alias("finished"))
    names = orders.select(F.col("OrderName").alias("_name")).distinct() \
                  .withColumn("known", F.lit(True))
    return per_order.join(names, per_order.OrderName == names._name, "left").select(
        "OrderName", F.col("started").cast("bigint"), F.col("finished").cast("bigint"),
        F.coalesce("known", F.lit(False)).alias("known"))


def real_hours_by_line_week(durations: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Hours of element work per line and ISO week of the finish day (UTC)."""
    wp = workplaces.select(F.col("WorkplaceID").alias("WorkplaceNumber"), "LineID")
    week = F.weekofyear(utc_day(F.col("finish_ts")))
    return (durations.join(wp, "WorkplaceNumber").where(F.col("LineID").isNotNull())
            .groupBy("LineID", week.alias("Week"))
            .agg(F.sum(F.col("duration_s") / 3600.0).alias("RealManHours")))


def work_in_progress(activities: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Elements open at the end of each day, per line.

    An element is open from the UTC day of its start record until the day of
    its finish record (exclusive); without a finish it stays open.  Each element
    contributes +1 on its start day and -1 on its finish day; the counts are the
    running sum of these per line over the days with any change, so the work is
    one aggregate over elements and one window over (line, day) rows.
    """
    r = first_two_records(activities)
    wp = workplaces.select(F.col("WorkplaceID").alias("WorkplaceNumber"), "LineID")
    r = r.join(wp, "WorkplaceNumber", "left")
    starts = r.select("LineID", utc_day(F.col("first.ts")).alias("day"), F.lit(1).alias("delta"))
    ends = r.where(F.col("second").isNotNull()).select(
        "LineID", utc_day(F.col("second.ts")).alias("day"), F.lit(-1).alias("delta"))
    per_day = starts.unionByName(ends).groupBy("LineID", "day").agg(
        F.sum("delta").alias("delta"),
        F.sum(F.when(F.col("delta") > 0, 1).otherwise(0)).alias("started"),
        F.sum(F.when(F.col("delta") < 0, 1).otherwise(0)).alias("finished"))
    # One row per line and day with a change: bounded by the calendar, not by the elements.
    running = Window.partitionBy("LineID").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_day.select("LineID", "day", F.col("started").cast("bigint"),
                          F.col("finished").cast("bigint"),
                          F.sum("delta").over(running).cast("bigint").alias("open_elements"))


def plan_vs_actual(orders: DataFrame, log: DataFrame) -> DataFrame:
    """One row per order: its quote and planned dates, and the recorded work of its elements.

    Elements belong to the order with exactly their OrderName.  Orders without a
    name, or sharing one, have NULL actuals: their elements can't be told apart.
    """
    records = first_two_records(log)
    micros = F.unix_micros(F.col("second.ts")) - F.unix_micros(F.col("first.ts"))
    actual = records.groupBy("OrderName").agg(
        F.min("first.ts").alias("first_start"), F.max("second.ts").alias("last_finish"),
        (F.sum(micros) / F.lit(3.6e9)).alias("worked_hours"),
        F.count(F.when(F.col("n_rows") == 1, 1)).alias("open_elements"))
    names = orders.where(F.col("OrderName").isNotNull()).groupBy("OrderName").agg(
        (F.count(F.lit(1)) == 1).alias("alone"))
    j = orders.join(names, "OrderName", "left").join(actual, "OrderName", "left")
    return j.select(
        F.col("OrderID").cast("bigint").alias("OrderID"), "ManHoursOffer", "StartDate", "EndDate",
        *[F.when(F.col("alone"), F.col(c)).alias(c) for c in ("first_start", "last_finish", "worked_hours")],
        F.when(F.col("alone"), F.coalesce("open_elements", F.lit(0))).cast("bigint").alias("open_elements"))
