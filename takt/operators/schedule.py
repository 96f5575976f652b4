"""Earliest-deadline scheduling of each line's orders within its weekly hours.

The order with the earliest end date always goes first, so it takes the hours
that more urgent orders leave.  How many those leave in each week depends only on
how many of their hours arrive in each week, not on the orders themselves.  A
line's queue is therefore cut into chunks by urgency: chunk totals give the free
hours in front of every chunk, and then all chunks are scheduled in parallel.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.capacity import MOST_HOURS, available_hours, due_orders, is_late
from takt.operators.joins import bounded_broadcast
from takt.operators.ranking import span_bucket
from takt.session import materialize

WEEKS = 52
#: Orders of one end date and line that are scheduled in one go.
CHUNK_ORDERS = 50_000
_CHUNK = ["line", "due", "part"]
_NANOS = 1_000_000_000


def _units(hours):
    """Hours as whole billionths, so that sums are exact in every language."""
    return (F.least(hours, F.lit(MOST_HOURS).cast("decimal(20,9)")) * _NANOS).cast("long")


def free_hours(available: list[int], demand: list[int]) -> list[int]:
    """What is left of each week's hours once the demand that arrived by then is worked."""
    free, backlog = [], 0
    for hours, arrived in zip(available, demand):
        backlog += arrived
        used = min(backlog, hours)
        backlog -= used
        free.append(hours - used)
    return free


def _free_before_chunks(batches):
    """The free hours before each chunk.  Rows come line by line: available hours (part -1), then demand by urgency."""
    line = chunk = None
    for batch in batches:
        out = []
        for row in zip(*(batch[c].tolist() for c in [*_CHUNK, "week", "units"])):
            key, week, units = row[:3], row[3] - 1, row[4]
            if key[0] != line:
                line, available, demand = key[0], [0] * WEEKS, [0] * WEEKS
            if key[2] < 0:
                available[week] = units
                continue
            if key != chunk:
                chunk = key
                out.append((*key, free_hours(available, demand), list(available)))
            demand[week] += units
        yield pd.DataFrame(out, columns=[*_CHUNK, "free", "available"])


def _finish_weeks(batches):
    """Give every order the earliest free hours from its week on.  A chunk's free hours come before its orders."""
    for batch in batches:
        out = []
        for order, line, due, week, units, free_now, available_now in zip(*(
                batch[c].tolist() for c in ["OrderID", "line", "due", "week", "units", "free", "available"])):
            if free_now is not None:
                free, available = np.array(free_now, dtype=np.int64), np.array(available_now, dtype=np.int64)
                continue
            done = np.cumsum(free[week - 1:])
            last = int(np.searchsorted(done, units))
            free[week - 1:week - 1 + last] = 0
            if last < len(done):
                free[week - 1 + last] = done[last] - units
            alone = int(np.searchsorted(np.cumsum(available[week - 1:]), units))
            out.append((order, line, due, week + last, week + alone))
        yield pd.DataFrame(out, columns=["OrderID", "line", "due", "finish_week", "alone_week"])


def deadline_schedule(orders: DataFrame, wide: DataFrame, first_monday: dt.date) -> DataFrame:
    """The week in which each order is finished if its line always works on the most urgent one.

    ``late`` orders miss their end date, and ``impossible`` ones would even if
    their line worked on nothing else.  The rule meets all end dates of a line
    whenever any sequence of work does, so a line with a late order can't.
    """
    available = available_hours(wide)
    lines = bounded_broadcast(available.select("line").distinct())
    due = due_orders(orders, first_monday).where("EndDate is not null").join(lines, "line", "left_semi").select(
        "OrderID", "line", F.unix_date("EndDate").alias("due"), "week", "hours")
    busiest = due.groupBy("line", "due").count().agg(F.max("count")).first()[0] or 0
    due = materialize(due.withColumn("part", span_bucket(due, "OrderID", busiest // CHUNK_ORDERS + 1)), "due-orders")

    demand = due.groupBy(*_CHUNK, "week").agg(_units(F.sum("hours")).alias("units"))
    supply = available.select("line", F.lit(-1).alias("due"), F.lit(-1).cast("long").alias("part"), "week",
                              _units(F.col("available")).alias("units"))
    # Dates before 1970 are negative, so available hours are put first by their part, not their date.
    first = F.col("part") >= 0
    chunks = supply.unionByName(demand).repartition("line").sortWithinPartitions("line", first, *_CHUNK[1:], "week").mapInPandas(
        _free_before_chunks, "line long, due int, part long, free array<long>, available array<long>")

    none = F.lit(None).cast("array<long>")
    queue = due.select("OrderID", *_CHUNK, "week", _units(F.col("hours")).alias("units"), none.alias("free"), none.alias("available"))
    starts = chunks.select(F.lit(0).cast("long").alias("OrderID"), *_CHUNK, F.lit(0).alias("week"),
                           F.lit(0).cast("long").alias("units"), "free", "available")
    weeks = queue.unionByName(starts).repartition(*_CHUNK).sortWithinPartitions(
        *_CHUNK, F.col("free").isNull(), "OrderID").mapInPandas(
        _finish_weeks, "OrderID long, line long, due int, finish_week int, alone_week int")

    end = F.date_from_unix_date("due")
    finish, alone = (F.when(F.col(c) <= WEEKS, F.col(c)) for c in ("finish_week", "alone_week"))
    return weeks.select("OrderID", "line", finish.alias("finish_week"),
                        is_late(finish, end, first_monday).alias("late"),
                        is_late(alone, end, first_monday).alias("impossible"))
