"""Usual sequences of workplaces in the routes of order positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.joins import bounded_broadcast
from takt.session import materialize

POSITION = ["OrderName", "PositionName"]


def routes(log: DataFrame) -> DataFrame:
    """The different routes of positions, and how many ``positions`` take each.

    A route lists a position's workplaces by the time of their first record.
    Records without an order name are left out.
    """
    visits = log.where("OrderName <> ''").groupBy(*POSITION, "WorkplaceNumber").agg(F.min("Timestamp").alias("first"))
    route = F.array_sort(F.collect_list(F.struct("first", "WorkplaceNumber")))["WorkplaceNumber"]
    return visits.groupBy(*POSITION).agg(route.alias("route")).groupBy("route").agg(F.count("*").alias("positions"))


def frequent_sequences(taken: DataFrame, least_positions: int) -> DataFrame:
    """Runs of two or more workplaces that the routes of at least so many positions hold.

    A run is only as frequent as the run without its last workplace, so each
    step looks only at places where the shorter run was frequent.
    """
    places = materialize(taken.select("route", "positions", F.explode(F.sequence(F.lit(1), F.size("route"))).alias("start")), "routes")
    found, length = [], 2
    while True:
        run = F.array_join(F.slice("route", F.col("start"), F.lit(length)), ",").alias("workplaces")
        runs = places.where(F.col("start") + length - 1 <= F.size("route")).select("*", run)
        whole = F.when(F.size("route") == length, F.col("positions")).otherwise(0)
        counted = materialize(runs.groupBy("workplaces").agg(
            F.sum("positions").alias("n_positions"), F.sum(whole).alias("n_whole")).where(
            F.col("n_positions") >= least_positions), "frequent-runs")
        found.append(counted)
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, found)
        places = materialize(runs.join(bounded_broadcast(counted.select("workplaces")), "workplaces", "left_semi").drop(
            "workplaces"), "routes")
        length += 1
