"""Operators' speed, corrected for the workplaces at which they work.

The logarithm of a work time is an operator effect plus a workplace effect,
fitted by least squares.  Without its operators the fit is one equation per
workplace.  These equations are solved by conjugate gradients: each step is one
Spark job over the operators.  The driver holds a few numbers per workplace,
never one per pair of workplaces, and nothing that grows with the elements or
operators.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.session import materialize

# The solution is exact enough once no workplace's mean logarithm is off by more.
TOLERANCE = 1e-10


def _per_workplace(operators: DataFrame, workplaces: np.ndarray, add: np.ufunc, start: float,
                   values: Callable[..., tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One number per workplace, combined by ``add`` (a sum or minimum) over all operators.

    ``values(operator, place, n, y)`` gets one item per operator and workplace
    and returns the positions and numbers to combine.  Each task combines those
    of its operators, so its output is as small as the result.
    """
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.full(len(workplaces), start)
        for batch in batches:
            if len(batch):
                operator = np.repeat(np.arange(len(batch)), batch["places"].map(len))
                place = np.searchsorted(workplaces, np.concatenate(batch["places"].to_list()))
                add.at(total, *values(operator, place, np.concatenate(batch["elements"].to_list()).astype(float),
                                      np.concatenate(batch["logs"].to_list())))
        at = np.flatnonzero(total != start)
        yield pd.DataFrame({"place": at, "value": total[at]})

    over_tasks = F.sum if add is np.add else F.min
    found = operators.mapInPandas(combine, "place long, value double").groupBy("place").agg(
        over_tasks("value").alias("value")).toPandas()
    total = np.full(len(workplaces), start)
    total[found["place"]] = found["value"]
    return total


def _without_operator_means(operator: np.ndarray, n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``sums`` over n elements each, less what the operator's mean over all workplaces explains."""
    return sums - n * (np.bincount(operator, sums) / np.bincount(operator, n))[operator]


def _workplace_effects(operators: DataFrame, workplaces: np.ndarray) -> np.ndarray:
    """Least-squares effects; only their differences within a group of linked workplaces count."""
    n_elements = _per_workplace(operators, workplaces, np.add, 0.0, lambda operator, place, n, y: (place, n))
    left = _per_workplace(operators, workplaces, np.add, 0.0,
                          lambda operator, place, n, y: (place, _without_operator_means(operator, n, y)))
    effects, direction, size = np.zeros(len(workplaces)), np.zeros(len(workplaces)), 1.0
    while (np.abs(left) > TOLERANCE * n_elements).any():
        scaled = left / n_elements
        direction, size = scaled + direction * (left @ scaled / size), left @ scaled
        image = _per_workplace(operators, workplaces, np.add, 0.0, lambda operator, place, n, y: (
            place, _without_operator_means(operator, n, n * direction[place])))
        step = size / (direction @ image)
        effects += step * direction
        left = left - step * image
    return effects


def _linked(operators: DataFrame, workplaces: np.ndarray) -> np.ndarray:
    """For each workplace, the position of the first one that a chain of shared operators links it with."""
    first = np.arange(len(workplaces))

    def lowest(operator, place, n, y):
        low = np.full(operator[-1] + 1, len(workplaces))
        np.minimum.at(low, operator, first[place])
        return first[place], low[operator]

    while True:
        lower = np.minimum(first, _per_workplace(operators, workplaces, np.minimum, np.inf, lowest)[first]).astype(int)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def operator_effects(durations: DataFrame) -> DataFrame:
    """One row per operator: ``n_elements``, ``comparison_group`` and ``time_factor``.

    ``durations`` holds finished elements (WorkplaceNumber, operator,
    duration_s); those without an operator or a positive time are left out.  A
    ``time_factor`` of 1.2 means 20% more time than the group's average at the
    same workplaces.  Only operators linked by a chain of shared workplaces can
    be compared: they form a group, named after its smallest operator.
    """
    cells = materialize(durations.where("operator is not null and duration_s > 0").groupBy(
        "operator", F.col("WorkplaceNumber").alias("workplace")).agg(
        F.count("*").alias("n"), F.sum(F.ln("duration_s")).alias("y")), "operator-workplaces")
    workplaces = np.array(sorted(r[0] for r in cells.select("workplace").distinct().collect()), np.int64)
    # Sorted alike, the three lists match item by item.
    per_operator = materialize(cells.groupBy("operator").agg(
        F.sort_array(F.collect_list(F.struct("workplace", "n", "y"))).alias("c")).select(
        F.col("c.workplace").alias("places"), F.col("c.n").alias("elements"), F.col("c.y").alias("logs")), "operators")
    first, effects = _linked(per_operator, workplaces), _workplace_effects(per_operator, workplaces)
    solved = cells.sparkSession.createDataFrame(
        list(zip(workplaces.tolist(), first.tolist(), effects.tolist())), "workplace long, linked long, effect double")
    operators = cells.join(F.broadcast(solved), "workplace").groupBy("operator").agg(
        F.sum("n").alias("n_elements"), F.min("linked").alias("linked"),
        F.sum(F.col("y") - F.col("n") * F.col("effect")).alias("total"))
    groups = operators.groupBy("linked").agg(F.min("operator").alias("comparison_group"),
                                             (F.sum("total") / F.sum("n_elements")).alias("average"))
    return operators.join(F.broadcast(groups), "linked").select(
        "operator", "n_elements", "comparison_group",
        F.exp(F.col("total") / F.col("n_elements") - F.col("average")).alias("time_factor"))
