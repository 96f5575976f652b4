"""Operator effects against a dense least-squares fit of every element."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from takt.operators.effects import operator_effects
from takt.plans import reports

SCHEMA = "WorkplaceNumber long, operator long, duration_s double"


def expected(rows):
    rows = [(w, o, math.log(d)) for w, o, d in rows if o is not None and d > 0]
    operators, places = sorted({o for _, o, _ in rows}), sorted({w for w, _, _ in rows})
    group = {o: o for o in operators}
    for w in places * len(places):
        here = {o for p, o, _ in rows if p == w}
        lowest = min(group[o] for o in here)
        group |= {o: lowest for o in here}
    x = np.zeros((len(rows), len(operators) + len(places)))
    for i, (w, o, _) in enumerate(rows):
        x[i, operators.index(o)] = x[i, len(operators) + places.index(w)] = 1
    fit = dict(zip(operators, np.linalg.lstsq(x, np.array([y for *_, y in rows]), rcond=None)[0]))
    out = {}
    for o in operators:
        average = np.mean([fit[other] for _, other, _ in rows if group[other] == group[o]])
        out[o] = (sum(other == o for _, other, _ in rows), group[o], pytest.approx(math.exp(fit[o] - average), rel=1e-6))
    return out


def result(durations):
    return {r.operator: (r.n_elements, r.comparison_group, r.time_factor) for r in operator_effects(durations).collect()}


def test_groups_and_factors(spark):
    # Operators 1 and 2 share workplace 10, 2 and 3 share 11; 7 is alone at 12.
    rows = [(10, 1, 60.0), (10, 2, 120.0), (11, 2, 50.0), (11, 3, 25.0), (11, 3, 30.0), (12, 7, 9.0), (12, None, 5.0), (12, 8, 0.0)]
    found = result(spark.createDataFrame(rows, SCHEMA))
    assert found == expected(rows)
    assert {o: g for o, (_, g, _) in found.items()} == {1: 1, 2: 1, 3: 1, 7: 7}
    slower = [(w, o, d * 2 if w == 11 else d) for w, o, d in rows]
    assert result(spark.createDataFrame(slower, SCHEMA)) == {o: (n, g, pytest.approx(f)) for o, (n, g, f) in found.items()}
    assert result(spark.createDataFrame([], SCHEMA)) == {}


def test_effects_of_stored_work(spark, odd):
    rows = reports.element_work_durations(spark, odd).select("WorkplaceNumber", "operator", F.col("duration_s").cast("double"))
    found = {r.operator: (r.n_elements, r.comparison_group, r.time_factor)
             for r in reports.operator_workplace_effects(spark, odd).collect()}
    assert found and found == expected([tuple(r) for r in rows.collect()])


def test_driver_holds_no_number_per_pair_of_workplaces(spark):
    # Made up: pairs of operators share 20,000 workplaces, of which a full table of pairs would take 3.2 GB.
    places = spark.range(20_000).withColumnRenamed("id", "WorkplaceNumber")
    shared = places.withColumn("operator", F.explode(F.array(F.expr("WorkplaceNumber div 4 * 2"), F.expr("WorkplaceNumber div 4 * 2 + 1"))))
    durations = shared.withColumn("duration_s", F.expr("(1 + WorkplaceNumber % 7) * if(operator % 2 = 0, 4.0D, 1.0D)"))
    tracemalloc.start()
    found = operator_effects(durations)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    wrong = found.where("n_elements <> 4 or comparison_group <> operator div 2 * 2 or abs(time_factor - if(operator % 2 = 0, 2, 0.5)) > 1e-6")
    assert found.count() == 10_000 and wrong.isEmpty()
