"""Survival and change points of work times against definitions applied pair by pair."""

from __future__ import annotations

import math
import random
from statistics import median

import pyarrow.parquet as pq
import pytest

from takt.operators import durations

LOG = "ActivityID long, WorkplaceNumber long, OrderName string, PositionName string, ElementNumber int, Timestamp timestamp, EmpID long"


def elements(activities):
    """Rows of each element in time order, by workplace."""
    by_key = {}
    for a in activities:
        by_key.setdefault((a["WorkplaceNumber"], a["OrderName"], a["PositionName"], a["ElementNumber"]), []).append(
            (a["Timestamp"], a["ActivityID"]))
    out = {}
    for key, rows in by_key.items():
        out.setdefault(key[0], []).append(sorted(rows))
    return out


def expected_survival(activities):
    last = max((a["Timestamp"] for a in activities), default=None)
    out = {}
    for workplace, found in elements(activities).items():
        done = [(r[1][0] - r[0][0]).total_seconds() for r in found if len(r) > 1]
        still = [(last - r[0][0]).total_seconds() for r in found if len(r) == 1]
        alive, reached = 1.0, {0.5: None, 0.25: None}
        for u in sorted(set(done)):
            alive *= 1 - done.count(u) / sum(t >= u for t in done + still)
            for limit in reached:
                if reached[limit] is None and alive < limit + 1e-9:
                    reached[limit] = u
        out[workplace] = (len(done), len(still), reached[0.5], reached[0.25])
    return out


def expected_changes(activities):
    out = {}
    for workplace, found in elements(activities).items():
        rows = sorted((r[1][0], r[1][1], (r[1][0] - r[0][0]).total_seconds()) for r in found if len(r) > 1)
        x, n = [r[2] for r in rows], len(rows)
        if n < 2:
            continue
        sign = [[(b > a) - (b < a) for b in x] for a in x]
        best, u = None, 0
        for t in range(1, n):
            u += sum(sign[t - 1])
            if best is None or abs(u) > abs(best[0]):
                best = (u, t)
        u, t = best
        out[workplace] = (n, rows[t][0].replace(tzinfo=None), median(x[:t]), median(x[t:]), min(1.0, 2 * math.exp(-6 * u * u / (n**3 + n**2))))
    return out


def check(spark, df, activities):
    survived = {r[0]: tuple(r[1:]) for r in durations.survival(df).collect()}
    assert survived == expected_survival(activities)
    changes = {r[0]: tuple(r[1:]) for r in durations.change_points(df).collect()}
    want = expected_changes(activities)
    assert {k: v[:2] for k, v in changes.items()} == {k: v[:2] for k, v in want.items()}
    assert all(v[2:] == pytest.approx(want[k][2:]) for k, v in changes.items())
    return survived, changes


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_stored_work_times(spark, which, request):
    path = f"{request.getfixturevalue(which)}/activities.parquet"
    survived, changes = check(spark, spark.read.parquet(path), pq.read_table(path).to_pylist())
    assert survived and changes


def test_ties_open_elements_and_equal_times(spark):
    """Made-up records: many equal times, a workplace without a finish, one with a single element."""
    import datetime as dt
    random.seed(2)
    rows, start = [], dt.datetime(2024, 1, 1)
    for workplace, n, finished in ((1, 80, 0.7), (2, 5, 0), (3, 1, 1), (4, 40, 1), (5, 4, 1)):
        for e in range(n):
            begin = start + dt.timedelta(minutes=random.randrange(3000))
            rows.append((len(rows), workplace, "a", "p", e, begin, None))
            if random.random() < finished:
                length = 60 * random.choice([0, 1, 5, 5, 30]) if workplace != 5 else 60
                rows.append((len(rows), workplace, "a", "p", e, begin + dt.timedelta(seconds=length), None))
    df = spark.createDataFrame(rows, LOG)
    activities = [dict(zip([c.split()[0] for c in LOG.split(", ")], r)) for r in rows]
    survived, _ = check(spark, df, activities)
    assert survived[2] == (0, 5, None, None)
    assert durations.survival(df.limit(0)).count() == durations.change_points(df.limit(0)).count() == 0
