"""Frequent workplace sequences against counting every run of every route."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from takt.operators.routes import frequent_sequences, routes
from takt.plans import scans


def expected(log, least):
    first = defaultdict(dict)
    for workplace, order, position, ts in log:
        if order:
            seen = first[order, position]
            seen[workplace] = min(seen.get(workplace, ts), ts)
    n, whole = Counter(), Counter()
    for seen in first.values():
        route = sorted(seen, key=lambda w: (seen[w], w))
        for i in range(len(route)):
            for j in range(i + 2, len(route) + 1):
                n[",".join(map(str, route[i:j]))] += 1
        whole[",".join(map(str, route))] += 1
    return sorted((run, k, whole[run]) for run, k in n.items() if k >= least)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_routes_of_the_log(spark, which, request):
    folder = request.getfixturevalue(which)
    log = scans.append_activities(spark, folder).select("WorkplaceNumber", "OrderName", "PositionName", "Timestamp").collect()
    assert sorted(map(tuple, scans.element_routes(spark, folder).collect())) == expected(log, 3)


def test_long_common_routes(spark):
    """Made-up records: most positions follow one long route, with gaps, ties and repeats."""
    random.seed(6)
    log = []
    for position in range(60):
        route = [w for w in range(12) if random.random() < 0.9]
        log += [(w, ["a", "b", "", None][position % 4], f"p{position}", i // 2) for i, w in enumerate(route + route[:2])]
    df = spark.createDataFrame(log, "WorkplaceNumber long, OrderName string, PositionName string, Timestamp long")
    found = sorted(map(tuple, frequent_sequences(routes(df), 3).collect()))
    assert found == expected(log, 3) and max(r[0].count(",") for r in found) > 3
    assert frequent_sequences(routes(df.limit(0)), 3).count() == 0
