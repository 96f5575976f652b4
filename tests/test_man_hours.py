"""Shared working time against a second-by-second walk through every operator's changes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from takt.operators.man_hours import true_man_hours
from takt.plans import reports


def expected(work):
    n, total, received = defaultdict(int), defaultdict(float), defaultdict(float)
    by_operator = defaultdict(list)
    for order, operator, start, finish in work:
        n[order] += 1
        total[order] += (finish - start).total_seconds() / 3600
        by_operator[operator].append((start, finish, order))
    for operator, found in by_operator.items():
        if operator is None:
            for start, finish, order in found:
                received[order] += (finish - start).total_seconds() / 3600
            continue
        moments = sorted({t for start, finish, _ in found for t in (start, finish)})
        for a, b in zip(moments, moments[1:]):
            open_now = [order for start, finish, order in found if start <= a and finish >= b]
            for order in open_now:
                received[order] += (b - a).total_seconds() / 3600 / len(open_now)
    return {o: (n[o], pytest.approx(total[o], abs=1e-6), pytest.approx(received[o], abs=1e-6)) for o in n}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_man_hours_of_stored_work(spark, which, request):
    folder = request.getfixturevalue(which)
    work = reports.element_work_durations(spark, folder)
    want = expected(work.select("OrderName", "operator", "start_ts", "finish_ts").collect())
    found = {r[0]: tuple(r[1:]) for r in reports.order_true_man_hours(spark, folder).collect()}
    assert found == want
    assert all(man <= element + 1e-6 for _, element, man in found.values())
    assert true_man_hours(work.limit(0)).count() == 0
