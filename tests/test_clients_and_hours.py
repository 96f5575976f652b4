"""Planned-hours cube and client name variants against plain counting, day by day and pair by pair."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import cache
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from takt.operators.client_names import name_variants
from takt.plans import planning

FIXED = {(1, 1), (1, 6), (5, 1), (5, 3), (11, 1), (11, 11), (12, 25), (12, 26)}


@cache
def moving_holidays(year):
    """Easter Monday and Corpus Christi, from Gauss's rule for Easter Sunday."""
    a, b, c = year % 19, year % 4, year % 7
    k = year // 100
    m = (15 - (13 + 8 * k) // 25 + k - k // 4) % 30
    d = (19 * a + m) % 30
    e = (2 * b + 4 * c + 6 * d + 4 + k - k // 4) % 7
    day = 22 + d + e
    if d == 29 and e == 6:
        day -= 7
    elif d == 28 and e == 6 and a > 10:
        day -= 7
    easter = dt.date(year, 3, 1) + dt.timedelta(days=day - 1)
    return {easter + dt.timedelta(days=1), easter + dt.timedelta(days=60)}


def works(day):
    return day.weekday() < 5 and (day.month, day.day) not in FIXED and day not in moving_holidays(day.year)


def key_of(client):
    return None if client is None else client.strip().lower()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_cube_equals_days_counted_one_by_one(spark, which, request):
    folder = request.getfixturevalue(which)
    hours, orders = defaultdict(float), defaultdict(set)
    for o in pq.read_table(f"{folder}/production_orders.parquet").to_pylist():
        if None in (o["StartDate"], o["EndDate"], o["ManHoursOffer"]):
            continue
        days = [d for d in (o["StartDate"] + dt.timedelta(days=i) for i in range((o["EndDate"] - o["StartDate"]).days + 1)) if works(d)]
        for day in days:
            values = (key_of(o["Client"]), o["ProductionLine"], dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1))
            for all_of in product((False, True), repeat=3):
                group = (*(None if a else v for v, a in zip(values, all_of)), *all_of)
                hours[group] += o["ManHoursOffer"] / len(days)
                orders[group].add(o["OrderID"])
    found = {tuple(r[:6]): (r.planned_hours, r.n_orders) for r in planning.planned_hours_cube(spark, folder).collect()}
    assert found.keys() == hours.keys() and found
    assert all(n == len(orders[g]) and h == pytest.approx(hours[g]) for g, (h, n) in found.items())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_variants(clients):
    n = defaultdict(int)
    for c in clients:
        if key_of(c):
            n[key_of(c)] += 1
    out = []
    for a, b in combinations(sorted(n, key=lambda k: (-n[k], k)), 2):
        if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
            out.append((a, b, edits(a, b), n[a], n[b]))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_client_names(spark, which, request):
    folder = request.getfixturevalue(which)
    clients = pq.read_table(f"{folder}/production_orders.parquet", columns=["Client"])["Client"].to_pylist()
    assert sorted(map(tuple, planning.client_name_variants(spark, folder).collect())) == expected_variants(clients)


def test_names_with_few_characters_accents_and_ties(spark):
    """Made-up names."""
    clients = ["a", "b", "ab", "ba", "abc", "", " ", None, "Łódź", "lodz", "łodz", "ŁÓDŹ ", "aa", "aaa", "aaaa", "aaaaa", "kowal",
               "kowla", "kwoal", "akowal", "kowall", "nowak sp", "nowak  sp", "漢字", "漢", "x" * 400, "x" * 401, "y" + "x" * 400]
    df = spark.createDataFrame([(c,) for c in clients], "Client string")
    found = sorted(map(tuple, name_variants(df).collect()))
    assert found == expected_variants(clients) and found
