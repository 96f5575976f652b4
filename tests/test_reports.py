"""Approximate reports stay inside their error bounds; exact parts are exact."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from takt.operators import activities
from takt.plans import reports


def _durations(folder):
    rows = pq.read_table(f"{folder}/activities.parquet").to_pylist()
    by_key = {}
    for r in rows:
        k = (r["WorkplaceNumber"], r["OrderName"], r["PositionName"], r["ElementNumber"])
        by_key.setdefault(k, []).append(r)
    out = {}
    for k, rs in by_key.items():
        if len(rs) >= 2:
            rs.sort(key=lambda r: (r["Timestamp"], r["ActivityID"]))
            out.setdefault(k[0], []).append((rs[1]["Timestamp"] - rs[0]["Timestamp"]).total_seconds())
    return out


def test_quantiles_are_within_rank_bounds(spark, sf001):
    want = _durations(sf001)
    for r in reports.element_duration_quantiles(spark, sf001).collect():
        values = sorted(want[r.WorkplaceNumber])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50_s), (0.9, r.p90_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_elements_within_five_percent(spark, sf001):
    rows = pq.read_table(f"{sf001}/activities.parquet").to_pylist()
    exact, n_rows = {}, {}
    for r in rows:
        ts = r["Timestamp"]
        k = (r["WorkplaceNumber"], ts.year, ts.month)
        exact.setdefault(k, set()).add((r["OrderName"], r["PositionName"], r["ElementNumber"]))
        n_rows[k] = n_rows.get(k, 0) + 1
    got = reports.distinct_elements_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        k = (r.WorkplaceNumber, r.month.year, r.month.month)
        assert r.n_rows == n_rows[k]
        assert abs(r.approx_elements - len(exact[k])) <= 0.05 * len(exact[k])


def test_profit_of_repeated_and_incomplete_finance_rows(spark):
    from takt.operators.orders import profitability

    orders = spark.createDataFrame([(i, f"o{i}", 10.0, 12.0) for i in range(1, 5)],
                                   "OrderID long, OrderName string, ManHoursOffer float, ManHoursAfterProduction float")
    finance = spark.createDataFrame([
        (1, 100.0, 30.0, 11.0, 20.0, 2.0), (1, 100.0, 30.0, 11.0, 20.0, 2.0),
        (2, 100.0, 30.0, 11.0, 20.0, 2.0), (2, 100.0, 30.0, 15.0, 20.0, 2.0),
        (3, 100.0, None, None, 20.0, 2.0), (9, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "OrderID long, OrderValue double, MaterialValue double, ManhoursAfterProduction double, Costs double, ManHourValue double")
    found = {r.OrderID: (r.conflicting, r.actual_hours, r.profit) for r in profitability(orders, finance).collect()}
    assert found == {1: (False, 11.0, 50.0), 2: (True, 12.0, 50.0), 3: (False, 12.0, None)}


def test_plan_beside_recorded_work(spark):
    import datetime as dt

    from takt.operators.activities import plan_vs_actual

    at = lambda h: dt.datetime(2024, 3, 5, h)
    orders = spark.createDataFrame([(1, "a", 5.0, None, None), (2, "b", 1.0, None, None), (3, "b", 1.0, None, None), (4, "c", 1.0, None, None)],
                                   "OrderID long, OrderName string, ManHoursOffer float, StartDate date, EndDate date")
    log = spark.createDataFrame([
        (1, 7, "a", "p", 1, at(8), 1), (2, 7, "a", "p", 1, at(10), 1), (3, 7, "a", "p", 2, at(7), 1), (4, 7, "b", "p", 1, at(9), 1)],
        "ActivityID long, WorkplaceNumber long, OrderName string, PositionName string, ElementNumber int, Timestamp timestamp, EmpID long")
    found = {r[0]: tuple(r[4:]) for r in plan_vs_actual(orders, log).collect()}
    assert found == {1: (at(7), at(10), 2.0, 1), 2: (None,) * 4, 3: (None,) * 4, 4: (None, None, None, 0)}


def test_first_two_records_need_one_shuffle(spark):
    """Made-up records: element 0 has one, element 1 two and element 2 fifty."""
    log = spark.range(53).selectExpr(
        "52 - id as ActivityID", "1L as WorkplaceNumber", "'a' as OrderName", "'p' as PositionName",
        "cast(case when id = 0 then 0 when id < 3 then 1 else 2 end as int) as ElementNumber",
        "timestamp_seconds(100 - id div 2) as Timestamp", "id as EmpID")
    records = activities.first_two_records(log)
    assert records._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r.ElementNumber: (r.first.id, r.second and r.second.id, r.n_rows > 1) for r in records.collect()}
    assert got == {0: (52, None, False), 1: (50, 51, True), 2: (0, 1, True)}
