"""Work in progress and logged-in hours against direct counts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from takt.operators.slots import logged_hours_by_week
from takt.plans import reports


def test_work_in_progress_matches_direct_count(spark, sf001):
    acts = pq.read_table(f"{sf001}/activities.parquet").to_pylist()
    lines = {w["WorkplaceID"]: w["LineID"] for w in pq.read_table(f"{sf001}/workplaces.parquet").to_pylist()}
    elements = {}
    for a in acts:
        k = (a["WorkplaceNumber"], a["OrderName"], a["PositionName"], a["ElementNumber"])
        elements.setdefault(k, []).append((a["Timestamp"], a["ActivityID"]))
    spans = []
    for k, recs in elements.items():
        recs.sort()
        start = recs[0][0].date()
        finish = recs[1][0].date() if len(recs) > 1 else None
        spans.append((lines.get(k[0]), start, finish))
    got = reports.line_work_in_progress(spark, sf001).collect()
    assert got
    for r in got[:200]:
        want = sum(1 for line, s, f in spans if line == r.LineID and s <= r.day and (f is None or f > r.day))
        assert r.open_elements == want


def test_session_split_across_weeks(spark):
    ts = dt.datetime
    # Made-up sessions: one inside a week, one across a Monday, one still open.
    s = spark.createDataFrame([
        (1, ts(2024, 3, 5, 8), ts(2024, 3, 5, 16)),
        (1, ts(2024, 3, 10, 20), ts(2024, 3, 11, 4)),
        (2, ts(2024, 3, 5, 8), None)], "emp_id long, login_ts timestamp, logout_ts timestamp")
    got = {(r.emp_id, r.week_start): (r.sessions, r.logged_hours) for r in logged_hours_by_week(s).collect()}
    assert got[(1, dt.date(2024, 3, 4))] == (2, pytest.approx(12.0))
    assert got[(1, dt.date(2024, 3, 11))] == (1, pytest.approx(4.0))
    assert all(k[0] != 2 for k in got)
