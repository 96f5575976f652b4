"""Random scan sequences: the chunked replay equals the one-by-one replay.

Scans are made up for the test: a few workplaces and employees, badges and
element labels in random order and times, random stored occupants and records,
and chunk widths from one minute to a week.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute_force import replay as brute_replay
from takt.operators.scans import ScanOrder, ScanReplay

T0 = dt.datetime(2024, 5, 1)
TITLES = {1: "Production Technician I", 2: "Production Technician II", 3: "Project Manager",
          4: " Production Technician I"}

codes = st.one_of(
    st.sampled_from(["E:1:0", "E:2:0", "E:3:0", "E:4:0", "E:9:0", "E:x:0", "E: 2:", "E:1"]),
    st.builds(lambda o, e: f"{o}:P:{e}", st.sampled_from(["A", "a", "B"]),
              st.sampled_from(["1", "01", " 2", "x", ""])),
    st.sampled_from(["", None]),
)
ids = st.sampled_from(["1:1", "1:2", "2:1", "1:6", "3:1", " 1:1", None])
scan = st.tuples(codes, ids, st.integers(0, 6 * 24 * 60))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scans=st.lists(scan, min_size=1, max_size=40),
       initial=st.tuples(st.sampled_from([0, None, 1, 2]), st.sampled_from([0, 2])),
       stored=st.integers(0, 3),
       chunk_minutes=st.sampled_from([1, 7, 60, 24 * 60, 7 * 24 * 60]))
def test_chunked_replay_equals_sequential(spark, scans, initial, stored, chunk_minutes):
    scan_rows = [(i + 1, T0 + dt.timedelta(minutes=m), z, sid) for i, (z, sid, m) in enumerate(scans)]
    scan_rows += scan_rows[:2]  # redelivered copies
    wp = [(1, 1, initial[0], initial[1], 0, 0, 0), (2, 1, 0, 0, 0, 0, 0)]
    acts = [(i + 1, 1, "A", "P", 1, T0, 1) for i in range(stored)]
    emp = list(TITLES.items())
    r = ScanReplay(
        spark.createDataFrame(scan_rows, "scan_id long, ts timestamp, Z string, ID string"),
        spark.createDataFrame(wp, "WorkplaceID long, LineID long, CurrentScanerUser1 long, "
                                  "CurrentScanerUser2 long, CurrentScanerUser3 long, "
                                  "CurrentScanerUser4 long, CurrentScanerUser5 long"),
        spark.createDataFrame(emp, "EmpID long, Title string"),
        spark.createDataFrame(acts, "ActivityID long, WorkplaceNumber long, OrderName string, "
                                    "PositionName string, ElementNumber int, Timestamp timestamp, "
                                    "EmpID long"),
        ScanOrder.by_time(chunk_minutes * 60))
    want, _ = brute_replay(
        [dict(zip(["scan_id", "ts", "Z", "ID"], s)) for s in scan_rows],
        [dict(zip(["WorkplaceID", "LineID"] + [f"CurrentScanerUser{n}" for n in range(1, 6)], w))
         for w in wp],
        [{"EmpID": e, "Title": t} for e, t in emp],
        [dict(zip(["ActivityID", "WorkplaceNumber", "OrderName", "PositionName", "ElementNumber",
                   "Timestamp", "EmpID"], a)) for a in acts])
    got = {x.scan_id: (x.outcome, x.operator) for x in r.outcomes.collect()}
    assert got == {k: (v["outcome"], v["operator"]) for k, v in want.items()}
