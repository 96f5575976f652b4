"""Corrections of the streamed activity log against the scan-by-scan replays in both orders."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from brute_force import replay
from takt.operators.corrections import corrected_log, differences
from takt.operators.scans import ScanReplay
from takt.plans import scans
from takt.streaming import jobs

LOG = ["WorkplaceNumber", "OrderName", "PositionName", "ElementNumber", "Timestamp", "EmpID", "source_scan_id"]


@pytest.mark.parametrize("which", ["odd"])
def test_corrected_log_is_that_of_the_replay(spark, which, request):
    folder = request.getfixturevalue(which)
    tables = [pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("scan_requests", "workplaces", "employees_raw", "activities")]
    (streamed, _), (replayed, _) = replay(*tables, order="arrival"), replay(*tables)
    want = {}
    for scan_id, a in streamed.items():
        b = replayed[scan_id]
        if (a["outcome"], a["operator"]) != (b["outcome"], b["operator"]):
            was, should = (x["outcome"] in ("START", "FINISH") for x in (a, b))
            action = {(0, 0): "NONE", (0, 1): "ADD", (1, 0): "REMOVE", (1, 1): "NONE" if a["operator"] == b["operator"] else "UPDATE"}[was, should]
            want[scan_id] = (a["outcome"], b["outcome"], a["operator"], b["operator"], action)

    job = jobs.job(spark, folder)
    log = jobs.activities_after(job)
    r = ScanReplay(scans.scan_requests(spark, folder), job.workplaces, job.employees, job.activities)
    found = differences(job.outcomes(), r.outcomes)
    assert {x[0]: tuple(x[1:]) for x in found.collect()} == want and want
    corrected = corrected_log(log, found, r.accepted)
    once = sorted(map(tuple, corrected.select(LOG).collect()), key=str)
    assert once == sorted(map(tuple, scans.append_activities(spark, folder).select(LOG).collect()), key=str)
    assert sorted(map(tuple, corrected_log(corrected, found, r.accepted).select(LOG).collect()), key=str) == once
    assert corrected.select("ActivityID").distinct().count() == len(once)
