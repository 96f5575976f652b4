"""Finished elements and active periods of the continuous job, fed in parts with restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute_force import parse_int, replay
from takt import schemas
from takt.sources.snapshots import conform
from takt.sources.tables import read_table
from takt.streaming import jobs
from takt.streaming.scan_stream import ScanStreamJob

TABLES = ("scan_requests", "workplaces", "employees_raw", "activities")


def job(spark, folder, source, root):
    return ScanStreamJob(spark=spark, source=source, root=root, employees=read_table(spark, folder, "employees_raw"),
                         workplaces=conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES),
                         activities=conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES), max_files_per_trigger=1)


def in_parts(scans, run, parts=3):
    """Let the scans arrive in files, in order of scan_id, and call ``run`` with a fresh job after each."""
    source, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    size = scans.num_rows // parts + 1
    for i in range(parts):
        pq.write_table(scans.sort_by("scan_id").slice(i * size, size), os.path.join(source, f"part-{i}.parquet"))
        run(source, root)
    return source, root


def expected_finishes(table):
    outcomes, _ = replay(*(table[t] for t in TABLES), order="arrival")
    scans = {s["scan_id"]: s for s in table["scan_requests"]}
    first = {}
    for a in table["activities"]:
        first[a["WorkplaceNumber"], a["OrderName"], a["PositionName"], a["ElementNumber"]] = (None, a["Timestamp"])
    out = []
    for scan_id in sorted(outcomes):
        if outcomes[scan_id]["outcome"] in ("START", "FINISH"):
            s = scans[scan_id]
            order, position, number = s["Z"].split(":")
            key = (outcomes[scan_id]["slot"][0], order, position, parse_int(number))
            if outcomes[scan_id]["outcome"] == "START":
                first[key] = (scan_id, s["ts"])
            else:
                start_id, start = first[key]
                a, b = sorted((start, s["ts"]))
                out.append((scan_id, start_id, *key, a.replace(tzinfo=None), b.replace(tzinfo=None), (b - a).total_seconds()))
    return sorted(out)


def expected_periods(table):
    slots = {(w["WorkplaceID"], n) for w in table["workplaces"] for n in range(1, 6)}
    times = defaultdict(list)
    for s in {s["scan_id"]: s for s in table["scan_requests"]}.values():
        fields = (s["ID"] or "").split(":")
        if len(fields) == 2 and fields[1] in ("1", "2", "3", "4", "5") and (parse_int(fields[0]), int(fields[1])) in slots:
            times[parse_int(fields[0]), int(fields[1])].append(s["ts"].replace(tzinfo=None))
    out = []
    for slot, found in times.items():
        period = []
        for ts in sorted(found):
            if period and ts - period[-1] >= dt.timedelta(hours=4):
                out.append((*slot, period[0], period[-1], len(period)))
                period = []
            period.append(ts)
        out.append((*slot, period[0], period[-1], len(period)))
    return sorted(out)


def load(folder):
    return {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in TABLES}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_each_finish_is_reported_once(spark, which, request):
    folder = request.getfixturevalue(which)
    want = expected_finishes(load(folder))

    def run(source, root):
        j = job(spark, folder, source, root)
        j.run_unique()
        j.run_slots()
        j.run_elements()
        j.run_finished()

    parts = in_parts(pq.read_table(f"{folder}/scan_requests.parquet"), run)
    found = sorted(map(tuple, job(spark, folder, *parts).finished_elements().collect()))
    assert found == want and {r[1] is None for r in want} == {True, False}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_periods_join_late_scans(spark, which, request):
    folder = request.getfixturevalue(which)

    def run(source, root):
        j = job(spark, folder, source, root)
        j.run_unique()
        j.run_periods()

    parts = in_parts(pq.read_table(f"{folder}/scan_requests.parquet"), run)
    want = expected_periods(load(folder))
    assert sorted(map(tuple, job(spark, folder, *parts).active_periods().collect())) == want
    assert sorted(map(tuple, jobs.scan_idle_gaps_stream(spark, folder).collect())) == want


def test_a_gap_of_exactly_four_hours_divides(spark, odd):
    """Made-up scans of one scanner; the last arrives late and joins two periods."""
    import pyarrow as pa
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    minutes = [0, 239, 479, 720, 1000, 1200, 1100]
    workplace = pq.read_table(f"{odd}/workplaces.parquet")["WorkplaceID"][0].as_py()
    scans = pa.table({"scan_id": pa.array(range(len(minutes)), pa.int64()),
                      "ts": pa.array([start + dt.timedelta(minutes=m) for m in minutes], pa.timestamp("us", tz="UTC")),
                      "Z": ["a:b:1"] * len(minutes), "ID": [f"{workplace}:1"] * len(minutes)})

    def run(source, root):
        j = job(spark, odd, source, root)
        j.run_unique()
        j.run_periods()

    found = job(spark, odd, *in_parts(scans, run, 7)).active_periods().orderBy("first_ts").collect()
    assert [(r.first_ts - start.replace(tzinfo=None)).seconds // 60 for r in found] == [0, 479, 720, 1000]
    assert [r.n_scans for r in found] == [2, 1, 1, 3]
