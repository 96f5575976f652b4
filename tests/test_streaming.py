"""The continuous scan job: equal to an arrival-order replay, also across restarts."""

from __future__ import annotations

import os
import tempfile
from unittest.mock import Mock

import pandas as pd
import pyarrow.parquet as pq

from brute_force import replay as brute_replay
from takt import schemas
from takt.sources.snapshots import conform
from takt.sources.tables import read_table
from takt.streaming.scan_stream import ElementCounts, OpenElements, ScanStreamJob


def _load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _job(spark, folder, source, root, glob=None, max_files=None):
    return ScanStreamJob(
        spark=spark, source=source, root=root,
        workplaces=conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES),
        employees=read_table(spark, folder, "employees_raw"),
        activities=conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES),
        source_glob=glob, max_files_per_trigger=max_files)


def test_stream_in_parts_with_restarts_equals_arrival_replay(spark, odd):
    want, _ = brute_replay(_load(odd, "scan_requests"), _load(odd, "workplaces"),
                           _load(odd, "employees_raw"), _load(odd, "activities"), order="arrival")
    table = pq.read_table(f"{odd}/scan_requests.parquet").sort_by("scan_id")
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n = table.num_rows
    cuts = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    for i in range(5):
        # New files arrive; a fresh job object restarts from the checkpoints.
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]),
                       os.path.join(source, f"part-{i}.parquet"))
        if i in (0, 2):
            continue  # two files arrive together: one micro-batch per file
        _job(spark, odd, source, root, max_files=1).run_available()
    job = _job(spark, odd, source, root)
    got = {}
    for r in job.outcomes().collect():
        assert r.scan_id not in got, "a scan was decided twice"
        got[r.scan_id] = (r.outcome, r.operator)
    assert got == {k: (v["outcome"], v["operator"]) for k, v in want.items()}
    counts = {(r.day, r.outcome): r.n_scans for r in job.daily_counts().collect()}
    assert sum(counts.values()) == len(want)
    # Running again with nothing new changes nothing.
    job.run_available()
    assert job.outcomes().count() == len(want)


def test_stream_equals_batch_when_times_follow_arrival(spark, odd):
    """Scan times are rewritten to follow scan_id (made-up times for the test)."""
    import pyarrow as pa
    import pyarrow.compute as pc

    from takt.operators.scans import ScanReplay

    table = pq.read_table(f"{odd}/scan_requests.parquet")
    order = pc.rank(table["scan_id"], sort_keys="ascending", tiebreaker="dense")
    base = pa.scalar(1_704_067_200_000_000, pa.int64())  # 2024-01-01 UTC, in microseconds
    micros = pc.add(base, pc.multiply(pc.cast(order, pa.int64()), pa.scalar(60_000_000, pa.int64())))
    ts = pc.cast(micros, pa.timestamp("us", tz="UTC"))
    table = table.set_column(table.schema.get_field_index("ts"), "ts", ts)
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table, os.path.join(source, "scan_requests.parquet"))

    job = _job(spark, odd, source, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    job.run_available()
    streamed = {r.scan_id: (r.outcome, r.operator) for r in job.outcomes().collect()}
    batch = ScanReplay(spark.read.parquet(source), job.workplaces, job.employees, job.activities)
    replayed = {r.scan_id: (r.outcome, r.operator) for r in batch.outcomes.collect()}
    assert streamed == replayed


def test_repeated_micro_batch_starts_from_the_same_occupants(spark, odd):
    """The slot stage stops after it wrote its second micro-batch, before Spark noted that it had ended."""
    table = pq.read_table(f"{odd}/scan_requests.parquet").sort_by("scan_id")
    source, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = table.num_rows // 2
    job = _job(spark, odd, source, root)
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
        job.run_unique()
        job.run_slots()
    once = sorted(job.slot_rows().collect(), key=lambda r: r.scan_id)
    for name in ("1", ".1.crc"):
        os.remove(f"{job.checkpoint('slots')}/commits/{name}")
    job.run_slots()
    assert sorted(job.slot_rows().collect(), key=lambda r: r.scan_id) == once
    assert len({r.scan_id for r in once}) == len(once)


def test_repeated_micro_batch_counts_the_same_records(spark, odd):
    """The element stage stops after it wrote its second micro-batch, before Spark noted that it had ended."""
    table = pq.read_table(f"{odd}/scan_requests.parquet").sort_by("scan_id")
    source, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = table.num_rows // 2
    job = _job(spark, odd, source, root)
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
        job.run_unique()
        job.run_slots()
        # What the stage wrote is its state, so that no scan passes through a store of single keys.
        assert not job.run_elements().lastProgress["stateOperators"]
    once = sorted(job.element_rows().collect(), key=lambda r: r.scan_id)
    for name in ("1", ".1.crc"):
        os.remove(f"{job.checkpoint('elements')}/commits/{name}")
    job.run_elements()
    assert sorted(job.element_rows().collect(), key=lambda r: r.scan_id) == once
    assert len({r.scan_id for r in once}) == len(once)


def test_table_of_part_files_and_late_arrivals_lose_nothing(spark, odd):
    """The later half of the scans arrives first; every scan still gets one outcome."""
    from takt.streaming import jobs

    table = pq.read_table(f"{odd}/scan_requests.parquet").sort_by("scan_id")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("workplaces", "employees_raw", "activities"):
        os.symlink(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    os.mkdir(f"{folder}/scan_requests.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(half), f"{folder}/scan_requests.parquet/part-1.parquet")
    job = jobs.job(spark, folder)
    job.run_outcomes()
    first = {r.scan_id: r.outcome for r in job.outcomes().collect()}
    assert set(first) == set(table.slice(half)["scan_id"].to_pylist())
    pq.write_table(table.slice(0, half), f"{folder}/scan_requests.parquet/part-0.parquet")
    job.run_outcomes()
    found = job.outcomes().collect()
    assert len(found) == len(set(table["scan_id"].to_pylist())) == len({r.scan_id for r in found})
    assert first.items() <= {r.scan_id: r.outcome for r in found}.items()


def test_state_is_asked_once_for_many_elements():
    """Made-up scans: each of 1,000 elements is started and finished in one micro-batch."""
    n = 1000
    scans = pd.DataFrame({
        "scan_id": range(2 * n), "ts_us": range(2 * n), "workplace_id": 1, "OrderName": "made up", "PositionName": "é\"",
        "ElementNumber": [*range(n)] * 2, "operator": 7, "outcome": ["START"] * n + ["FINISH"] * n})
    for processor in (ElementCounts(), OpenElements()):
        handle = Mock()
        state = handle.getValueState.return_value
        state.exists.return_value = False
        processor.init(handle)
        found = pd.concat(processor.handleInputRows((0,), iter([scans]), None))
        assert len(found) == (2 * n if "outcome" in found else n)
        assert len(handle.mock_calls) <= 4
        # The saved state is read back alike.
        state.exists.return_value, state.get.return_value = True, state.update.call_args.args[0]
        assert processor.load() == ({(1, "made up", "é\"", i): 2 for i in range(n)} if "outcome" in found else {})
