"""The batch scan replay against hand-worked scans and a plain-Python replay."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from brute_force import replay as brute_replay
from takt.operators import scans as S
from takt.operators.ranking import keyed_row_number
from takt.operators.scans import ScanOrder, ScanReplay
from takt.plans import scans as scan_jobs

T0 = dt.datetime(2024, 3, 4, 8, 0, 0)

# Made-up scans: employees 1 and 2 are technicians, 4 a manager, 999 unknown.
SCANS = [
    ("A:P:1", "1:1", "NOT_LOGGED_IN"),
    ("A:P:x", "1:1", "NOT_LOGGED_IN"),
    ("E:4:0", "1:1", "LOGIN_DENIED"),
    ("E:999:0", "1:1", "LOGIN_DENIED"),
    ("E:1:", "1:1", "LOGIN"),
    ("E:4:0", "1:1", "OCCUPIED"),
    ("A:P:1", "1:1", "START"),
    ("A:P:x", "1:1", "BAD_FORMAT"),
    ("E:2:0", "1:2", "LOGIN"),
    ("A:P:01", "1:2", "FINISH"),
    ("A:P:1", "1:1", "ALREADY_FINISHED"),
    ("a:P:1", "1:1", "START"),
    ("E:1:0", "2:1", "LOGIN"),
    ("A:P:1", "2:1", "START"),
    ("E:1:0", "1:1", "LOGOUT"),
    ("E:1", "1:1", "BAD_FORMAT"),
    ("", "1:1", "MISSING_PARAMS"),
    ("A:P:1", "1:6", "UNKNOWN_SLOT"),
]


def _inputs(spark, scans, chunk=None):
    scan_rows = [(i + 1, T0 + dt.timedelta(minutes=i), z, sid) for i, (z, sid, _) in enumerate(scans)]
    raw = spark.createDataFrame(scan_rows, "scan_id long, ts timestamp, Z string, ID string")
    wp = spark.createDataFrame(
        [(1, 1, 0, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0, 0)],
        "WorkplaceID long, LineID long, CurrentScanerUser1 long, CurrentScanerUser2 long, "
        "CurrentScanerUser3 long, CurrentScanerUser4 long, CurrentScanerUser5 long")
    emp = spark.createDataFrame(
        [(1, "Production Technician I"), (2, "Production Technician II"), (4, "Project Manager")],
        "EmpID long, Title string")
    acts = spark.createDataFrame(
        [], "ActivityID long, WorkplaceNumber long, OrderName string, PositionName string, "
            "ElementNumber int, Timestamp timestamp, EmpID long")
    return ScanReplay(raw, wp, emp, acts, ScanOrder.by_time(chunk) if chunk else None)


@pytest.mark.parametrize("chunk", [None, 60, 7 * 86400])
def test_hand_worked_sequence(spark, chunk):
    r = _inputs(spark, SCANS, chunk)
    got = {row.scan_id: (row.outcome, row.operator) for row in r.outcomes.collect()}
    assert {k: v[0] for k, v in got.items()} == {i + 1: s[2] for i, s in enumerate(SCANS)}
    assert got[7][1] == 1 and got[10][1] == 2 and got[14][1] == 1
    accepted = sorted(row.scan_id for row in r.accepted.collect())
    assert accepted == [7, 10, 12, 14]
    slots = {(row.workplace_id, row.scanner): row.holder_after for row in
             r.badge_outcomes.orderBy("ts").collect()}
    assert slots[(1, 2)] == 2 and slots[(2, 1)] == 1


def _load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_batch_replay_matches_plain_python(spark, which):
    from conftest import DATA
    folder = f"{DATA}/{which}"
    want, _ = brute_replay(_load(folder, "scan_requests"), _load(folder, "workplaces"),
                           _load(folder, "employees_raw"), _load(folder, "activities"))
    r = scan_jobs.replay(spark, folder)
    got = {row.scan_id: (row.outcome, row.operator) for row in r.outcomes.collect()}
    assert len(got) == len(want)
    bad = [k for k, v in want.items() if got.get(k) != (v["outcome"], v["operator"])]
    assert not bad, bad[:5]
    asof = {row.scan_id: row.operator for row in r.element_operators.collect()}
    assert all(asof[k] == v["asof"] for k, v in want.items() if "asof" in v)


def test_small_chunks_give_the_same_outcomes(spark, odd):
    """Chunk width is a performance knob only: a busy slot split finely agrees."""
    base = {r.scan_id: (r.outcome, r.operator) for r in scan_jobs.replay(spark, odd).outcomes.collect()}
    fine = scan_jobs.replay(spark, odd, ScanOrder.by_time(600))
    assert {r.scan_id: (r.outcome, r.operator) for r in fine.outcomes.collect()} == base


def test_every_scan_has_one_outcome_and_caps_hold(spark, odd):
    r = scan_jobs.replay(spark, odd)
    out = r.outcomes
    assert out.count() == out.select("scan_id").distinct().count()
    log = scan_jobs.append_activities(spark, odd)
    from pyspark.sql import functions as F
    new = log.where(F.col("source_scan_id").isNotNull())
    per_key = new.groupBy("WorkplaceNumber", "OrderName", "PositionName", "ElementNumber").count()
    assert per_key.where("count > 2").count() == 0
    ids = log.select("ActivityID")
    assert ids.count() == ids.distinct().count()


def test_sessions_never_overlap(spark, odd):
    s = scan_jobs.operator_sessions(spark, odd).collect()
    by_slot = {}
    for r in s:
        by_slot.setdefault((r.workplace_id, r.scanner), []).append(r)
    for rows in by_slot.values():
        rows.sort(key=lambda r: (r.login_ts, r.login_scan_id))
        for a, b in zip(rows, rows[1:]):
            assert a.logout_ts is not None and a.logout_ts <= b.login_ts


def test_messages_cover_every_scan(spark, odd):
    want, _ = brute_replay(_load(odd, "scan_requests"), _load(odd, "workplaces"),
                           _load(odd, "employees_raw"), _load(odd, "activities"))
    rows = scan_jobs.scan_messages(spark, odd).collect()
    assert len(rows) == len(want)
    status = {"MISSING_PARAMS": 400, "BAD_FORMAT": 400, "UNKNOWN_SLOT": 500}
    for r in rows:
        w = want[r.scan_id]
        assert r.outcome == w["outcome"] and r.message
        assert r.http_status == status.get(r.outcome, 200)
        if r.outcome == "OCCUPIED":
            assert str(w["holder_after"]) in r.message
        if r.outcome in ("LOGIN", "LOGOUT"):
            assert str(w["slot"][0]) in r.message and str(w["slot"][1]) in r.message


def test_append_is_idempotent(spark, odd):
    import tempfile
    from takt.operators import slots as slot_ops
    r = scan_jobs.replay(spark, odd)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    slot_ops.start_log(r.activities, path)
    first = slot_ops.append_to_log(spark, r.accepted, r.order_cols, path).count()
    second = slot_ops.append_to_log(spark, r.accepted, r.order_cols, path).count()
    assert first == second == r.activities.count() + r.accepted.count()


def test_slot_update_is_stable_without_new_scans(spark, odd):
    from takt.operators import slots as slot_ops
    r = scan_jobs.replay(spark, odd)
    updated = scan_jobs.workplaces_slot_update(spark, odd)
    none = r.badge_outcomes.limit(0)
    again = slot_ops.occupancy(none, updated, r.order_cols)
    cols = ["WorkplaceID", *[f"CurrentScanerUser{n}" for n in range(1, 6)]]
    assert sorted(tuple(x) for x in again.select(*cols).collect()) == \
        sorted(tuple(x) for x in updated.select(*cols).collect())


def test_surrogate_ids_follow_scan_order(spark, odd):
    want, _ = brute_replay(_load(odd, "scan_requests"), _load(odd, "workplaces"),
                           _load(odd, "employees_raw"), _load(odd, "activities"))
    scans_by_id = {s["scan_id"]: s for s in _load(odd, "scan_requests")}
    accepted = sorted((scans_by_id[k]["ts"], k) for k, v in want.items()
                      if v["outcome"] in ("START", "FINISH"))
    top = max(a["ActivityID"] for a in _load(odd, "activities"))
    got = {r.scan_id: r.ActivityID for r in scan_jobs.assign_surrogate_ids(spark, odd).collect()}
    assert got == {k: top + i + 1 for i, (_ts, k) in enumerate(accepted)}


def test_only_busy_scanners_get_many_chunks(spark):
    """Made-up scans: one scanner with 3,000 scans, evenly spread over a year."""
    from takt.operators.scans import ScanOrder

    raw = spark.range(3000).selectExpr(
        "id * 7 + 5 as scan_id", "timestamp_seconds(1704067200 + id * 10512) as ts", "'1:1' as ID")
    quiet = raw.select(ScanOrder.adaptive(raw).bucket.alias("chunk")).distinct().count()
    assert quiet <= 367
    order = ScanOrder.of_arrivals(raw, target_rows=100)
    sizes = [r["count"] for r in raw.groupBy(order.bucket.alias("chunk")).count().collect()]
    assert 30 <= len(sizes) <= 32 and max(sizes) <= 101
    assert raw.select(ScanOrder.of_arrivals(raw).bucket.alias("chunk")).distinct().count() == 1


def test_adaptive_chunks_shrink_for_a_dense_scanner(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i), "E:1:0", "1:1") for i in range(1000)]
    raw = spark.createDataFrame(rows, "scan_id long, ts timestamp, Z string, ID string")
    order = ScanOrder.adaptive(raw, target_rows=100)
    buckets = raw.select(order.bucket.alias("b")).distinct().count()
    assert 9 <= buckets <= 11
    assert ScanOrder.adaptive(raw, target_rows=10_000).columns == ("ts", "scan_id")


def test_partitioning_changes_nothing_and_busy_slot_spans_chunks(spark, odd):
    base = scan_jobs.replay(spark, odd)
    want = {r.scan_id: (r.outcome, r.operator) for r in base.outcomes.collect()}
    busiest = base.badge_chunks.groupBy("workplace_id", "scanner").count() \
                  .orderBy("count", ascending=False).first()
    assert busiest["count"] > 50
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = scan_jobs.replay(spark, odd)
        assert {r.scan_id: (r.outcome, r.operator) for r in other.outcomes.collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_new_occupants_replace_the_stored_table(spark, odd, tmp_path):
    """Reading the table after the job gives the occupants of the sequential replay."""
    from takt.operators.slots import merge_workplaces, occupancy
    from takt.plans import scans

    path = f"{tmp_path}/workplaces"
    stored = scans.workplaces(spark, odd)
    stored.write.parquet(path)
    r = scans.replay(spark, odd)
    occupants = occupancy(r.badge_outcomes, stored, r.order_cols)
    merge_workplaces(spark, path, occupants)
    after = {(w.WorkplaceID, n): w[f"CurrentScanerUser{n}"] for w in spark.read.parquet(path).collect() for n in range(1, 6)}
    before = {(w.WorkplaceID, n): w[f"CurrentScanerUser{n}"] for w in stored.collect() for n in range(1, 6)}
    last = {}
    for b in r.badge_outcomes.orderBy(*r.order_cols).collect():
        if b.outcome in ("LOGIN", "LOGOUT"):
            last[b.workplace_id, b.scanner] = b.emp_id if b.outcome == "LOGIN" else 0
    assert last and after == before | last
    merge_workplaces(spark, path, occupants)
    assert after == {(w.WorkplaceID, n): w[f"CurrentScanerUser{n}"] for w in spark.read.parquet(path).collect() for n in range(1, 6)}


def test_ranks_of_elements_with_few_and_many_scans(spark):
    """Made-up scans: most elements have two or three, one has 400."""
    rows = spark.range(1000).selectExpr("id", "if(id % 5 < 2, -1, id div 10) as element", "id div 100 as bucket")
    want = {}
    for r in rows.orderBy("id").collect():
        want.setdefault(r.element, []).append(r.id)
    want = {i: n for ids in want.values() for n, i in enumerate(ids, 1)}
    for most in (100, 1000):
        ranked = keyed_row_number(rows, ["element"], ["id"], "bucket", most=most)
        assert {r.id: r["rank"] for r in ranked.collect()} == want
    ranked = keyed_row_number(rows, ["element"], ["id"], "bucket", most=1000)
    exchanges = ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges == 1


def test_many_scans_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "SCANS_PER_TASK", 10)
    # Made up: 500 scans, each delivered twice.
    raw = spark.range(1000).selectExpr("id div 2 as scan_id", "timestamp_seconds(id div 2) as ts", "'a:b:1' as Z", "'1:1' as ID")
    found = S.distinct_scans(raw)
    assert found.rdd.getNumPartitions() == 101
    assert found.where("copies = 2").count() == found.count() == 500


def test_scans_delivered_once_stay_in_place(spark):
    # Made up: of 1,000 scans only numbers 0 to 4 are delivered again.
    raw = spark.range(1005).selectExpr("id % 1000 as scan_id", "timestamp_seconds(id % 1000) as ts", "'a:b:1' as Z", "'1:1' as ID")
    found = [(r.scan_id, r.copies) for r in S.distinct_scans(raw).collect()]
    assert found[:995] == [(i, 1) for i in range(5, 1000)]
    assert sorted(found[995:]) == [(i, 2) for i in range(5)]


def test_chunk_starts_are_not_held_by_every_task(spark):
    """Made-up badges: employee 7 holds the slot when the second chunk starts, and logs out in it."""
    from takt.operators import login

    badges = spark.sql("""select * from values (1L, timestamp'2024-01-01', 5L, 1, 0L, 8L, true), (2L, timestamp'2024-01-02', 5L, 1, 1L, 7L, true)
                          as t(scan_id, ts, workplace_id, scanner, bucket, emp_id, eligible)""")
    starts = spark.sql("select * from values (5L, 1, 0L, -1L), (5L, 1, 1L, 7L) as t(workplace_id, scanner, bucket, bucket_start)")
    found = login.replay_badges(badges, starts, ["ts", "scan_id"])
    assert {(r.scan_id, r.outcome, r.holder_after) for r in found.collect()} == {(1, "LOGIN", 8), (2, "LOGOUT", None)}
    held = login.occupants_at(badges.select("scan_id", "ts", *login.CHUNK), found, starts, ["ts", "scan_id"])
    assert all("Join" not in df._jdf.queryExecution().optimizedPlan().toString() for df in (found, held))
