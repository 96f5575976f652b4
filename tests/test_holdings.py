"""Overlapping scanner holdings against an all-pairs comparison of a scan-by-scan replay."""

from __future__ import annotations

from itertools import combinations

import pyarrow.parquet as pq
import pytest

from brute_force import replay
from takt.operators.holdings import overlapping_holdings
from takt.plans import scans

US = 1_000_000


def expected(held):
    """Overlaps of (employee, slot, start, end) in microseconds."""
    out = []
    for a, b in combinations(sorted(held, key=lambda h: (h[0], h[1])), 2):
        start, end = max(a[2], b[2]), min(a[3], b[3])
        if a[0] == b[0] and a[1] != b[1] and end > start:
            out.append((a[0], *a[1], *b[1], start, end))
    return sorted(out)


def micros(rows):
    return sorted((*r[:5], round(r.overlap_start.timestamp() * US), round(r.overlap_end.timestamp() * US)) for r in rows)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_conflicts_equal_replayed_pairs(spark, which, request):
    folder = request.getfixturevalue(which)
    table = {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("scan_requests", "workplaces", "employees_raw", "activities")}
    outcomes, _ = replay(*table.values())
    times = {s["scan_id"]: round(s["ts"].timestamp() * US) for s in table["scan_requests"]}
    open_at = {(w["WorkplaceID"], n): (w[f"CurrentScanerUser{n}"], min(times.values())) for w in table["workplaces"]
               for n in range(1, 6) if w[f"CurrentScanerUser{n}"]}
    held = []
    for scan_id, r in sorted(outcomes.items(), key=lambda x: (times[x[0]], x[0])):
        if r["outcome"] == "LOGIN":
            open_at[r["slot"]] = (r["emp_id"], times[scan_id])
        elif r["outcome"] == "LOGOUT":
            emp, start = open_at.pop(r["slot"])
            held.append((emp, r["slot"], start, times[scan_id]))
    held += [(emp, slot, start, max(times.values())) for slot, (emp, start) in open_at.items()]
    found = scans.operator_overlap_conflicts(spark, folder).collect()
    assert micros(found) == expected(held) and found
    assert all(r.overlap_s == (r.overlap_end - r.overlap_start).total_seconds() for r in found)


def test_ties_three_slots_and_touching_ends(spark):
    held = [(1, (5, 1), 0, 10 * US), (1, (5, 2), 0, 10 * US), (1, (4, 3), 5 * US, 900 * US), (1, (5, 1), 10 * US, 20 * US),
            (1, (6, 1), 20 * US, 20 * US), (2, (5, 3), 0, 900 * US), (1, (7, 1), 899 * US, 901 * US)]
    df = spark.createDataFrame([(e, *s, a, b) for e, s, a, b in held],
                               "emp_id long, workplace_id long, scanner int, start_us long, end_us long")
    assert micros(overlapping_holdings(df).collect()) == expected(held)
    assert overlapping_holdings(df.limit(0)).count() == 0
