"""Typed catalog tables and the week dimension."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from takt.plans import loading, planning


def test_domain_tables_hold_every_row_with_declared_types(spark, odd):
    got = {r.table_name: (r.n_columns, r.n_rows) for r in loading.create_domain_tables(spark, odd).collect()}
    for name, table in [("production_orders", "production_orders"), ("activities", "activities"),
                        ("workplaces", "workplaces"), ("finance", "finance"),
                        ("employees", "employees_raw"), ("scan_requests", "scan_requests")]:
        assert got[name][1] == pq.read_metadata(f"{odd}/{table}.parquet").num_rows
    assert got["production_orders"][0] == 13 and got["activities"][0] == 8
    lines = pq.read_metadata(f"{odd}/line_capacity_wide.parquet").num_rows
    assert got["line_capacity"] == (4, 52 * lines)


def test_week_bounds(spark, sf0001):
    rows = {(r.mode, r.year, r.week): (r.week_start, r.week_end)
            for r in planning.week_bounds(spark, sf0001).collect()}
    assert rows[("reference", 2024, 10)] == (dt.date(2024, 2, 26), dt.date(2024, 3, 3))
    assert rows[("corrected", 2024, 10)] == (dt.date(2024, 3, 4), dt.date(2024, 3, 10))
    assert all(s.weekday() == 0 and (e - s).days == 6 for s, e in rows.values())
