"""Round trips through CSV, JSON Lines, Parquet snapshots and JDBC."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from pyspark.sql import functions as F

from takt import schemas
from takt.sources import files, snapshots

# Made-up staff rows with commas, quotes, line breaks, spaces and Polish letters.
TRICKY = [
    ("1", 'Zo, "Żaneta"', "Łęcka", " 5-Jan-19 ", "", "Production Technician I"),
    ("2", "Line\nbreak", "Gęś", "03.mar.21", "1-Dec-25", " Production Technician II"),
    ("3", "", "", "", "", ""),
]
COLS = ["EmpID", "FirstName", "LastName", "StartDate", "ExitDate", "Title"]


def _scratch():
    return f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{uuid.uuid4().hex[:6]}"


def test_csv_with_header_round_trip(spark):
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in COLS))
    path = _scratch()
    files.write_csv(df, path, header=True, mode="overwrite")
    back = files.read_csv_with_header(spark, path, COLS).collect()
    assert sorted(tuple(v or None for v in r) for r in back) == \
        sorted(tuple(v or None for v in r) for r in TRICKY)


def test_csv_append_twice_keeps_both(spark):
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in COLS))
    path = _scratch()
    for _ in range(2):
        files.write_csv(df, path, header=False, mode="append")
    schema = schemas.EMPLOYEES_TEXT.__class__(schemas.EMPLOYEES_TEXT.fields[:6])
    back = files.read_csv_positional(spark, path, schema, multiline=True)
    assert back.count() == 6 and back.where(F.col("FirstName") == 'Zo, "Żaneta"').count() == 2


def test_json_lines_keep_values(spark):
    ts = dt.datetime(2023, 10, 1, 0, 2, 6, 549448)
    df = spark.createDataFrame([(1, "ZP00-1", "osłona", 3, ts, None)],
                               "ActivityID long, OrderName string, PositionName string, "
                               "ElementNumber int, Timestamp timestamp, EmpID long")
    path = _scratch()
    files.write_json_lines(df, path)
    line = spark.read.text(path).first().value
    obj = json.loads(line)
    assert obj["PositionName"] == "osłona" and obj["ElementNumber"] == 3
    assert obj["Timestamp"].startswith("2023-10-01T00:02:06.549448")
    assert obj.get("EmpID") is None


def test_snapshot_overwrite_replaces(spark):
    path = _scratch()
    df = spark.range(10).select(F.col("id").alias("OrderID"))
    snapshots.write_snapshot(df.where("OrderID % 2 = 1"), path)
    snapshots.write_snapshot(df, path)
    assert sorted(r.OrderID for r in snapshots.read_snapshot(spark, path).collect()) == list(range(10))


def test_positional_binding_fills_missing_tail(spark):
    rows = spark.createDataFrame([(["1", "a", "2024-01-05"],), (["2", "b"],), (["x"],)],
                                 "values array<string>")
    schema = schemas.ORDERS.__class__(
        [schemas.ORDERS["OrderID"], schemas.ORDERS["OrderName"], schemas.ORDERS["StartDate"]])
    got = snapshots.bind_positional(rows, "values", schema).collect()
    assert got[0].StartDate == dt.date(2024, 1, 5) and got[1].StartDate is None
    assert got[2].OrderID is None


def test_activities_json_export_equals_rows(spark, odd):
    import pyarrow.parquet as pq
    from takt.plans import loading
    stored = {r["ActivityID"]: r for r in pq.read_table(f"{odd}/activities.parquet").to_pylist()}
    got = loading.activities_to_json(spark, odd).collect()
    assert len(got) == len(stored)
    for r in got:
        obj = json.loads(r.json)
        want = stored[r.ActivityID]
        for c in ("ActivityID", "WorkplaceNumber", "OrderName", "PositionName", "ElementNumber"):
            assert obj[c] == want[c]
        assert obj.get("EmpID") == want["EmpID"]
        ts = dt.datetime.fromisoformat(obj["Timestamp"].replace("Z", "+00:00"))
        assert ts == want["Timestamp"].astimezone(dt.timezone.utc)
