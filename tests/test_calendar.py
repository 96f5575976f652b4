"""Working-day counts, week starts and Easter on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from takt.functions import calendar as cal
from takt.functions.sql import register_working_days
from takt.operators.planning import order_working_days

D = dt.date

# (start, end, reference, corrected): both ends count; 1 Jan off; weekends; a
# reversed range; Easter Monday and Corpus Christi only off when corrected;
# 15 August is not a listed holiday; holidays of 2025 only count when corrected.
CASES = [
    (D(2024, 1, 1), D(2024, 1, 15), 10, 10),
    (D(2024, 3, 2), D(2024, 3, 3), 0, 0),
    (D(2024, 3, 5), D(2024, 3, 5), 1, 1),
    (D(2024, 3, 8), D(2024, 3, 4), 0, 0),
    (D(2024, 4, 1), D(2024, 4, 5), 5, 4),
    (D(2024, 4, 29), D(2024, 5, 3), 3, 3),
    (D(2024, 5, 27), D(2024, 5, 31), 5, 4),
    (D(2024, 8, 12), D(2024, 8, 16), 5, 5),
    (D(2024, 12, 23), D(2025, 1, 7), 10, 8),
]


def _orders(spark, cases):
    data = [(i + 1, s, e) for i, (s, e, *_rest) in enumerate(cases)] + [(99, None, D(2024, 1, 3))]
    return spark.createDataFrame(data, "OrderID long, StartDate date, EndDate date")


def test_order_working_days_hand_cases(spark):
    got = {r.OrderID: (r.days_reference, r.days_corrected)
           for r in order_working_days(spark, _orders(spark, CASES), 2024).collect()}
    for i, (_s, _e, ref, cor) in enumerate(CASES):
        assert got[i + 1] == (ref, cor)
    assert got[99] == (None, None)


def test_sql_function_matches_calendar(spark):
    register_working_days(spark, 2024, "wd_test")
    _orders(spark, CASES).createOrReplaceTempView("wd_orders")
    got = {r.OrderID: r.n for r in spark.sql(
        "SELECT OrderID, wd_test(CAST(StartDate AS STRING), CAST(EndDate AS STRING)) AS n "
        "FROM wd_orders").collect()}
    for i, (_s, _e, ref, _cor) in enumerate(CASES):
        assert got[i + 1] == ref
    assert got[99] is None
    bad = spark.sql("SELECT wd_test('2024-02-30', '2024-03-01') AS a, wd_test('x', NULL) AS b").first()
    assert bad.a is None and bad.b is None


@pytest.mark.parametrize("year,week,reference,iso", [
    (2024, 1, D(2024, 1, 1), D(2024, 1, 1)),
    (2024, 2, D(2024, 1, 1), D(2024, 1, 8)),
    (2024, 10, D(2024, 2, 26), D(2024, 3, 4)),
    (2023, 1, D(2022, 12, 26), D(2023, 1, 2)),
    (2025, 10, D(2025, 3, 3), D(2025, 3, 3)),
])
def test_week_starts(year, week, reference, iso):
    assert cal.reference_week_start(year, week) == reference
    assert cal.iso_week_start(year, week) == iso


def test_weeks_of_year_counts():
    assert len(cal.weeks_of_year(2024, cal.REFERENCE)) == 54
    assert len(cal.weeks_of_year(2024, cal.CORRECTED)) == 52
    assert len(cal.weeks_of_year(2020, cal.CORRECTED)) == 53


def test_easter_expression_matches_python_and_known_dates(spark):
    known = {2000: D(2000, 4, 23), 2019: D(2019, 4, 21), 2024: D(2024, 3, 31),
             2025: D(2025, 4, 20), 2038: D(2038, 4, 25)}
    years = spark.range(1900, 2200).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", cal.easter_sunday(F.col("y")).alias("e")).collect()}
    for y in range(1900, 2200):
        assert got[y] == cal.python_easter(y)
    for y, d in known.items():
        assert got[y] == d
