"""Weekly loads on a hand-worked set of orders, and laws over the grids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from takt import schemas
from takt.functions import calendar as cal
from takt.operators import planning

D = dt.date

# Six orders around reference week 10 (26 Feb - 3 Mar 2024) and ISO week 10
# (4-10 Mar): a plain order, a long one, one across the week boundary, one on a
# weekend only (no working day, NULL share), one without a start, one on line 2.
ORDERS = [
    (1, 1, D(2024, 2, 26), D(2024, 3, 1), 40.0),
    (2, 1, D(2024, 2, 19), D(2024, 3, 8), 150.0),
    (3, 1, D(2024, 3, 1), D(2024, 3, 5), 30.0),
    (4, 1, D(2024, 3, 2), D(2024, 3, 3), 16.0),
    (5, 1, None, D(2024, 3, 8), 99.0),
    (6, 2, D(2024, 2, 26), D(2024, 3, 8), 80.0),
]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(
        ORDERS, "OrderID long, ProductionLine long, StartDate date, EndDate date, ManHoursOffer float")


def test_weekly_line_load_hand_case(spark, orders):
    ref = planning.weekly_line_load(spark, orders, 1, 2024, 10, cal.REFERENCE).first()
    iso = planning.weekly_line_load(spark, orders, 1, 2024, 10, cal.CORRECTED).first()
    assert (ref.line, ref.year, ref.week) == (1, 2024, 10)
    assert ref.total_hours == pytest.approx(100.0)
    assert iso.total_hours == pytest.approx(70.0)


def test_line_without_orders_is_null(spark, orders):
    assert planning.weekly_line_load(spark, orders, 3, 2024, 10).first().total_hours is None


def test_grid_cells_equal_single_week_loads(spark, orders):
    grid = {(r.line, r.week): r.total_hours
            for r in planning.weekly_load_grid(spark, orders, 2024).collect()}
    for (line, week), total in grid.items():
        single = planning.weekly_line_load(spark, orders, line, 2024, week).first().total_hours
        assert single == pytest.approx(total) if total is not None else single is None


def test_iso_shares_add_up_to_quote(spark, sf001):
    """Corrected calendar: an order inside 2024 ISO weeks spreads exactly its quote."""
    from takt.sources.snapshots import read_snapshot
    from takt.sources.tables import table_path
    orders = read_snapshot(spark, table_path(sf001, "production_orders"), schemas.ORDERS)
    inside = orders.where((F.col("StartDate") >= F.lit(D(2024, 1, 1)))
                          & (F.col("EndDate") <= F.lit(D(2024, 12, 29)))
                          & (F.col("StartDate") <= F.col("EndDate")))
    shares = planning.order_week_shares(spark, inside, 2024, cal.CORRECTED)
    sums = shares.groupBy("OrderID").agg(F.sum("weekly_hours").alias("s"),
                                         F.first("order_days").alias("d"))
    quotes = inside.select("OrderID", "ManHoursOffer")
    checked = 0
    for r in sums.join(quotes, "OrderID").where("d > 0 AND ManHoursOffer IS NOT NULL").collect():
        assert r.s == pytest.approx(float(r.ManHoursOffer), rel=1e-9)
        checked += 1
    assert checked > 100
