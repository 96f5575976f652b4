"""The deadline schedule against a week-by-week simulation of every line."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from takt import schemas
from takt.operators import schedule
from takt.plans import planning

MONDAY, LAST = dt.date(2024, 1, 1), dt.date(2024, 12, 29)


def exact(x):
    return round(Decimal(repr(x or 0.0)), 9)


def is_late(week, end):
    if week is None:
        return True if end <= LAST else None
    return MONDAY + dt.timedelta(days=7 * week - 7) > end


def simulate(orders, capacity):
    """In every week, spend the hours on the open order with the earliest end date."""
    out = {}
    for line in capacity:
        hours = [max(Decimal(0), exact(line[f"AvailableManHoursWeek{w}"])) for w in range(1, 53)]
        queue = [o for o in orders if o["ProductionLine"] == line["LineID"] and o["StartDate"] and o["EndDate"]
                 and MONDAY <= o["StartDate"] <= LAST and (o["ManHoursOffer"] or 0) > 0]

        def work(queue):
            left, done = {o["OrderID"]: exact(o["ManHoursOffer"]) for o in queue}, {}
            for week in range(1, 53):
                free, sunday = hours[week - 1], MONDAY + dt.timedelta(days=7 * week - 1)
                for o in sorted(queue, key=lambda o: (o["EndDate"], o["OrderID"])):
                    if free > 0 and o["StartDate"] <= sunday and left[o["OrderID"]] > 0:
                        worked = min(free, left[o["OrderID"]])
                        free, left[o["OrderID"]] = free - worked, left[o["OrderID"]] - worked
                        if left[o["OrderID"]] == 0:
                            done[o["OrderID"]] = week
            return done

        finished = work(queue)
        for o in queue:
            week, alone = finished.get(o["OrderID"]), work([o]).get(o["OrderID"])
            out[o["OrderID"]] = (line["LineID"], week, is_late(week, o["EndDate"]), is_late(alone, o["EndDate"]))
    return out


def rows_by_order(df):
    rows = df.collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("size", ["sf0001", "sf001", "odd"])
def test_schedule_equals_simulation(spark, size, request):
    folder = request.getfixturevalue(size)
    want = simulate(pq.read_table(f"{folder}/production_orders.parquet").to_pylist(),
                    pq.read_table(f"{folder}/line_capacity_wide.parquet").to_pylist())
    found = rows_by_order(planning.due_date_schedule(spark, folder))
    assert found == want and want
    assert not any(impossible and not late for _, _, late, impossible in found.values())


def test_chunks_of_one_end_date_share_the_hours(spark, monkeypatch):
    """Made-up orders, a third of them due on one day, in chunks of five."""
    monkeypatch.setattr(schedule, "CHUNK_ORDERS", 5)
    random.seed(4)
    orders = []
    for i in range(150):
        start = MONDAY + dt.timedelta(days=random.randrange(200))
        end = dt.date(2024, 6, 3) if i % 3 == 0 else start + dt.timedelta(days=random.randrange(-5, 90))
        hours = 1e17 if i == 77 else float(random.choice([1, 8, 8, 40, 200]))
        orders.append({"OrderID": i, "ProductionLine": 1 + i % 2, "StartDate": start, "EndDate": end, "ManHoursOffer": hours})
    lines = [{"LineID": n, **{f"AvailableManHoursWeek{w}": random.choice([0.0, 80.0, 160.0, None]) for w in range(1, 53)}} for n in (1, 2)]
    found = schedule.deadline_schedule(
        spark.createDataFrame(orders, "OrderID long, ProductionLine long, StartDate date, EndDate date, ManHoursOffer double"),
        spark.createDataFrame(lines, schemas.LINE_CAPACITY_WIDE), MONDAY)
    assert rows_by_order(found) == simulate(orders, lines)
