"""The delivery forecast against a week-by-week simulation of every line."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from takt.plans import planning

MONDAY, LAST = dt.date(2024, 1, 1), dt.date(2024, 12, 29)


def exact(x):
    return round(Decimal(repr(x or 0.0)), 9)


def simulate(orders, capacity):
    out = {}
    for line in capacity:
        queue = sorted((o for o in orders if o["ProductionLine"] == line["LineID"] and o["StartDate"]
                        and MONDAY <= o["StartDate"] <= LAST and (o["ManHoursOffer"] or 0) > 0),
                       key=lambda o: (o["StartDate"], o["OrderID"]))
        left, i = [exact(o["ManHoursOffer"]) for o in queue], 0
        for week in range(52):
            hours = max(Decimal(0), exact(line[f"AvailableManHoursWeek{week + 1}"]))
            sunday = MONDAY + dt.timedelta(days=7 * week + 6)
            while i < len(queue) and queue[i]["StartDate"] <= sunday:
                done = min(hours, left[i])
                hours, left[i] = hours - done, left[i] - done
                if left[i]:
                    break
                end = queue[i]["EndDate"]
                out[queue[i]["OrderID"]] = (line["LineID"], week + 1, None if end is None else sunday - dt.timedelta(days=6) > end)
                i += 1
        for o in queue[i:]:
            out[o["OrderID"]] = (line["LineID"], None, True if o["EndDate"] and o["EndDate"] <= LAST else None)
    return out


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_forecast_equals_simulation(spark, size, request):
    folder = request.getfixturevalue(size)
    want = simulate(pq.read_table(f"{folder}/production_orders.parquet").to_pylist(),
                    pq.read_table(f"{folder}/line_capacity_wide.parquet").to_pylist())
    found = planning.capacity_delivery_forecast(spark, folder).collect()
    assert len(found) == len(want) > 0
    assert {r[0]: tuple(r[1:]) for r in found} == want
    assert len({r.finish_week for r in found}) > 3
