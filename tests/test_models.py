"""The learned models obey their quality laws on held-out orders."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from takt.plans import models


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_model_laws(spark, which):
    from conftest import DATA
    folder = f"{DATA}/{which}"
    orders = {r["OrderID"]: r for r in pq.read_table(f"{folder}/production_orders.parquet").to_pylist()}
    scored = {o for o, r in orders.items() if o % 5 == 0 and r["ManHoursOffer"] and r["ManHoursOffer"] > 0}

    hours = models.actual_hours_model(spark, folder).collect()
    assert {r.OrderID for r in hours} == scored
    assert all(r.predicted_hours is not None and r.predicted_hours >= 0 for r in hours)
    lab = [(r.predicted_hours, orders[r.OrderID]) for r in hours
           if orders[r.OrderID]["ManHoursAfterProduction"] is not None]
    mae = sum(abs(p - o["ManHoursAfterProduction"]) for p, o in lab) / len(lab)
    base = sum(abs(o["ManHoursOffer"] - o["ManHoursAfterProduction"]) for _, o in lab) / len(lab)
    assert mae <= base

    probs = models.overrun_classifier(spark, folder).collect()
    assert {r.OrderID for r in probs} == scored
    assert all(0.0 <= r.p_overrun <= 1.0 for r in probs)
    train = [o for o in orders.values() if o["OrderID"] % 5 and o["ManHoursAfterProduction"] is not None
             and o["ManHoursOffer"] and o["ManHoursOffer"] > 0]
    rate = sum(o["ManHoursAfterProduction"] > o["ManHoursOffer"] for o in train) / len(train)
    lab = [(r.p_overrun, float(orders[r.OrderID]["ManHoursAfterProduction"] > orders[r.OrderID]["ManHoursOffer"]))
           for r in probs if orders[r.OrderID]["ManHoursAfterProduction"] is not None]
    mse = sum((p - y) ** 2 for p, y in lab) / len(lab)
    const = sum((rate - y) ** 2 for _, y in lab) / len(lab)
    assert mse <= const + 0.005
