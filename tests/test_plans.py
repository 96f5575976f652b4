"""Plan shape: planning runs in the JVM, filters and columns reach the scan."""

from __future__ import annotations

from takt.plans import planning


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_planning_plans_have_no_python_and_no_cartesian_product(spark, sf001):
    for job in (planning.weekly_line_load, planning.order_working_days,
                planning.order_weekly_hours, planning.working_days_sql):
        plan = _plan(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_week_filter_and_columns_reach_parquet(spark, sf001):
    plan = _plan(planning.orders_overlapping_week(spark, sf001))
    assert "PushedFilters: [IsNotNull(ProductionLine), IsNotNull(StartDate), IsNotNull(EndDate)" in plan
    assert "ReadSchema: struct<OrderID:bigint,ManHoursOffer:float,ProductionLine:bigint,StartDate:date,EndDate:date>" in plan
