"""Planted key and reference violations are found, clean rows are not."""

from __future__ import annotations

from takt.operators import integrity


def test_planted_violations(spark):
    orders = spark.createDataFrame([(1, 10), (2, 99), (2, 99), (None, 10), (3, None)],
                                   "OrderID long, ProjectManager long")
    staff = spark.createDataFrame([(10,), (10,)], "EmpID long")
    fk = integrity.orphans(orders, "OrderID", "ProjectManager", staff, "EmpID", "orders_manager")
    assert [tuple(r) for r in fk.collect()] == [("orders_manager", 2, 99)]
    pk = {(r.key_value, r.n_rows) for r in integrity.duplicate_keys(orders, "OrderID", "o").collect()}
    assert pk == {(2, 2), (None, 1)}


def test_order_problems_list_every_reason(spark):
    orders = spark.createDataFrame(
        [(1, None, None, 0.0, None, 5), (2, "2024-01-02", "2024-01-01", 1.0, 7, None),
         (3, "2024-01-01", "2024-01-02", 1.0, 1, 10)],
        "OrderID long, StartDate string, EndDate string, ManHoursOffer float, "
        "ProductionLine long, ProjectManager long").selectExpr(
        "OrderID", "CAST(StartDate AS DATE) StartDate", "CAST(EndDate AS DATE) EndDate",
        "ManHoursOffer", "ProductionLine", "ProjectManager")
    lines = spark.createDataFrame([(1,)], "LineID long")
    staff = spark.createDataFrame([(10,)], "EmpID long")
    got = {r.OrderID: r.reasons for r in integrity.order_problems(orders, lines, staff).collect()}
    assert got == {1: "NULL_DATE,NO_HOURS,NO_LINE,UNKNOWN_MANAGER", 2: "REVERSED,UNKNOWN_LINE"}
