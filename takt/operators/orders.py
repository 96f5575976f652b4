"""Order-level reports: clients, estimate accuracy and profitability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def client_key(client):
    """Client name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(client, r"^\s+|\s+$", ""))


def client_summary(orders: DataFrame) -> DataFrame:
    """Orders, quoted hours and first start per client, case and spaces ignored."""
    return orders.groupBy(client_key(F.col("Client")).alias("client_key")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("ManHoursOffer").cast("double")).alias("quoted_hours"),
        F.min("StartDate").alias("first_start"))


def estimate_accuracy(orders: DataFrame) -> DataFrame:
    """Actual against quoted hours per line, over orders with both."""
    done = orders.where(F.col("ManHoursAfterProduction").isNotNull()
                        & (F.col("ManHoursOffer") > 0))
    g = done.groupBy(F.col("ProductionLine").cast("bigint").alias("ProductionLine")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("ManHoursOffer").cast("double")).alias("offer_hours"),
        F.sum(F.col("ManHoursAfterProduction").cast("double")).alias("actual_hours"))
    return g.withColumn("ratio", F.col("actual_hours") / F.col("offer_hours"))


def profitability(orders: DataFrame, finance: DataFrame) -> DataFrame:
    """Actual hours, profit and profitability per order with finance records.

    Several finance rows of an order are versions of the same entry, never added
    up: a value counts when all rows that have it agree, and ``conflicting``
    marks orders whose rows do not.  Actual hours come from finance, else from
    the order.  ``profit = OrderValue - MaterialValue - Costs`` is NULL when one
    of them is missing, and ``profitability = profit / OrderValue``; labour value
    is ``actual_hours * ManHourValue``.  Finance rows of unknown orders are left out.
    """
    values = ["OrderValue", "MaterialValue", "Costs", "ManhoursAfterProduction", "ManHourValue"]
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).cast("double").alias(f"f_{c}") for c in values]
    differs = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in values]
    f = finance.groupBy(F.col("OrderID").cast("bigint").alias("OrderID")).agg(
        F.count(F.lit(1)).alias("finance_rows"), *agreed, F.greatest(*differs).alias("conflicting"))
    j = orders.select(F.col("OrderID").cast("bigint"), "OrderName", "ManHoursOffer",
                      "ManHoursAfterProduction").join(f, "OrderID")
    actual = F.coalesce(F.col("f_ManhoursAfterProduction"), F.col("ManHoursAfterProduction").cast("double"))
    profit = F.col("f_OrderValue") - F.col("f_MaterialValue") - F.col("f_Costs")
    return j.select(
        "OrderID", "OrderName", "finance_rows", "conflicting",
        F.col("ManHoursOffer").cast("double").alias("offer_hours"),
        actual.alias("actual_hours"),
        (actual * F.col("f_ManHourValue")).alias("labour_value"),
        profit.alias("profit"),
        F.when(F.col("f_OrderValue") != 0, profit / F.col("f_OrderValue")).alias("profitability"))
