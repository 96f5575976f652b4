"""Man-hours spent on orders when operators have several elements open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.ranking import chunked_running_max, chunked_running_sum, span_bucket
from takt.session import materialize


def true_man_hours(durations: DataFrame) -> DataFrame:
    """Per order name: elements, the sum of their durations, and the operators' time that they received.

    While k elements of an operator are open, each gets 1/k of the time.  Summed
    up from the operator's first element on, that is one clock per operator that
    runs slower the more is open; an element receives what the clock gains
    between its start and its finish.  Clocks are built from running values in
    slices of time, so a busy operator spreads over many tasks.
    """
    work = materialize(durations.select(
        "OrderName", "operator", F.unix_micros("start_ts").alias("start"), F.unix_micros("finish_ts").alias("finish")), "work")
    change = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("opened")),
                              F.struct(F.col("finish").alias("at"), F.lit(-1).alias("opened"))))
    changes = work.where("operator is not null").select("OrderName", "operator", change).groupBy("OrderName", "operator", "at").agg(
        F.sum("opened").alias("opened"))
    moments = changes.groupBy("operator", "at").agg(F.sum("opened").alias("opened"))
    moments = materialize(moments.withColumn("slice", span_bucket(changes, "at")), "moments")
    before = chunked_running_sum(moments, ["operator"], ["at"], "slice", {"opened": "open"})
    before = chunked_running_max(before, ["operator"], ["at"], "slice", "at", "previous")
    gain = F.when(F.col("open") > 0, (F.col("at") - F.col("previous")) / F.col("open")).otherwise(0.0)
    clock = chunked_running_sum(before.withColumn("gain", gain), ["operator"], ["at"], "slice", {"gain": "clock"}).select(
        "operator", "at", (F.col("clock") + F.col("gain")).alias("clock"))

    shared = changes.join(clock, ["operator", "at"]).groupBy("OrderName").agg(F.sum(-F.col("opened") * F.col("clock")).alias("shared"))
    time = F.col("finish") - F.col("start")
    alone = F.when(F.col("operator").isNull(), time).otherwise(0)
    totals = work.groupBy("OrderName").agg(F.count("*").alias("n_elements"), F.sum(time).alias("time"), F.sum(alone).alias("alone"))
    hour = F.lit(3.6e9)
    return totals.join(shared, "OrderName", "left").select(
        "OrderName", "n_elements", (F.col("time") / hour).alias("element_hours"),
        ((F.col("alone") + F.coalesce("shared", F.lit(0.0))) / hour).alias("man_hours"))
