"""What the continuous job decided differently from a replay in true time order, and the log put right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.scans import FINISH, START


def differences(streamed: DataFrame, replayed: DataFrame) -> DataFrame:
    """Scans whose outcome or operator differs, and what their row in the activity log needs.

    ``ADD`` and ``REMOVE`` a row that only the replay or only the stream gives
    the scan, ``UPDATE`` one with another operator, or ``NONE``.
    """
    both = streamed.select("scan_id", F.col("outcome").alias("streamed_outcome"), F.col("operator").alias("streamed_operator")).join(
        replayed.select("scan_id", F.col("outcome").alias("replayed_outcome"), F.col("operator").alias("replayed_operator")), "scan_id")
    same_operator = F.col("streamed_operator").eqNullSafe(F.col("replayed_operator"))
    was, should = (F.col(c).isin(START, FINISH) for c in ("streamed_outcome", "replayed_outcome"))
    action = (F.when(should & ~was, "ADD").when(was & ~should, "REMOVE").when(was & should & ~same_operator, "UPDATE").otherwise("NONE"))
    return both.where((F.col("streamed_outcome") != F.col("replayed_outcome")) | ~same_operator).select(
        "scan_id", "streamed_outcome", "replayed_outcome", "streamed_operator", "replayed_operator", action.alias("log_action"))


def corrected_log(log: DataFrame, found: DataFrame, accepted: DataFrame) -> DataFrame:
    """The activity log with all actions applied; applying them again changes nothing.

    ``accepted`` has the replay's new rows.  An added row's id follows the ids of
    stored rows by its scan, as those of the continuous job do.
    """
    actions = found.where("log_action <> 'NONE'").select(F.col("scan_id").alias("source_scan_id"), "log_action", "replayed_operator")
    kept = log.join(actions, "source_scan_id", "left").where("log_action is null or log_action <> 'REMOVE'").withColumn(
        "EmpID", F.when(F.col("log_action") == "UPDATE", F.col("replayed_operator")).otherwise(F.col("EmpID"))).select(log.columns)
    top = log.where("source_scan_id is null").agg(F.max("ActivityID")).first()[0] or 0
    missing = accepted.join(actions.where("log_action = 'ADD'").select(F.col("source_scan_id").alias("scan_id")), "scan_id", "left_semi").join(
        log.select(F.col("source_scan_id").alias("scan_id")).where("scan_id is not null"), "scan_id", "left_anti")
    return kept.unionByName(missing.select(
        (F.lit(top) + F.col("scan_id")).alias("ActivityID"), "WorkplaceNumber", "OrderName", "PositionName", "ElementNumber",
        F.col("ts").alias("Timestamp"), "EmpID", F.col("scan_id").alias("source_scan_id")))
