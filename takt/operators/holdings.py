"""Who held which scanner slot from when to when, and where one employee held two at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators import login
from takt.operators.slots import sessions
from takt.session import materialize


def holdings(badge_outcomes: DataFrame, slots: DataFrame, scans: DataFrame, order_cols: list[str]) -> DataFrame:
    """``emp_id, workplace_id, scanner, start_us, end_us`` of every time in which a slot was held.

    Employees stored in a slot hold it from the earliest scan on.  A holding
    without a logout lasts to the latest scan.
    """
    span = scans.agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last")).first()
    held = F.coalesce(F.unix_micros("logout_ts"), F.lit(span["last"])).alias("end_us")
    logged_in = sessions(badge_outcomes, order_cols).select(
        "emp_id", *login.SLOT, F.unix_micros("login_ts").alias("start_us"), held)
    logouts = badge_outcomes.where(F.col("outcome") == login.LOGOUT).groupBy(*login.SLOT).agg(
        F.min_by("ts", F.struct(*order_cols)).alias("logout_ts"))
    stored = slots.where("occupant <> 0").select(
        F.col("occupant").alias("emp_id"), F.col("WorkplaceID").alias("workplace_id"), "scanner")
    return logged_in.unionByName(stored.join(logouts, login.SLOT, "left").select(
        "emp_id", *login.SLOT, F.lit(span["first"]).alias("start_us"), held))


def overlapping_holdings(held: DataFrame) -> DataFrame:
    """Pairs of holdings of one employee in two slots with time in common.

    The overlap begins with the later of the two starts, so each start is looked
    up among the employee's holdings that cover its moment.  Those are listed
    under every time bucket that they touch; with buckets as long as the average
    holding that is about two rows each, however busy an employee is.
    """
    held = materialize(held.where("end_us > start_us"), "holdings")
    mean = held.agg(F.avg(F.col("end_us") - F.col("start_us"))).first()[0]
    width = F.lit(max(int(mean or 0), 1_000_000))
    slot = F.struct("workplace_id", "scanner").alias("slot")
    later = held.select("emp_id", slot, "start_us", "end_us", F.floor(F.col("start_us") / width).alias("bucket"))
    covering = held.select(
        "emp_id", slot.alias("other"), F.col("start_us").alias("other_start"), F.col("end_us").alias("other_end"),
        F.explode(F.sequence(F.floor(F.col("start_us") / width), F.floor((F.col("end_us") - 1) / width))).alias("bucket"))
    # Of two that start together, the one in the higher slot counts as the later.
    covers = ((F.col("other_start") < F.col("start_us")) & (F.col("other") != F.col("slot"))
              | (F.col("other_start") == F.col("start_us")) & (F.col("other") < F.col("slot")))
    pairs = later.join(covering, ["emp_id", "bucket"]).where(covers & (F.col("start_us") < F.col("other_end")))
    a, b, end = F.least("slot", "other"), F.greatest("slot", "other"), F.least("end_us", "other_end")
    return pairs.select(
        "emp_id", a["workplace_id"].alias("workplace_a"), a["scanner"].alias("scanner_a"),
        b["workplace_id"].alias("workplace_b"), b["scanner"].alias("scanner_b"),
        F.timestamp_micros("start_us").alias("overlap_start"), F.timestamp_micros(end).alias("overlap_end"),
        ((end - F.col("start_us")) / F.lit(1e6)).alias("overlap_s"))
