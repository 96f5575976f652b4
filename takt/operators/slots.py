"""Outputs of the scan replay: slot occupants, sessions, replies and new activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takt.operators import login
from takt.operators.ranking import chunked_row_number, span_bucket
from takt.schemas import ACTIVITIES_LOG, SLOT_COLUMNS


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def occupancy(badge_outcomes: DataFrame, workplaces: DataFrame,
              order_cols: list[str]) -> DataFrame:
    """Occupants of the five slots of every stored workplace after the badges.

    A slot's value is the employee after its last LOGIN, or 0 after its last
    LOGOUT; a slot no login or logout touched keeps its stored value.  The last
    change per slot is a ``max_by`` aggregate, combined map-side.
    """
    changes = badge_outcomes.where(F.col("outcome").isin(login.LOGIN, login.LOGOUT))
    value = F.when(F.col("outcome") == login.LOGIN, F.col("emp_id")).otherwise(F.lit(0))
    last = changes.groupBy("workplace_id", "scanner").agg(
        F.max_by(value, F.struct(*order_cols)).alias("value"))
    per_wp = last.groupBy("workplace_id").agg(*[
        F.max(F.when(F.col("scanner") == n, F.struct(F.col("value").alias("v")))).alias(f"_s{n}")
        for n in range(1, 6)])
    wp = workplaces.select("WorkplaceID", *SLOT_COLUMNS)
    j = wp.join(per_wp, wp.WorkplaceID == per_wp.workplace_id, "left")
    return j.select("WorkplaceID", *[
        F.when(F.col(f"_s{n}").isNotNull(), F.col(f"_s{n}.v")).otherwise(F.col(c))
         .cast("bigint").alias(c)
        for n, c in zip(range(1, 6), SLOT_COLUMNS)])


def merge_workplaces(spark: SparkSession, stored_path: str, occupants: DataFrame) -> DataFrame:
    """Merge new slot occupants into the stored workplaces table by WorkplaceID.

    The merged rows are written beside the table first and then replace it, so
    every reader of ``stored_path`` gets the new occupants, and a run that stops
    half-way leaves a whole copy in ``<stored_path>-next``.  Rows are never
    added or removed; a second merge of the same occupants changes nothing.
    """
    stored = spark.read.parquet(stored_path)
    new = occupants.select("WorkplaceID", F.lit(True).alias("_matched"),
                           *[F.col(c).alias(f"_new_{c}") for c in SLOT_COLUMNS])
    merged = stored.join(new, "WorkplaceID", "left").select(
        "WorkplaceID", "LineID",
        *[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
          for c in SLOT_COLUMNS])
    next_path = stored_path.rstrip("/") + "-next"
    merged.write.mode("overwrite").parquet(next_path)
    spark.read.parquet(next_path).write.mode("overwrite").parquet(stored_path)
    return spark.read.parquet(stored_path)


def sessions(badge_outcomes: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per LOGIN with the time of the slot's next LOGOUT (NULL if none).

    Logins and logouts alternate in a slot, so the logout of a login is the
    next change of its slot.  The next change is found inside the login's
    chunk, or else it is the first change of the slot's next chunk, taken from
    a table with one row per chunk.
    """
    changes = badge_outcomes.where(F.col("outcome").isin(login.LOGIN, login.LOGOUT))
    event = F.struct(*[F.col(c) for c in order_cols], F.col("ts").alias("_ts"),
                     F.col("outcome").alias("_outcome"))
    local = Window.partitionBy(*login.CHUNK).orderBy(*order_cols)
    with_next = changes.withColumn("_next", F.lead(event).over(local))
    firsts = changes.groupBy(*login.CHUNK).agg(F.min(event).alias("_first"))
    following = Window.partitionBy(*login.SLOT).orderBy("bucket")
    firsts = firsts.select(*login.CHUNK, F.lead("_first").over(following).alias("_next_chunk"))
    logins = with_next.where(F.col("outcome") == login.LOGIN).join(firsts, login.CHUNK, "left")
    nxt = F.coalesce("_next", "_next_chunk")
    return logins.select(
        F.col("scan_id").alias("login_scan_id"), "workplace_id", "scanner", "emp_id",
        F.col("ts").alias("login_ts"),
        F.when(nxt["_outcome"] == login.LOGOUT, nxt["_ts"]).alias("logout_ts"))


def surrogate_ids(accepted: DataFrame, activities: DataFrame, order_cols: list[str],
                  n_buckets: int = 65_536) -> DataFrame:
    """ActivityID = largest stored id + rank among ``accepted`` by ``order_cols``.

    The rank is a row number inside each of ``n_buckets`` even slices of the
    ordering's range (scan time, or scan_id in arrival order), shifted by the
    counts of earlier slices; no task numbers more than one slice.
    """
    top = activities.agg(F.max("ActivityID").alias("m")).first()["m"] or 0
    key = F.unix_micros("ts") if "ts" in order_cols else F.col("scan_id")
    keyed = accepted.withColumn("_key", key)
    ranked = chunked_row_number(keyed.withColumn("_bucket", span_bucket(keyed, "_key", n_buckets)),
                                [], order_cols, "_bucket", "_rank")
    return ranked.withColumn("ActivityID", (F.lit(top) + F.col("_rank")).cast("bigint")) \
                 .drop("_key", "_bucket", "_rank")


def start_log(activities: DataFrame, path: str) -> None:
    """Lay down stored activities as the activity log, with a NULL ``source_scan_id``."""
    activities.select(
        *[F.col(f.name).cast(f.dataType) for f in ACTIVITIES_LOG.fields[:-1]],
        F.lit(None).cast("bigint").alias("source_scan_id")).write.mode("overwrite").parquet(path)


def append_to_log(spark: SparkSession, accepted: DataFrame, order_cols: list[str],
                  path: str) -> DataFrame:
    """Append accepted scans to the activity log at ``path``, once per scan.

    New rows whose scan is already in the log are skipped, so a rerun with the
    same scans appends nothing.  New ids continue after the log's largest id.
    """
    log = spark.read.parquet(path)
    done = log.where(F.col("source_scan_id").isNotNull()).select(
        F.col("source_scan_id").alias("scan_id"))
    fresh = accepted.join(done, "scan_id", "left_anti")
    new = surrogate_ids(fresh, log, order_cols)
    new.select("ActivityID", "WorkplaceNumber", "OrderName", "PositionName",
               "ElementNumber", F.col("ts").alias("Timestamp"), "EmpID",
               F.col("scan_id").alias("source_scan_id")) \
       .write.mode("append").parquet(path)
    return spark.read.parquet(path)


def scan_messages(replay) -> DataFrame:
    """HTTP status and an English reply for every scan."""
    o = replay.outcomes
    p = replay.prepared.select("scan_id", "workplace_id", "scanner")
    b = replay.badge_outcomes.select("scan_id", "emp_id", "holder_after")
    j = o.join(p, "scan_id").join(b, "scan_id", "left")
    where = F.format_string("workplace %d scanner %d", F.col("workplace_id"), F.col("scanner"))
    outcome = F.col("outcome")
    message = (
        F.when(outcome == "MISSING_PARAMS", F.lit("Missing required parameters Z and ID"))
        .when(outcome == "BAD_FORMAT", F.lit("Invalid data format"))
        .when(outcome == "UNKNOWN_SLOT", F.lit("Unknown workplace or scanner"))
        .when(outcome == login.LOGIN, F.concat(F.lit("Employee logged in at "), where))
        .when(outcome == login.LOGIN_DENIED,
              F.lit("Login refused: employee is not a production technician"))
        .when(outcome == login.LOGOUT, F.concat(F.lit("Employee logged out from "), where))
        .when(outcome == login.OCCUPIED,
              F.format_string("Scanner already in use by employee %d", F.col("holder_after")))
        .when(outcome == "NOT_LOGGED_IN",
              F.lit("Log in at the scanner with your employee badge before scanning elements"))
        .when(outcome == "START", F.lit("Work on element started"))
        .when(outcome == "FINISH", F.lit("Work on element finished"))
        .otherwise(F.lit("Element already finished at this workplace; no further records")))
    status = (F.when(outcome.isin("MISSING_PARAMS", "BAD_FORMAT"), 400)
              .when(outcome == "UNKNOWN_SLOT", 500).otherwise(200))
    return j.select("scan_id", "outcome", status.cast("int").alias("http_status"),
                    message.alias("message"))


def outcome_daily(outcomes: DataFrame, prepared: DataFrame) -> DataFrame:
    """Scans per UTC day and outcome."""
    j = outcomes.join(prepared.select("scan_id", "ts"), "scan_id")
    return j.groupBy(utc_day(F.col("ts")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("n_scans"))


def logged_hours_by_week(sessions_df: DataFrame) -> DataFrame:
    """Hours each operator was logged in per ISO week, from closed sessions.

    A session is cut at Monday 00:00 UTC boundaries: each session yields one row
    per week it spans (a generated sequence of week starts), so a long session
    adds to every week it covers.  Sessions still open are left out.
    """
    closed = sessions_df.where(F.col("logout_ts").isNotNull())
    first_monday = F.date_trunc("week", F.col("login_ts"))
    last_monday = F.date_trunc("week", F.col("logout_ts"))
    weeks = closed.withColumn("week_start", F.explode(
        F.sequence(first_monday, last_monday, F.expr("INTERVAL 7 DAYS"))))
    lo = F.greatest(F.col("login_ts"), F.col("week_start"))
    hi = F.least(F.col("logout_ts"), F.col("week_start") + F.expr("INTERVAL 7 DAYS"))
    seconds = (F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(1e6)
    return weeks.groupBy("emp_id", F.to_date("week_start").alias("week_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(seconds) / 3600.0).alias("logged_hours"))
