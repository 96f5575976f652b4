"""Shop-floor scan jobs: decoding, the login and element replay, and its outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takt import schemas
from takt.operators import activities as act
from takt.operators import cnc, holdings, routes
from takt.operators import scans as S
from takt.operators import slots as slot_ops
from takt.operators.ranking import chunked_running_max, span_bucket
from takt.session import scratch_folder
from takt.sources.snapshots import conform
from takt.sources.tables import read_table


def scan_requests(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "scan_requests"), schemas.SCAN_REQUESTS)


def workplaces(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES)


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees_raw")


def activities(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES)


def replay(spark: SparkSession, folder: str, order: S.ScanOrder | None = None) -> S.ScanReplay:
    return S.ScanReplay(scan_requests(spark, folder), workplaces(spark, folder),
                        employees(spark, folder), activities(spark, folder), order)


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_scans(scan_requests(spark, folder))


def parquet_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored activities table, loaded by name with its saved column types."""
    return conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES)


def late_scans(spark: SparkSession, folder: str, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Scans that arrived after a scan of the same scanner made over an hour later.

    ``lag_us`` is the largest scan time among earlier arrivals (smaller scan_id)
    of the same ID text minus the scan's own time.  The running maximum is
    computed per arrival bucket so that a busy scanner spans many tasks.
    """
    d = _distinct(spark, folder).where(~S.codes.is_blank(F.col("ID")))
    d = d.select("scan_id", "ID", "ts", F.unix_micros("ts").alias("ts_us"))
    d = d.withColumn("bucket", span_bucket(d, "scan_id"))
    r = chunked_running_max(d, ["ID"], ["scan_id"], "bucket", "ts_us", "prior_us")
    lag = F.col("prior_us") - F.col("ts_us")
    return r.where(lag > threshold_us).select("scan_id", "ID", "ts", lag.alias("lag_us"))


def scan_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scan_id with the number of delivered copies."""
    return _distinct(spark, folder).select("scan_id", "ts", "Z", "ID",
                                           F.col("copies").cast("bigint"))


def scan_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Code and slot fields of every distinct scan."""
    d = S.decode(_distinct(spark, folder))
    return d.select("scan_id", F.col("z_fields").cast("int"), "f1", "f2", "f3",
                    F.col("id_fields").cast("int"), "workplace",
                    F.col("scanner_text").alias("scanner"))


def scan_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed scans flagged with a reason; field checks for the rest."""
    return S.validate(_distinct(spark, folder))


def scan_route(spark: SparkSession, folder: str) -> DataFrame:
    """Badge or element for every well-formed scan."""
    return S.route(_distinct(spark, folder))


def scanner_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every workplace scanner slot with its stored occupant."""
    s = S.slots(workplaces(spark, folder))
    occ = F.col("occupant")
    return s.select("WorkplaceID", "scanner", "occupant",
                    (occ.isNull() | (occ == 0)).alias("free"))


def scan_slot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every scan and whether it exists."""
    return S.slot_lookup(_distinct(spark, folder), workplaces(spark, folder))


def badge_title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Employee and title behind every badge scan, and whether it may log in."""
    return S.badge_titles(_distinct(spark, folder), employees(spark, folder))


def eligible_technicians(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with a flag saying whether the title may log in."""
    return S.staff_titles(employees(spark, folder))


def login_toggle(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every badge scan and the slot's occupant after it."""
    b = replay(spark, folder).badge_outcomes
    return b.select("scan_id", "workplace_id", "scanner", "emp_id", "outcome", "holder_after")


def scan_operator_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every element scan at a known slot with the occupant of the slot then."""
    e = replay(spark, folder).element_operators
    return e.select("scan_id", "workplace_id", "scanner", "operator")


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records of the same element at the same workplace, per element scan."""
    d = S.decode(_distinct(spark, folder))
    e = d.where((F.col("z_fields") == 3) & (F.col("f1") != "E") & (F.col("id_fields") == 2))
    e = e.select("scan_id",
                 S.codes.parse_int(F.col("workplace")).alias("workplace_id"),
                 F.col("f1").alias("OrderName"), F.col("f2").alias("PositionName"),
                 S.codes.parse_int(F.col("f3")).try_cast("int").alias("ElementNumber"))
    e = e.where(F.col("workplace_id").isNotNull() & F.col("ElementNumber").isNotNull())
    counts = S.element_record_counts(activities(spark, folder))
    return e.join(counts, S.ELEMENT_KEY, "left").select(
        "scan_id", "workplace_id", "OrderName", "PositionName", "ElementNumber",
        F.coalesce("stored_count", F.lit(0)).cast("bigint").alias("stored_count"))


def activity_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each candidate element scan, stored count and phase."""
    c = replay(spark, folder).candidates
    return c.select("scan_id", F.col("rank").cast("int"), "stored_count", "phase")


def activity_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Decision for every element scan at a known slot."""
    return replay(spark, folder).element_outcomes


def cnc_three_phase_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Phase of every accepted element scan where CNC workplaces also record the loading of the program."""
    return cnc.three_phase_gate(replay(spark, folder), read_table(spark, folder, "workplace_machines"))


def scan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The batch replay of every scan, with all of its effects written.

    Copies are dropped by scan_id; outcomes are written with their scan_id;
    START and FINISH scans are appended to the activity log; the final slot
    occupants are merged into the workplaces table.  Returns the outcomes.
    """
    r = replay(spark, folder)
    root = scratch_folder(spark, "scan-replay")
    r.outcomes.write.mode("overwrite").parquet(f"{root}/outcomes")
    slot_ops.start_log(r.activities, f"{root}/activities")
    slot_ops.append_to_log(spark, r.accepted, r.order_cols, f"{root}/activities")
    wp = workplaces(spark, folder)
    wp.write.mode("overwrite").parquet(f"{root}/workplaces")
    slot_ops.merge_workplaces(spark, f"{root}/workplaces",
                              slot_ops.occupancy(r.badge_outcomes, wp, r.order_cols))
    return spark.read.parquet(f"{root}/outcomes")


def scan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Reply status and message for every scan."""
    r = replay(spark, folder)
    return slot_ops.scan_messages(r)


def scan_outcome_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Scans per UTC day and outcome."""
    r = replay(spark, folder)
    return slot_ops.outcome_daily(r.outcomes, r.prepared)


def slot_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupants of every workplace's five slots after all badge scans."""
    r = replay(spark, folder)
    return slot_ops.occupancy(r.badge_outcomes, workplaces(spark, folder), r.order_cols)


def workplaces_slot_update(spark: SparkSession, folder: str) -> DataFrame:
    """The workplaces table with slot occupants replaced after the scans."""
    r = replay(spark, folder)
    wp = workplaces(spark, folder)
    occ = slot_ops.occupancy(r.badge_outcomes, wp, r.order_cols)
    path = scratch_folder(spark, "workplaces")
    wp.write.mode("overwrite").parquet(path)
    return slot_ops.merge_workplaces(spark, path, occ)


def operator_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Login sessions per slot, with the time of the matching logout."""
    r = replay(spark, folder)
    return slot_ops.sessions(r.badge_outcomes, r.order_cols)


def operator_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Employees who held two scanners at the same time, with the scanners and how long it lasted."""
    r = replay(spark, folder)
    return holdings.overlapping_holdings(
        holdings.holdings(r.badge_outcomes, S.slots(r.workplaces), r.raw_scans, r.order_cols))


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New ActivityIDs for accepted scans, continuing after the largest stored id."""
    r = replay(spark, folder)
    return slot_ops.surrogate_ids(r.accepted, r.activities, r.order_cols).select(
        "scan_id", "ActivityID")


def append_activities(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log after appending every accepted start and finish scan."""
    return _appended_log(spark, replay(spark, folder))


def _appended_log(spark: SparkSession, r: S.ScanReplay) -> DataFrame:
    path = scratch_folder(spark, "activities")
    slot_ops.start_log(r.activities, path)
    return slot_ops.append_to_log(spark, r.accepted, r.order_cols, path)


def element_routes(spark: SparkSession, folder: str, least_positions: int = 3) -> DataFrame:
    """Usual sequences of workplaces through which the positions of orders pass."""
    return routes.frequent_sequences(routes.routes(append_activities(spark, folder)), least_positions)


def order_plan_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's planned dates and quoted hours beside what the shop floor recorded."""
    orders = conform(read_table(spark, folder, "production_orders"), schemas.ORDERS)
    return act.plan_vs_actual(orders, append_activities(spark, folder))


def operator_logged_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Logged-in hours per operator and week, beside the element work they recorded."""
    r = replay(spark, folder)
    logged = slot_ops.logged_hours_by_week(slot_ops.sessions(r.badge_outcomes, r.order_cols))
    work = act.work_durations(_appended_log(spark, r)).where(F.col("operator").isNotNull()).groupBy(
        F.col("operator").alias("emp_id"),
        F.to_date(F.date_trunc("week", "finish_ts")).alias("week_start")).agg(
        (F.sum("duration_s") / 3600.0).alias("work_hours"))
    return logged.join(work, ["emp_id", "week_start"], "full").select(
        "emp_id", "week_start", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("logged_hours", F.lit(0.0)).alias("logged_hours"),
        F.coalesce("work_hours", F.lit(0.0)).alias("work_hours"))
