"""Barcode scans: decoding, validation, routing and the batch replay.

Every distinct scan gets exactly one outcome.  The decision, first match wins:

============  ===============================================  ================
Scan          Condition                                        Outcome
============  ===============================================  ================
any           ``Z`` or ``ID`` missing or empty                  MISSING_PARAMS
any           ``Z`` not 3 fields, or ``ID`` not 2               BAD_FORMAT
any           workplace not a stored workplace, scanner not     UNKNOWN_SLOT
              exactly 1-5
badge         free slot, employee may log in                    LOGIN
badge         free slot, anyone else                            LOGIN_DENIED
badge         held slot, employee not an integer                BAD_FORMAT
badge         held slot, the holder                             LOGOUT
badge         held slot, someone else                           OCCUPIED
element       free slot                                         NOT_LOGGED_IN
element       element number not an integer                     BAD_FORMAT
element       no earlier record of the element at the           START
              workplace
element       one earlier record                                FINISH
element       two or more                                       ALREADY_FINISHED
============  ===============================================  ================

Earlier records are stored activities plus accepted element scans that come
first.  Scans apply in *time order* ``(ts, scan_id)`` for a batch replay, or in
*arrival order* ``scan_id`` to match a continuously running job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takt.functions import codes
from takt.operators import login
from takt.operators.joins import bounded_broadcast
from takt.operators.ranking import keyed_row_number, span_bucket
from takt.schemas import SLOT_COLUMNS
from takt.session import materialize

MISSING_PARAMS, BAD_FORMAT, UNKNOWN_SLOT = "MISSING_PARAMS", "BAD_FORMAT", "UNKNOWN_SLOT"
NOT_LOGGED_IN, START, FINISH, ALREADY_FINISHED = (
    "NOT_LOGGED_IN", "START", "FINISH", "ALREADY_FINISHED")
OUTCOMES = [MISSING_PARAMS, BAD_FORMAT, UNKNOWN_SLOT, login.LOGIN, login.LOGIN_DENIED,
            login.LOGOUT, login.OCCUPIED, NOT_LOGGED_IN, START, FINISH, ALREADY_FINISHED]

ELIGIBLE_TITLE_PREFIX = "Production Technician"
ELEMENT_KEY = ["workplace_id", "OrderName", "PositionName", "ElementNumber"]
STORED_KEY = ["WorkplaceNumber", "OrderName", "PositionName", "ElementNumber"]


@dataclass(frozen=True)
class ScanOrder:
    """The order scans take effect in, and the buckets that chunk it."""

    columns: tuple[str, ...]
    bucket: Column

    @staticmethod
    def by_time(chunk_seconds: int = 3600) -> "ScanOrder":
        us = chunk_seconds * 1_000_000
        return ScanOrder(("ts", "scan_id"), F.floor(F.unix_micros("ts") / F.lit(us)))

    @staticmethod
    def adaptive(raw_scans: DataFrame, target_rows: int = 50_000,
                 max_seconds: int = 86_400) -> "ScanOrder":
        """Time order with chunks small enough for the busiest scanner.

        Daily chunks, unless the scanner with the most scans would average more
        than ``target_rows`` per chunk over the scans' time span; then the chunk
        width shrinks in proportion (down to one second).  Each chunk has rows of
        its own in several tables, so there should be few.  Costs one partial
        aggregate over the scans.
        """
        per_id = raw_scans.groupBy("ID").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        row = per_id.agg(F.max("n").alias("n"), F.min("lo").alias("lo"),
                         F.max("hi").alias("hi")).first()
        if row is None or not row["n"]:
            return ScanOrder.by_time(max_seconds)
        span = max(1.0, (row["hi"] - row["lo"]).total_seconds())
        width = int(min(max_seconds, max(1.0, span * target_rows / row["n"])))
        return ScanOrder.by_time(width)

    @staticmethod
    def of_arrivals(scans: DataFrame, target_rows: int = 50_000) -> "ScanOrder":
        """Arrival order in which the busiest scanner averages ``target_rows`` per chunk; ``ts`` only comes along."""
        busiest = scans.groupBy("ID").count().agg(F.max("count")).first()[0] or 0
        return ScanOrder(("scan_id", "ts"), span_bucket(scans, "scan_id", busiest // target_rows + 1))

    @staticmethod
    def by_arrival(bucket: Column) -> "ScanOrder":
        """Arrival order; ``bucket`` must not decrease with scan_id (see ``span_bucket``)."""
        return ScanOrder(("scan_id",), bucket)


# Distinct scans are found by sorting; a task that sorts so many takes a few hundred MB.
SCANS_PER_TASK = 1_000_000
# Ids of scans delivered again are broadcast up to this number, a few hundred MB.
REPEATED_IDS = 4_000_000


# ------------------------------------------------------------------ dimensions

def distinct_scans(raw: DataFrame) -> DataFrame:
    """One row per scan_id with ``copies``; redelivered copies are identical.

    Only the ids are shuffled to find those delivered again.  Where these are
    few, all other scans stay in their tasks and keep their order, which also
    makes later shuffles and tables smaller.  Otherwise all scans are grouped,
    spread over more tasks where the session's number of shuffle partitions is
    too small for them.
    """
    total = raw.count()
    tasks = total // SCANS_PER_TASK + 1
    ids = raw.select("scan_id").repartition(max(tasks, raw.sparkSession.sparkContext.defaultParallelism), "scan_id")
    again = materialize(ids.groupBy("scan_id").count().where("count > 1").select(F.col("scan_id").alias("again")), "repeated-scans")
    if again.count() <= min(total // 10, REPEATED_IDS):
        again, same = F.broadcast(again), F.col("scan_id").eqNullSafe(F.col("again"))
        return raw.join(again, same, "left_anti").select("scan_id", "ts", "Z", "ID", F.lit(1).cast("long").alias("copies")).unionByName(
            _merge_copies(raw.join(again, same, "left_semi")))
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        raw = raw.repartition(tasks, "scan_id")
    return _merge_copies(raw)


def _merge_copies(scans: DataFrame) -> DataFrame:
    """A partial aggregate: copies of a hot scan_id collapse map-side."""
    return scans.groupBy("scan_id").agg(
        F.first("ts").alias("ts"), F.first("Z").alias("Z"), F.first("ID").alias("ID"),
        F.count(F.lit(1)).alias("copies"))


def slots(workplaces: DataFrame) -> DataFrame:
    """One row per workplace and scanner 1-5 with the stored occupant."""
    long = workplaces.select("WorkplaceID", *SLOT_COLUMNS).unpivot(
        "WorkplaceID", SLOT_COLUMNS, "slot_column", "occupant")
    return long.select(
        F.col("WorkplaceID").cast("bigint").alias("WorkplaceID"),
        F.regexp_extract("slot_column", r"(\d)$", 1).cast("int").alias("scanner"),
        F.col("occupant").cast("bigint").alias("occupant"))


def is_eligible(title: Column) -> Column:
    """Titles starting with the technician prefix, case-sensitive and untrimmed."""
    return F.coalesce(title.startswith(ELIGIBLE_TITLE_PREFIX), F.lit(False))


def staff_titles(employees: DataFrame) -> DataFrame:
    """``EmpID, Title, eligible``, one row per employee (repeats are identical)."""
    return employees.groupBy(F.col("EmpID").cast("bigint").alias("EmpID")).agg(
        F.first("Title").alias("Title")).withColumn("eligible", is_eligible(F.col("Title")))


# ------------------------------------------------------------------ decoding

def decode(scans: DataFrame) -> DataFrame:
    """Code fields ``f1..f3`` and slot fields, text kept exactly."""
    z, i = F.col("Z"), F.col("ID")
    return scans.select(
        "*",
        codes.field_count(z).alias("z_fields"),
        codes.field(z, 0).alias("f1"), codes.field(z, 1).alias("f2"),
        codes.field(z, 2).alias("f3"),
        codes.field_count(i).alias("id_fields"),
        codes.field(i, 0).alias("workplace"), codes.field(i, 1).alias("scanner_text"))


def format_reason(decoded: DataFrame) -> Column:
    return (F.when(codes.is_blank(F.col("Z")) | codes.is_blank(F.col("ID")), F.lit(MISSING_PARAMS))
            .when((F.col("z_fields") != 3) | (F.col("id_fields") != 2), F.lit(BAD_FORMAT)))


def validate(scans: DataFrame) -> DataFrame:
    """Reason a scan is malformed, and field checks for the well-formed ones."""
    d = decode(scans)
    reason = format_reason(d)
    ok = reason.isNull()
    is_badge = F.col("f1") == codes.BADGE_PREFIX
    number = F.when(is_badge, F.col("f2")).otherwise(F.col("f3"))
    return d.select(
        "scan_id", reason.alias("reason"),
        F.when(ok, codes.parse_int(F.col("workplace")).isNotNull()).alias("workplace_ok"),
        F.when(ok, F.col("scanner_text").isin(codes.SCANNERS)).alias("scanner_ok"),
        F.when(ok, codes.parse_int(number).isNotNull()).alias("number_ok"))


def route(scans: DataFrame) -> DataFrame:
    """BADGE or ELEMENT for every well-formed scan."""
    d = decode(scans)
    return d.where(format_reason(d).isNull()).select(
        "scan_id",
        F.when(F.col("f1") == codes.BADGE_PREFIX, "BADGE").otherwise("ELEMENT").alias("kind"))


def slot_lookup(scans: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Slot of every scan with a two-field ID, whether it exists, stored occupant."""
    d = decode(scans).where(~codes.is_blank(F.col("ID")) & (F.col("id_fields") == 2))
    d = d.select("scan_id", codes.parse_int(F.col("workplace")).alias("workplace_id"),
                 codes.parse_scanner(F.col("scanner_text")).alias("scanner"))
    s = bounded_broadcast(slots(workplaces))
    j = d.join(s, (d.workplace_id == s.WorkplaceID) & (d.scanner == s.scanner), "left")
    return j.select("scan_id", "workplace_id", d.scanner,
                    s.WorkplaceID.isNotNull().alias("known"),
                    F.col("occupant").alias("initial_occupant"))


def badge_titles(scans: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee, title and eligibility behind every three-field badge scan."""
    d = decode(scans).where((F.col("z_fields") == 3) & (F.col("f1") == codes.BADGE_PREFIX))
    d = d.select("scan_id", codes.parse_int(F.col("f2")).alias("emp_id"))
    staff = bounded_broadcast(staff_titles(employees))
    j = d.join(staff, d.emp_id == staff.EmpID, "left")
    return j.select("scan_id", "emp_id", "Title", is_eligible(F.col("Title")).alias("eligible")) \
            .withColumnRenamed("Title", "title")


def element_record_counts(activities: DataFrame) -> DataFrame:
    """Stored records per element key, keyed like element scans (``workplace_id``)."""
    return activities.groupBy(*STORED_KEY).agg(F.count(F.lit(1)).alias("stored_count")) \
        .withColumnRenamed("WorkplaceNumber", "workplace_id")


def record_phases(candidates: DataFrame, stored_counts: DataFrame, order_cols: list[str]) -> DataFrame:
    """``candidates`` with their ``rank`` among the scans of their element, its ``stored_count``, and the ``phase`` these give."""
    ranked = keyed_row_number(candidates, ELEMENT_KEY, order_cols, "bucket")
    ranked = ranked.join(stored_counts, ELEMENT_KEY, "left") \
                   .withColumn("stored_count", F.coalesce("stored_count", F.lit(0)).cast("bigint"))
    before = F.col("stored_count") + F.col("rank")
    return ranked.withColumn("phase", F.when(before == 1, START).when(before == 2, FINISH).otherwise(ALREADY_FINISHED))


# ------------------------------------------------------------------ replay

class ScanReplay:
    """The batch replay of a set of scans against stored slots and activities.

    Attributes are lazily built DataFrames sharing one prepared-scan plan.
    ``distinct`` says that the scans hold no redelivered copies.
    """

    def __init__(self, raw_scans: DataFrame, workplaces: DataFrame, employees: DataFrame,
                 activities: DataFrame, order: ScanOrder | None = None,
                 distinct: bool = False):
        self.raw_scans = raw_scans
        self.distinct = distinct
        self.workplaces = workplaces
        self.employees = employees
        self.activities = activities
        self._order = order
        self.order_cols = list(order.columns) if order else ["ts", "scan_id"]

    @cached_property
    def order(self) -> ScanOrder:
        """The given order, or time order with chunks sized for the busiest scanner."""
        return self._order or ScanOrder.adaptive(self.raw_scans)

    @cached_property
    def prepared(self) -> DataFrame:
        """Distinct scans with fields, slot, reason and kind."""
        d = decode(self.raw_scans if self.distinct else distinct_scans(self.raw_scans))
        s = bounded_broadcast(slots(self.workplaces))
        d = d.withColumn("workplace_id", codes.parse_int(F.col("workplace"))) \
             .withColumn("scanner", codes.parse_scanner(F.col("scanner_text")))
        j = d.join(s, (d.workplace_id == s.WorkplaceID) & (d.scanner == s.scanner), "left") \
             .drop(s.scanner)
        reason = format_reason(j).when(F.col("WorkplaceID").isNull(), F.lit(UNKNOWN_SLOT))
        return materialize(j.select(
            "scan_id", "ts", "f1", "f2", "f3", "workplace_id", "scanner",
            reason.alias("reason"),
            F.when(F.col("f1") == codes.BADGE_PREFIX, "BADGE").otherwise("ELEMENT").alias("kind"),
            login.occupant_code(F.col("occupant")).alias("initial"),
            self.order.bucket.cast("long").alias("bucket")))

    @cached_property
    def badges(self) -> DataFrame:
        b = self.prepared.where(F.col("reason").isNull() & (F.col("kind") == "BADGE"))
        b = b.withColumn("emp_id", codes.parse_int(F.col("f2")))
        staff = bounded_broadcast(staff_titles(self.employees).select("EmpID", "eligible"))
        b = b.join(staff, b.emp_id == staff.EmpID, "left").drop("EmpID")
        return b.withColumn("eligible", F.coalesce("eligible", F.lit(False)))

    @cached_property
    def elements(self) -> DataFrame:
        e = self.prepared.where(F.col("reason").isNull() & (F.col("kind") == "ELEMENT"))
        return e.withColumn("ElementNumber", codes.parse_int(F.col("f3")).try_cast("int")) \
                .withColumnRenamed("f1", "OrderName").withColumnRenamed("f2", "PositionName")

    @cached_property
    def badge_chunks(self) -> DataFrame:
        """Start and end occupant of every chunk holding a badge."""
        return materialize(login.chain_badge_chunks(self.badges, self.order_cols))

    @cached_property
    def chunk_starts(self) -> DataFrame:
        """Starting occupant of every chunk holding a badge or an element scan."""
        quiet = login.quiet_chunk_starts(self.elements, self.badge_chunks)
        return materialize(self.badge_chunks.select(*login.CHUNK, "bucket_start")
                           .unionByName(quiet))

    @cached_property
    def badge_outcomes(self) -> DataFrame:
        """``scan_id, workplace_id, scanner, emp_id, outcome, holder_after`` + order."""
        starts = self.badge_chunks.select(*login.CHUNK, "bucket_start")
        return materialize(login.replay_badges(self.badges, starts, self.order_cols))

    @cached_property
    def element_operators(self) -> DataFrame:
        """``operators_at_elements``, written once for all that read it."""
        return materialize(self.operators_at_elements())

    def operators_at_elements(self) -> DataFrame:
        """Every element scan at a known slot with the slot's occupant then."""
        elements = self.elements.select("scan_id", "ts", *login.CHUNK, "OrderName", "PositionName",
                                        "ElementNumber")
        return login.occupants_at(elements, self.badge_outcomes, self.chunk_starts, self.order_cols)

    def stored_counts(self) -> DataFrame:
        return element_record_counts(self.activities)

    @cached_property
    def candidates(self) -> DataFrame:
        """Logged-in element scans with an integer element number, ranked per element."""
        c = self.element_operators.where(F.col("operator").isNotNull()
                                         & F.col("ElementNumber").isNotNull())
        return materialize(record_phases(c, self.stored_counts(), self.order_cols))

    @cached_property
    def element_outcomes(self) -> DataFrame:
        """``scan_id, outcome, operator`` for every element scan at a known slot."""
        e = self.element_operators
        refused = e.where(F.col("operator").isNull() | F.col("ElementNumber").isNull()).select(
            "scan_id",
            F.when(F.col("operator").isNull(), NOT_LOGGED_IN).otherwise(BAD_FORMAT).alias("outcome"),
            F.lit(None).cast("bigint").alias("operator"))
        decided = self.candidates.select(
            "scan_id", F.col("phase").alias("outcome"),
            F.when(F.col("phase").isin(START, FINISH), F.col("operator")).alias("operator"))
        return refused.unionByName(decided)

    @cached_property
    def outcomes(self) -> DataFrame:
        """``scan_id, outcome, operator`` for every distinct scan."""
        invalid = self.prepared.where(F.col("reason").isNotNull()).select(
            "scan_id", F.col("reason").alias("outcome"), F.lit(None).cast("bigint").alias("operator"))
        badges = self.badge_outcomes.select("scan_id", "outcome",
                                            F.lit(None).cast("bigint").alias("operator"))
        return invalid.unionByName(badges).unionByName(self.element_outcomes)

    @cached_property
    def accepted(self) -> DataFrame:
        """START and FINISH scans as new activity rows, with their scan time."""
        return self.candidates.where(F.col("phase").isin(START, FINISH)).select(
            "scan_id", "ts", F.col("workplace_id").alias("WorkplaceNumber"), "OrderName",
            "PositionName", "ElementNumber", F.col("operator").alias("EmpID"))
