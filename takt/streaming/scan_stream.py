"""The scan job, run continuously over arriving scan files.

Scans take effect as they arrive, those of one micro-batch in order of
``scan_id``; a scan that arrives late acts then and is never skipped.  The job is a
chain of streaming queries joined by Parquet file sinks, each with its own
checkpoint, so a stop at any point and a restart lose nothing and apply
nothing twice:

``unique``      drops redelivered copies by ``scan_id`` (state: seen ids).
``slots``       decodes and validates scans against the stored slots and staff,
                and runs each slot's login state machine; element scans get
                the slot's operator at that moment (state: one occupant per
                slot, starting from workplaces, in the table ``occupants``).
``refused``     writes the outcome of scans that never reach a slot.
``elements``    numbers accepted element scans per element key, after the stored
                activities and the scans accepted before (state: what the
                stage wrote, never expired because a finished element stays
                finished).
``activities``  appends START and FINISH scans to the activity log.
``finished``    pairs every FINISH with its element's earlier record (state: the
                first record of open elements only).
``periods``     groups the scans of each slot into active periods (state: the
                periods that a scan may still extend).
``counts``      keeps per-day outcome counts, emitting updated counts each
                micro-batch.

``finished`` holds a ``transformWithStateInPandas`` operator (which needs the
RocksDB state store).  Its groups are hash buckets of the elements, each with one
value of state, so a busy workplace spreads over all tasks and Spark's costs are
paid per bucket, not per element.  Each group's rows are sorted by ``scan_id``
inside the state function, since a group arrives in chunks.  The slot and element
stages write their micro-batches themselves: after a stop, restart them before the
stages that read them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from takt import schemas
from takt.functions import codes
from takt.operators import login
from takt.operators.joins import bounded_broadcast
from takt.operators import scans as S
from takt.operators.ranking import span_bucket
from takt.operators.slots import occupancy, utc_day

CANDIDATE = "CANDIDATE"

_SLOT_OUT = ("scan_id long, ts_us long, workplace_id long, scanner int, kind string, "
             "emp_id long, outcome string, holder_after long, operator long, "
             "OrderName string, PositionName string, ElementNumber int")
_ELEMENT_OUT = ("scan_id long, ts_us long, workplace_id long, OrderName string, "
                "PositionName string, ElementNumber int, outcome string, operator long")
_FINISHED_OUT = ("finish_scan_id long, start_scan_id long, workplace_id long, OrderName string, "
                 "PositionName string, ElementNumber int, start_us long, finish_us long")
_REFUSED_OUT = "scan_id long, ts timestamp, outcome string"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _columns(frames) -> dict:
    """The group's rows as plain lists, in ascending scan_id."""
    frames = list(frames)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    cols = {c: pdf[c].tolist() for c in pdf.columns}
    ids = cols["scan_id"]
    if any(ids[i] > ids[i + 1] for i in range(len(ids) - 1)):
        order = sorted(range(len(ids)), key=ids.__getitem__)
        cols = {c: [v[i] for i in order] for c, v in cols.items()}
    return cols


_SLOT_COLS = [c.strip().split(" ")[0] for c in _SLOT_OUT.split(",")]
_ELEMENT_COLS = [c.strip().split(" ")[0] for c in _ELEMENT_OUT.split(",")]
_FINISHED_COLS = [c.strip().split(" ")[0] for c in _FINISHED_OUT.split(",")]


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ElementState(StatefulProcessor):
    """What is known of each element of a group, packed into one value of state.

    A value for each element would cost calls to Spark for each one in a
    micro-batch, which took most of the time.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.packed = handle.getValueState("elements", "packed string")

    def load(self) -> dict:
        if not self.packed.exists():
            return {}
        elements, known = json.loads(self.packed.get()[0])
        return dict(zip(map(tuple, elements), known))

    def save(self, known: dict) -> None:
        self.packed.update((json.dumps([list(known), list(known.values())], ensure_ascii=False),))

    def close(self) -> None:
        pass


def _elements(columns) -> list[tuple]:
    return list(zip(*(list(columns[c]) for c in ("workplace_id", "OrderName", "PositionName")), map(int, columns["ElementNumber"])))


class ElementCounts(ElementState):
    """Record count of every element; the stored activities are its state at the start."""

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.save(self.load() | dict(zip(_elements(initialState.to_dict("list")), initialState["stored_count"].tolist())))

    def handleInputRows(self, key, rows, timerValues):
        c, records = _columns(rows), self.load()
        outcomes, operators = [], []
        for element, operator in zip(_elements(c), c["operator"]):
            earlier = records.get(element, 0)
            if earlier < 2:
                records[element] = earlier + 1
                outcomes.append((S.START, S.FINISH)[earlier])
                operators.append(int(operator))
            else:
                outcomes.append(S.ALREADY_FINISHED)
                operators.append(None)
        self.save(records)
        yield pd.DataFrame(c | {"outcome": outcomes, "operator": pd.array(operators, dtype="Int64")})[_ELEMENT_COLS]


class OpenElements(ElementState):
    """The first record of every element that has just one; its finish reports the element and forgets it."""

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.save(self.load() | {element: (None, ts) for element, ts in zip(
            _elements(initialState.to_dict("list")), initialState["ts_us"].tolist())})

    def handleInputRows(self, key, rows, timerValues):
        c, first, out = _columns(rows), self.load(), []
        for element, scan_id, ts, outcome in zip(_elements(c), c["scan_id"], c["ts_us"], c["outcome"]):
            if outcome == S.START:
                first[element] = (scan_id, ts)
            else:
                start_id, start = first.pop(element)
                out.append((scan_id, start_id, *element, min(start, ts), max(start, ts)))
        self.save(first)
        if out:
            # Scan ids are too large for floats, which pandas would choose where some are missing.
            found = dict(zip(_FINISHED_COLS, zip(*out)))
            yield pd.DataFrame(found | {"start_scan_id": pd.array(found["start_scan_id"], dtype="Int64")})


def invalid_outcomes(scans: DataFrame, workplaces: DataFrame) -> DataFrame:
    """``scan_id, ts, outcome`` of scans that fail before reaching a slot (stateless)."""
    d = S.decode(scans)
    d = d.withColumn("workplace_id", codes.parse_int(F.col("workplace"))) \
         .withColumn("scanner", codes.parse_scanner(F.col("scanner_text")))
    s = bounded_broadcast(S.slots(workplaces))
    j = d.join(s, (d.workplace_id == s.WorkplaceID) & (d.scanner == s.scanner), "left")
    reason = S.format_reason(j).when(F.col("WorkplaceID").isNull(), F.lit(S.UNKNOWN_SLOT))
    return j.select("scan_id", "ts", reason.alias("outcome")).where(F.col("outcome").isNotNull())


@dataclass
class ScanStreamJob:
    """Paths and inputs of one continuous scan job.

    ``source``: folder the scan files arrive in (``source_glob`` filters names);
``root``: folder for the job's sinks and checkpoints, one sub-folder each;
    ``element_buckets``: groups that open elements are spread over, part of the
    state's key and so fixed for a checkpoint's lifetime.
    """

    spark: SparkSession
    source: str
    root: str
    workplaces: DataFrame
    employees: DataFrame
    activities: DataFrame
    source_glob: str | None = None
    max_files_per_trigger: int | None = 1000
    element_buckets: int = 2048

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def _read(self, path: str, schema, glob: str | None = None,
              max_files: int | None = None, nested: bool = False) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option("recursiveFileLookup", nested)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)

    def _use_rocksdb(self) -> None:
        """Keep streaming state in RocksDB (required by the stage of finished elements); a query
        keeps the provider recorded in its checkpoint on restart."""
        if self.spark.conf.get(STATE_PROVIDER, "") != ROCKSDB:
            self.spark.conf.set(STATE_PROVIDER, ROCKSDB)
        # Counting the rows of state would look up every key once more.
        self.spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")

    def _run(self, df: DataFrame, name: str, trigger: dict | None) -> StreamingQuery:
        """Start a stage; with a continuous trigger it keeps running and its handle is the caller's."""
        q = (df.writeStream.format("parquet").outputMode("append")
             .option("path", self.path(name)).option("checkpointLocation", self.checkpoint(name))
             .trigger(**(trigger or {"availableNow": True})).start())
        if not trigger:
            q.awaitTermination()
        return q

    def _run_batches(self, df: DataFrame, name: str, write, mode: str, trigger: dict | None) -> StreamingQuery:
        """Like ``_run``, for a stage that writes each micro-batch with ``write``."""
        q = (df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", self.checkpoint(name))
             .trigger(**(trigger or {"availableNow": True})).start())
        if not trigger:
            q.awaitTermination()
        return q

    # -- stages ---------------------------------------------------------------
    def run_unique(self, trigger: dict | None = None) -> StreamingQuery:
        """Drop redelivered copies.  Source files arrive in scan order, so this
        stage may take them a bounded number per micro-batch; later stages read
        whole upstream batches, which the per-element order relies on."""
        self._use_rocksdb()
        raw = self._read(self.source, schemas.SCAN_REQUESTS, self.source_glob,
                         self.max_files_per_trigger)
        return self._run(raw.dropDuplicates(["scan_id"]), "unique", trigger)

    def run_slots(self, trigger: dict | None = None) -> StreamingQuery:
        """Log operators in and out at the slots, and give each element scan the operator at its slot then.

        A micro-batch is replayed in chunks of its slots from the occupants
        that the one before left, so a busy slot spreads over many tasks.  What
        it writes replaces what a stopped attempt at the same micro-batch left.
        """
        def decide(scans: DataFrame, batch_id: int) -> None:
            workplaces = self._workplaces_before(batch_id)
            r = S.ScanReplay(scans, workplaces, self.employees, self.activities, S.ScanOrder.of_arrivals(scans), distinct=True)
            occupancy(r.badge_outcomes, workplaces, r.order_cols).write.mode("overwrite").parquet(
                f"{self.path('occupants')}/{batch_id}")
            badges = r.badge_outcomes.withColumn("kind", F.lit("BADGE"))
            elements = r.operators_at_elements().withColumns({
                "kind": F.lit("ELEMENT"),
                "outcome": F.when(F.col("operator").isNull(), S.NOT_LOGGED_IN)
                            .when(F.col("ElementNumber").isNull(), S.BAD_FORMAT).otherwise(CANDIDATE)})
            badges.unionByName(elements, allowMissingColumns=True).withColumn("ts_us", F.unix_micros("ts")) \
                  .select(*_SLOT_COLS).write.mode("overwrite").parquet(f"{self.path('slots')}/{batch_id}")

        return self._run_batches(self._read(self.path("unique"), schemas.SCAN_REQUESTS), "slots", decide, "append", trigger)

    def _workplaces_before(self, batch_id: int) -> DataFrame:
        """Workplaces with the occupants that micro-batch ``batch_id`` of the slot stage starts with."""
        stored = self.workplaces.select("WorkplaceID", *schemas.SLOT_COLUMNS)
        if not batch_id:
            return stored
        kept = self.spark.read.parquet(f"{self.path('occupants')}/{batch_id - 1}")
        return kept.join(stored, "WorkplaceID", "left_semi").unionByName(stored.join(kept, "WorkplaceID", "left_anti"))

    def run_refused(self, trigger: dict | None = None) -> StreamingQuery:
        """Write the outcome of malformed scans and of those at unknown slots."""
        scans = self._read(self.path("unique"), schemas.SCAN_REQUESTS)
        return self._run(invalid_outcomes(scans, self.workplaces), "refused", trigger)

    def _by_element(self, rows: DataFrame):
        """Groups of the stage of finished elements: ``rows`` by hash bucket of their element."""
        return rows.withColumn("bucket", F.pmod(F.hash(*S.ELEMENT_KEY), F.lit(self.element_buckets))).groupBy("bucket")

    def run_elements(self, trigger: dict | None = None) -> StreamingQuery:
        """Decide element scans by how many records their element has.

        A micro-batch numbers its scans after the stored activities and what the
        ones before it accepted, which is the state that a restart goes on from.
        What it writes replaces what a stopped attempt at it left.
        """
        def decide(rows: DataFrame, batch_id: int) -> None:
            scans = rows.where(F.col("outcome") == CANDIDATE).drop("outcome")
            scans = scans.withColumn("bucket", span_bucket(scans, "scan_id"))
            decided = S.record_phases(scans, S.element_record_counts(self._records_before(batch_id)), ["scan_id"])
            accepted = F.col("phase").isin(S.START, S.FINISH)
            decided.withColumns({"outcome": F.col("phase"), "operator": F.when(accepted, F.col("operator"))}) \
                   .select(*_ELEMENT_COLS).write.mode("overwrite").parquet(f"{self.path('elements')}/batch_id={batch_id}")

        return self._run_batches(self._read(self.path("slots"), _SLOT_OUT, nested=True), "elements", decide, "append", trigger)

    def _records_before(self, batch_id: int) -> DataFrame:
        """Element keys of the records that micro-batch ``batch_id`` of the element stage starts with."""
        stored = self.activities.select(*S.STORED_KEY)
        if not batch_id:
            return stored
        decided = self.spark.read.schema(f"{_ELEMENT_OUT}, batch_id long").parquet(self.path("elements"))
        return stored.unionByName(decided.where((F.col("batch_id") < batch_id) & F.col("outcome").isin(S.START, S.FINISH))
                                  .withColumnRenamed("workplace_id", "WorkplaceNumber").select(*S.STORED_KEY))

    def run_finished(self, trigger: dict | None = None) -> StreamingQuery:
        """Report each element in the micro-batch that brings its finish, however old its first record is."""
        rows = self._read(self.path("elements"), _ELEMENT_OUT, nested=True)
        single = self.activities.where(F.col("ElementNumber").isNotNull()).groupBy(*S.STORED_KEY).agg(
            F.count(F.lit(1)).alias("records"), F.first(F.unix_micros("Timestamp")).alias("ts_us")).where("records = 1")
        self._use_rocksdb()
        out = self._by_element(rows.where(F.col("outcome").isin(S.START, S.FINISH))).transformWithStateInPandas(
            OpenElements(), _FINISHED_OUT, "Append", "None",
            self._by_element(single.withColumnRenamed("WorkplaceNumber", "workplace_id")))
        return self._run(out, "finished", trigger)

    def run_periods(self, trigger: dict | None = None, gap: str = "4 hours", lateness: str = "7 days") -> StreamingQuery:
        """Report the active periods of each slot once no scan within ``lateness`` can change them.

        Spark also joins sessions that only touch, so they are made a microsecond shorter than ``gap``.
        """
        self._use_rocksdb()
        d = S.decode(self._read(self.path("unique"), schemas.SCAN_REQUESTS)).where(F.col("id_fields") == 2)
        d = d.select("ts", codes.parse_int(F.col("workplace")).alias("workplace_id"),
                     codes.parse_scanner(F.col("scanner_text")).alias("scanner"))
        known = bounded_broadcast(S.slots(self.workplaces).select(F.col("WorkplaceID").alias("workplace_id"), "scanner"))
        periods = d.join(known, ["workplace_id", "scanner"]).withWatermark("ts", lateness).groupBy(
            "workplace_id", "scanner", F.session_window("ts", f"{gap} -1 microseconds")).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_scans"))
        return self._run(periods.drop("session_window"), "periods", trigger)

    def run_activities(self, trigger: dict | None = None) -> StreamingQuery:
        """Append accepted scans to the activity log, ids after the stored maximum."""
        top = self.activities.agg(F.max("ActivityID")).first()[0] or 0
        rows = self._read(self.path("elements"), _ELEMENT_OUT, nested=True)
        acc = rows.where(F.col("outcome").isin(S.START, S.FINISH)).select(
            (F.lit(top) + F.col("scan_id")).cast("bigint").alias("ActivityID"),
            F.col("workplace_id").alias("WorkplaceNumber"), "OrderName", "PositionName",
            "ElementNumber", F.timestamp_micros("ts_us").alias("Timestamp"),
            F.col("operator").alias("EmpID"), F.col("scan_id").alias("source_scan_id"))
        return self._run(acc, "activities", trigger)

    def run_counts(self, trigger: dict | None = None) -> StreamingQuery:
        """Per-day outcome counts, updated rows written per micro-batch."""
        self._use_rocksdb()
        invalid = self._read(self.path("refused"), _REFUSED_OUT).select("ts", "outcome")
        slots = self._read(self.path("slots"), _SLOT_OUT, nested=True) \
            .where(F.col("outcome") != CANDIDATE) \
            .select(F.timestamp_micros("ts_us").alias("ts"), "outcome")
        elements = self._read(self.path("elements"), _ELEMENT_OUT, nested=True) \
            .select(F.timestamp_micros("ts_us").alias("ts"), "outcome")
        counts = invalid.unionByName(slots).unionByName(elements) \
            .groupBy(utc_day(F.col("ts")).alias("day"), "outcome").agg(
                F.count(F.lit(1)).alias("n_scans"))
        path = self.path("counts")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
                 .parquet(f"{path}/batch_id={batch_id}")

        return self._run_batches(counts, "counts", write_batch, "update", trigger)

    def run_available(self) -> None:
        """Process everything that has arrived, stage by stage, then stop."""
        self.run_outcomes()
        self.run_activities()
        self.run_counts()

    def run_outcomes(self) -> None:
        """Decide every scan that has arrived, then stop."""
        self.run_unique()
        self.run_refused()
        self.run_slots()
        self.run_elements()

    # -- results --------------------------------------------------------------
    def unique_scans(self) -> DataFrame:
        """Every scan that has arrived, once."""
        return self.spark.read.parquet(self.path("unique"))

    def slot_rows(self) -> DataFrame:
        return self.spark.read.schema(_SLOT_OUT).option("recursiveFileLookup", True).parquet(self.path("slots"))

    def element_rows(self) -> DataFrame:
        return self.spark.read.schema(_ELEMENT_OUT).option("recursiveFileLookup", True).parquet(self.path("elements"))

    def outcomes(self) -> DataFrame:
        """``scan_id, outcome, operator`` of every scan decided so far."""
        invalid = self.spark.read.parquet(self.path("refused")).select(
            "scan_id", "outcome", F.lit(None).cast("bigint").alias("operator"))
        slot = self.slot_rows().where(F.col("outcome") != CANDIDATE).select(
            "scan_id", "outcome", F.lit(None).cast("bigint").alias("operator"))
        elem = self.element_rows().select("scan_id", "outcome", "operator")
        return invalid.unionByName(slot).unionByName(elem)

    def finished_elements(self) -> DataFrame:
        """Every finished element with the times of its two records and the work time between them."""
        return self.spark.read.parquet(self.path("finished")).select(
            "finish_scan_id", "start_scan_id", F.col("workplace_id").alias("WorkplaceNumber"), "OrderName", "PositionName",
            "ElementNumber", F.timestamp_micros("start_us").alias("start_ts"), F.timestamp_micros("finish_us").alias("finish_ts"),
            ((F.col("finish_us") - F.col("start_us")) / F.lit(1e6)).alias("work_s"))

    def active_periods(self) -> DataFrame:
        """Active periods of all slots: those reported, and those that a scan may still extend, from the stage's state."""
        going = self.spark.read.format("statestore").load(self.checkpoint("periods")).select("value.*")
        return self.spark.read.parquet(self.path("periods")).unionByName(going.select(
            "workplace_id", "scanner", F.col("min").alias("first_ts"), F.col("max").alias("last_ts"), F.col("count").alias("n_scans")))

    def badge_outcomes(self) -> DataFrame:
        return self.slot_rows().where(F.col("kind") == "BADGE").select(
            "scan_id", "workplace_id", "scanner", "emp_id", "outcome", "holder_after")

    def element_outcomes(self) -> DataFrame:
        refused = self.slot_rows().where(
            (F.col("kind") == "ELEMENT") & (F.col("outcome") != CANDIDATE)).select(
            "scan_id", "outcome", F.lit(None).cast("bigint").alias("operator"))
        return refused.unionByName(self.element_rows().select("scan_id", "outcome", "operator"))

    def activity_log(self, stored_path: str) -> DataFrame:
        """Stored activities (``source_scan_id`` NULL) plus the streamed appends."""
        stored = self.spark.read.parquet(stored_path)
        return stored.unionByName(self.spark.read.parquet(self.path("activities")))

    def daily_counts(self) -> DataFrame:
        """Latest count of every (day, outcome) over the emitted micro-batches."""
        rows = self.spark.read.parquet(self.path("counts"))
        return rows.groupBy("day", "outcome").agg(F.max("n_scans").alias("n_scans"))
