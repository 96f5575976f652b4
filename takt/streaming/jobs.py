"""Continuous scan jobs over a folder of stored tables.

Each job streams the scan file of the folder through the whole chain (until
every arrived scan is processed) and returns one of its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takt import schemas
from takt.operators import corrections
from takt.operators.scans import ScanReplay
from takt.operators.slots import start_log
from takt.session import materialize, scratch_folder
from takt.sources.snapshots import conform
from takt.sources.tables import read_table, table_path
from takt.streaming.scan_stream import ScanStreamJob


def job(spark: SparkSession, folder: str) -> ScanStreamJob:
    return ScanStreamJob(
        # The pattern matches the table whether it is one file or a folder of part files.
        spark=spark, source=table_path(folder, "scan_requests")[:-1] + "[t]", root=scratch_folder(spark, "scan-stream"),
        workplaces=conform(read_table(spark, folder, "workplaces"), schemas.WORKPLACES),
        employees=read_table(spark, folder, "employees_raw"),
        activities=conform(read_table(spark, folder, "activities"), schemas.ACTIVITIES))


def scan_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every scan, decided in arrival order by the continuous job."""
    j = job(spark, folder)
    j.run_outcomes()
    return j.outcomes()


def login_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Badge outcomes of the continuous job's slot stage."""
    j = job(spark, folder)
    j.run_unique()
    j.run_slots()
    return j.badge_outcomes()


def element_gate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Element decisions of the continuous job."""
    j = job(spark, folder)
    j.run_unique()
    j.run_slots()
    j.run_elements()
    return j.element_outcomes()


def activities_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log after the continuous job appended its accepted scans."""
    j = job(spark, folder)
    stored = j.path("stored-activities")
    start_log(j.activities, stored)
    j.run_unique()
    j.run_slots()
    j.run_elements()
    j.run_activities()
    return j.activity_log(stored)


def scan_outcome_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day outcome counts kept by the continuous job."""
    j = job(spark, folder)
    j.run_available()
    return j.daily_counts()


def start_finish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every finished element with its work time, reported by the batch that brought its finish."""
    j = job(spark, folder)
    j.run_unique()
    j.run_slots()
    j.run_elements()
    j.run_finished()
    return j.finished_elements()


def scan_idle_gaps_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each scanner's active periods, divided by four hours or more without a scan."""
    j = job(spark, folder)
    j.run_unique()
    j.run_periods()
    return j.active_periods()


def stream_replay_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Scans that the continuous job decided otherwise than their true order does; writes the corrected activity log."""
    j = job(spark, folder)
    log = activities_after(j)
    replay = ScanReplay(j.unique_scans(), j.workplaces, j.employees, j.activities, distinct=True)
    found = materialize(corrections.differences(j.outcomes(), replay.outcomes), "corrections")
    corrections.corrected_log(log, found, replay.accepted).write.parquet(j.path("corrected-activities"))
    return found


def activities_after(j: ScanStreamJob) -> DataFrame:
    """Decide every scan that has arrived and return the activity log with the accepted ones."""
    stored = j.path("stored-activities")
    start_log(j.activities, stored)
    j.run_outcomes()
    j.run_activities()
    return j.activity_log(stored)
