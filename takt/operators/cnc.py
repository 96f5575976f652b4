"""The element gate of workplaces with CNC machines, where loading the program is recorded too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.joins import bounded_broadcast
from takt.operators.scans import ALREADY_FINISHED, FINISH, START, ScanReplay

LOAD_PROGRAM = "LOAD_PROGRAM"


def three_phase_gate(replay: ScanReplay, machines: DataFrame) -> DataFrame:
    """``scan_id, workplace_id, cnc, outcome, operator`` of every element scan that a logged-in operator made properly.

    At a workplace with a CNC machine an element's records are LOAD_PROGRAM,
    START and FINISH; elsewhere START and FINISH.  Later scans change nothing
    and have no ``operator``.  A workplace missing from ``machines``, or
    without a machine type, is not CNC.
    """
    cnc = machines.where("MachineType = 'CNC'").select(
        F.col("WorkplaceID").cast("bigint").alias("workplace_id"), F.lit(True).alias("cnc")).distinct()
    scans = replay.candidates.join(bounded_broadcast(cnc), "workplace_id", "left").withColumn(
        "cnc", F.coalesce("cnc", F.lit(False)))
    # Elsewhere the first record is already the second phase.
    phase = F.col("stored_count") + F.col("rank") + F.when(F.col("cnc"), 0).otherwise(1)
    outcome = F.when(phase == 1, LOAD_PROGRAM).when(phase == 2, START).when(phase == 3, FINISH).otherwise(ALREADY_FINISHED)
    return scans.select("scan_id", "workplace_id", "cnc", outcome.alias("outcome"),
                        F.when(phase <= 3, F.col("operator")).alias("operator"))
