"""The three-record gate against a scan-by-scan count of each element's records."""

from __future__ import annotations

from collections import Counter

from takt.plans import scans
from takt.sources.tables import read_table


def test_cnc_workplaces_record_the_program_first(spark, odd):
    cnc = {r.WorkplaceID for r in read_table(spark, odd, "workplace_machines").collect() if r.MachineType == "CNC"}
    records = Counter((r.WorkplaceNumber, r.OrderName, r.PositionName, r.ElementNumber) for r in scans.activities(spark, odd).collect())
    want = {}
    made = scans.replay(spark, odd).element_operators.where("operator is not null and ElementNumber is not null")
    for r in sorted(made.collect(), key=lambda r: (r.ts, r.scan_id)):
        element = (r.workplace_id, r.OrderName, r.PositionName, r.ElementNumber)
        phases = ["LOAD_PROGRAM", "START", "FINISH"] if r.workplace_id in cnc else ["START", "FINISH"]
        done = records[element] >= len(phases)
        want[r.scan_id] = (r.workplace_id, r.workplace_id in cnc, "ALREADY_FINISHED" if done else phases[records[element]],
                           None if done else r.operator)
        records[element] += 1
    found = scans.cnc_three_phase_activity(spark, odd).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(want)
    assert {"LOAD_PROGRAM", "START", "FINISH"} <= {r.outcome for r in found}
