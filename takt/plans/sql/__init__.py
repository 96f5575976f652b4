"""Reference SQL for the jobs, one file per job, named for what it computes.

Each file is a DuckDB query over the stored tables registered as views under
their table names.  The tests run them next to the Spark jobs: the SQL counts
working days day by day and replays nothing, so it shares no algorithm with
the jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
