"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it is proven to hold at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows.

    When the size is not known from the plan's parameters, it is counted, which
    Spark combines within each task first.  Larger sides are left to Spark's sort-merge
    or shuffled hash join (and AQE's runtime re-planning).
    """
    n = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if n <= limit else df
