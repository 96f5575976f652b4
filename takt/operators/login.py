"""The login state machine of scanner slots, replayed in parallel.

Each slot ``(workplace, scanner)`` holds one occupant or is free.  A badge scan
of employee ``e`` on a free slot logs ``e`` in if ``e`` may log in, else it is
denied; on a held slot it is a bad format when ``e`` is not an integer, a logout
when ``e`` is the holder, and otherwise refused as occupied.

Whether a badge has any effect depends on every earlier badge of its slot, so
the replay is a fold.  To keep a busy slot from becoming one task, the fold is
split into *chunks* (a slot and a time or arrival bucket) and run in three
passes:

1. each chunk computes its transition summary: the occupant at its end for
   each occupant it could start with (free, or an employee badged in it;
   any other holder passes through unchanged);
2. each slot chains its badge chunks' summaries in order, from the stored
   occupant, giving their starting and ending occupants; this pass touches
   summaries only.  Chunks without badges start with the end occupant of the
   latest earlier badge chunk (a JVM window over one row per chunk);
3. each chunk replays its badges from that occupant, giving every badge its
   outcome and the occupant after it.

A chunk's summary is computed in one backward pass: ``after_free[p]``, the end
occupant when the slot is free just before badge ``p``, is ``after_free[p + 1]``
unless ``p`` logs its employee in, and then the end occupant after that
employee's next badge (the logout) or the employee itself if none follows.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FREE = -1        # occupant code of a free slot inside the replay
NO_EMPLOYEE = -(1 << 63)  # badge whose employee field is not an integer
FIRST = -(1 << 63)  # scan id and time that sort before those of all scans

LOGIN, LOGIN_DENIED, LOGOUT, OCCUPIED, BAD_FORMAT = (
    "LOGIN", "LOGIN_DENIED", "LOGOUT", "OCCUPIED", "BAD_FORMAT")

SLOT = ["workplace_id", "scanner"]
CHUNK = SLOT + ["bucket"]

_SUMMARY_SCHEMA = ("workplace_id long, scanner int, bucket long, initial long, "
                   "start_state long, end_state long")
_CHAIN_SCHEMA = "workplace_id long, scanner int, bucket long, bucket_start long, bucket_end long"
_CHAIN_COLUMNS = [*CHUNK, "bucket_start", "bucket_end"]
_REPLAY_SCHEMA = ("scan_id long, workplace_id long, scanner int, bucket long, emp_id long, "
                  "outcome string, holder_after long")


def _employee_code():
    """The badge's employee without NULLs, which would turn the ids into floats in pandas."""
    return F.coalesce("emp_id", F.lit(NO_EMPLOYEE)).alias("emp_id")


def occupant_code(occupant):
    """Stored occupant (0 or NULL when free) to replay code."""
    return F.when(occupant.isNull() | (occupant == 0), F.lit(FREE)).otherwise(occupant)


def _sorted_groups(df: DataFrame, keys: list[str], order_cols: list[str], run, schema: str,
                   ) -> DataFrame:
    """Apply ``run(columns, lo, hi) -> dict of output lists`` to every group of ``keys``.

    Rows are hash-partitioned by ``keys`` and sorted inside each partition, so
    one ``mapInPandas`` pass streams through the groups of a partition in order;
    a group split across Arrow batches is stitched back together.  ``columns``
    maps each input column to a plain list; ``lo:hi`` are the group's rows.
    """
    parted = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)
    out_cols = [c.strip().split(" ")[0] for c in schema.split(",")]

    def per_partition(batches):
        pending = None
        out = {c: [] for c in out_cols}

        def emit(columns, lo, hi):
            for c, values in run(columns, lo, hi).items():
                out[c].extend(values)

        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if not len(batch):
                continue
            k = batch[keys].to_numpy()
            cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
            bounds = np.r_[0, cuts, len(batch)].tolist()
            columns = _as_lists(batch)
            for i in range(len(bounds) - 2):
                emit(columns, bounds[i], bounds[i + 1])
            pending = batch.iloc[bounds[-2]:].reset_index(drop=True)
            if len(out[out_cols[0]]) >= 50_000:
                yield _frame(out, schema)
                out = {c: [] for c in out_cols}
        if pending is not None and len(pending):
            emit(_as_lists(pending), 0, len(pending))
        if len(out[out_cols[0]]):
            yield _frame(out, schema)

    return parted.mapInPandas(per_partition, schema)


def _as_lists(batch: pd.DataFrame) -> dict:
    cols = {}
    for c in batch.columns:
        if c == "eligible":
            cols[c] = batch[c].fillna(False).astype(bool).tolist()
        else:
            cols[c] = batch[c].tolist()
    return cols


def _frame(out: dict, schema: str) -> pd.DataFrame:
    data = {}
    for part in schema.split(","):
        name, kind = part.strip().split(" ")
        if kind == "long":
            data[name] = pd.array(out[name], dtype="Int64")
        elif kind == "int":
            data[name] = pd.array(out[name], dtype="Int32")
        else:
            data[name] = out[name]
    return pd.DataFrame(data)


def _repeat(columns: dict, lo: int, names: list[str], n: int) -> dict:
    return {c: [int(columns[c][lo])] * n for c in names}


def _summarize(columns: dict, lo: int, hi: int) -> dict:
    """Transition summary of one chunk (see the module docstring)."""
    emp, eligible = columns["emp_id"][lo:hi], columns["eligible"][lo:hi]
    m = hi - lo
    after_free = [FREE] * (m + 1)
    next_pos: dict[int, int] = {}
    for p in range(m - 1, -1, -1):
        e = emp[p]
        if eligible[p]:
            n = next_pos.get(e)
            after_free[p] = e if n is None else after_free[n + 1]
        else:
            after_free[p] = after_free[p + 1]
        if e != NO_EMPLOYEE:
            next_pos[e] = p
    starts = [FREE] + list(next_pos.keys())
    ends = [after_free[0]] + [after_free[p + 1] for p in next_pos.values()]
    out = _repeat(columns, lo, [*CHUNK, "initial"], len(starts))
    out["start_state"] = starts
    out["end_state"] = ends
    return out


def _chain(batches):
    """Start and end occupant of each badge chunk, slot after slot in order.

    Only the current chunk and occupant are kept, so a slot may have any number
    of chunks.
    """
    slot = chunk = state = end = None
    for batch in batches:
        out = []
        columns = [batch[c].tolist() for c in [*CHUNK, "initial", "start_state", "end_state"]]
        for workplace, scanner, bucket, initial, start, after in zip(*columns):
            if chunk != (workplace, scanner, bucket):
                if chunk is not None:
                    out.append((*chunk, state, end))
                state = end if slot == (workplace, scanner) else initial
                slot, chunk, end = (workplace, scanner), (workplace, scanner, bucket), state
            if start == state:
                end = after
        yield pd.DataFrame(out, columns=_CHAIN_COLUMNS)
    if chunk is not None:
        yield pd.DataFrame([(*chunk, state, end)], columns=_CHAIN_COLUMNS)


def badge_step(state: int, emp: int, eligible: bool) -> tuple[str, int]:
    """One badge scan on a slot: its outcome and the slot's next occupant code."""
    if state == FREE:
        return (LOGIN, emp) if eligible else (LOGIN_DENIED, state)
    if emp == NO_EMPLOYEE:
        return BAD_FORMAT, state
    if emp == state:
        return LOGOUT, FREE
    return OCCUPIED, state


def _replay(columns: dict, lo: int, hi: int, carried: list[str]) -> dict:
    """Outcome and occupant after each badge of one chunk, beside its ``carried`` columns.

    The chunk's first row is no badge; its employee is the occupant at the start.
    """
    state = int(columns["emp_id"][lo])
    lo += 1
    outcomes, holders = [], []
    for e, ok in zip(columns["emp_id"][lo:hi], columns["eligible"][lo:hi]):
        outcome, state = badge_step(state, e, ok)
        outcomes.append(outcome)
        holders.append(None if state == FREE else state)
    return {c: columns[c][lo:hi] for c in carried} | {"outcome": outcomes, "holder_after": holders}


def chain_badge_chunks(badges: DataFrame, order_cols: list[str]) -> DataFrame:
    """Start and end occupant of every chunk holding a badge.

    ``badges``: ``workplace_id, scanner, bucket, initial, scan_id, emp_id,
    eligible`` plus the order columns.  Chunk summaries are chained per slot
    in Python; the chain sees summaries only, never the scans.
    """
    cols = list(dict.fromkeys([*CHUNK, "initial", "scan_id", "eligible", *order_cols]))
    summaries = _sorted_groups(badges.select(*cols, _employee_code()), CHUNK, order_cols, _summarize,
                               _SUMMARY_SCHEMA)
    return summaries.repartition(*SLOT).sortWithinPartitions(*CHUNK, "start_state").mapInPandas(
        _chain, _CHAIN_SCHEMA)


def quiet_chunk_starts(others: DataFrame, chained: DataFrame) -> DataFrame:
    """Starting occupant of chunks of ``others`` that hold no badge.

    Such a chunk starts with the end occupant of the slot's latest earlier
    badge chunk, or the stored occupant: a JVM window over one row per chunk.
    """
    quiet = others.select(*CHUNK, "initial").distinct().join(
        chained.select(*CHUNK), CHUNK, "left_anti")
    rows = quiet.select(*CHUNK, "initial", F.lit(None).cast("long").alias("bucket_end")) \
        .unionByName(chained.select(*CHUNK, F.lit(None).cast("long").alias("initial"),
                                    "bucket_end"))
    earlier = Window.partitionBy(*SLOT).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prior_end", F.last("bucket_end", ignorenulls=True).over(earlier))
    return rows.where(F.col("bucket_end").isNull()).select(
        *CHUNK, F.coalesce("_prior_end", "initial").alias("bucket_start"))


def replay_badges(badges: DataFrame, starts: DataFrame, order_cols: list[str]) -> DataFrame:
    """Every badge with its outcome and the slot's occupant after it.

    Returns ``scan_id``, the chunk, ``emp_id``, the order columns, ``outcome``
    and ``holder_after``.  Order columns besides ``scan_id`` are timestamps.
    """
    times = [c for c in order_cols if c != "scan_id"]
    carried = ["scan_id", *CHUNK, "emp_id", *times]
    # Joined instead, the starts of many chunks would be held in memory by every task.
    first = F.lit(FIRST)
    rows = badges.select("scan_id", *CHUNK, _employee_code(), "eligible", *[F.unix_micros(c).alias(c) for c in times]).unionByName(
        starts.select(first.alias("scan_id"), *CHUNK, F.col("bucket_start").alias("emp_id"), F.lit(False).alias("eligible"),
                      *[first.alias(c) for c in times])).where(F.col("bucket").isNotNull())
    found = _sorted_groups(rows, CHUNK, order_cols, functools.partial(_replay, carried=carried),
                           _REPLAY_SCHEMA + "".join(f", {c} long" for c in times))
    return found.withColumns({"emp_id": F.nullif("emp_id", F.lit(NO_EMPLOYEE)),
                              **{c: F.timestamp_micros(c) for c in times}})


def occupants_at(scans: DataFrame, badge_results: DataFrame, starts: DataFrame,
                 order_cols: list[str]) -> DataFrame:
    """``scans`` with ``operator``, the occupant of the slot just before each (NULL when free).

    An as-of lookup: within each chunk, the occupant after the last earlier
    badge, else the chunk's starting occupant, which stands before all badges.
    Runs as a JVM window partitioned by chunk, through which the scans carry
    their columns.
    """
    keys = list(dict.fromkeys([*CHUNK, *order_cols, "scan_id"]))
    events = badge_results.select(*keys, F.coalesce("holder_after", F.lit(FREE)).alias("_holder"))
    # Rows without a scan sort first.
    events = events.unionByName(starts.select(*CHUNK, F.col("bucket_start").alias("_holder")), allowMissingColumns=True)
    probes = scans.withColumn("_probe", F.lit(True))
    w = (Window.partitionBy(*CHUNK).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = events.unionByName(probes, allowMissingColumns=True).where(F.col("bucket").isNotNull()).withColumn(
        "_last", F.last("_holder", ignorenulls=True).over(w))
    return both.where("_probe").select(
        *scans.columns, F.when(F.col("_last") != FREE, F.col("_last")).alias("operator"))
