"""Work times per workplace over time: survival with open elements, and changes of pace.

A busy workplace may have a large share of all elements.  Ranks and running sums
are therefore taken in buckets of time or magnitude and shifted by the totals of
earlier buckets, so no task sorts a whole workplace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.activities import first_two_records
from takt.operators.ranking import chunked_row_number, chunked_running_sum, magnitude_bucket, span_bucket
from takt.session import materialize

WORKPLACE = ["WorkplaceNumber"]
#: A survival this little above a limit counts as reaching it, so rounding decides nothing.
TOLERANCE = 1e-9


def survival(activities: DataFrame) -> DataFrame:
    """Kaplan-Meier median and upper quartile of the work time per workplace.

    An element with one record is still open: its time, up to the latest record
    of the log, is only a lower bound.  Survival after a time is the product of
    the shares of elements at risk that were not finished then, taken as a
    running sum of logarithms.
    """
    last = activities.agg(F.max(F.unix_micros("Timestamp"))).first()[0]
    finish = F.unix_micros("second.ts")
    times = first_two_records(activities).select(
        *WORKPLACE, (F.coalesce(finish, F.lit(last)) - F.unix_micros("first.ts")).alias("time"),
        finish.isNotNull().cast("long").alias("finished"))
    at_time = materialize(times.groupBy(*WORKPLACE, "time").agg(
        F.sum("finished").alias("finished"), F.count("*").alias("elements")).withColumn(
        "bucket", magnitude_bucket(F.col("time"))), "element-times")
    totals = at_time.groupBy(*WORKPLACE).agg(F.sum("finished").alias("n_finished"), F.sum("elements").alias("n"))
    risk = chunked_running_sum(at_time, WORKPLACE, ["time"], "bucket", {"elements": "gone"}).join(totals, WORKPLACE)
    share = F.col("finished") / (F.col("n") - F.col("gone"))
    risk = risk.withColumn("log_kept", F.when(share < 1, F.log1p(-share)).otherwise(F.lit(float("-inf"))))
    kept = chunked_running_sum(risk, WORKPLACE, ["time"], "bucket", {"log_kept": "log_before"})
    alive = F.exp(F.col("log_before") + F.col("log_kept"))

    def reaches(limit: float):
        return F.min(F.when((F.col("finished") > 0) & (alive < limit + TOLERANCE), F.col("time") / F.lit(1e6)))

    return kept.groupBy(*WORKPLACE).agg(
        F.first("n_finished").alias("n_finished"), F.first(F.col("n") - F.col("n_finished")).alias("n_open"),
        reaches(0.5).alias("median_s"), reaches(0.25).alias("p75_s"))


def _medians(sides: DataFrame) -> DataFrame:
    """Exact median ``time`` per workplace and ``side``, in seconds; ``size`` is the number of times there."""
    ranked = chunked_row_number(sides, [*WORKPLACE, "side"], ["time", "id"], "magnitude")
    middle = F.col("rank").between(F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1)
    return ranked.where(middle).groupBy(*WORKPLACE, "side").agg((F.avg("time") / F.lit(1e6)).alias("median_s"))


def change_points(activities: DataFrame) -> DataFrame:
    """The clearest change of work times at each workplace, by Pettitt's rank test.

    The statistic of a split counts the pairs across it that rise, less those
    that fall.  Pairs on one side cancel out, so it is the running sum, in order
    of finish, of how many times of the workplace are longer than an element's
    less how many are shorter.  Workplaces with fewer than two times are left out.
    """
    records = first_two_records(activities).where("second is not null")
    finish = F.unix_micros("second.ts")
    times = records.select(
        *WORKPLACE, finish.alias("finish"), F.col("second.id").alias("id"), (finish - F.unix_micros("first.ts")).alias("time"))
    times = materialize(times.withColumn("magnitude", magnitude_bucket(F.col("time"))).withColumn(
        "period", span_bucket(times, "finish")), "work-times")
    same = times.groupBy(*WORKPLACE, "magnitude", "time").agg(F.count("*").alias("equal"))
    totals = times.groupBy(*WORKPLACE).agg(F.count("*").alias("n")).where("n > 1")
    ranks = chunked_running_sum(same, WORKPLACE, ["time"], "magnitude", {"equal": "shorter"}).join(totals, WORKPLACE)
    ranks = ranks.select(*WORKPLACE, "time", "n", (F.col("n") - F.col("equal") - 2 * F.col("shorter")).alias("balance"))
    ordered = chunked_running_sum(times.join(ranks, [*WORKPLACE, "time"]), WORKPLACE, ["finish", "id"], "period",
                                  {"balance": "u"})
    # The sum before an element belongs to the split in front of it; a workplace's first element has none.
    first = times.groupBy(*WORKPLACE).agg(F.min(F.struct("finish", "id")).alias("first"))
    place = F.struct("finish", "id")
    split = materialize(ordered.join(first, WORKPLACE).where(place > F.col("first")).groupBy(*WORKPLACE, "n").agg(
        F.min(F.struct((-F.abs("u")).alias("u"), "finish", "id")).alias("split")), "splits")
    after = place >= F.struct("split.finish", "split.id")
    sides = times.join(split, WORKPLACE).withColumn("side", F.when(after, "after").otherwise("before"))
    sizes = sides.groupBy(*WORKPLACE, "side").agg(F.count("*").alias("size"))
    medians = _medians(sides.join(sizes, [*WORKPLACE, "side"])).groupBy(*WORKPLACE).agg(
        *[F.max(F.when(F.col("side") == side, F.col("median_s"))).alias(f"median_{side}_s") for side in ("before", "after")])
    n, u = F.col("n").cast("double"), F.col("split.u").cast("double")
    return split.join(medians, WORKPLACE).select(
        *WORKPLACE, "n", F.timestamp_micros("split.finish").alias("change_ts"), "median_before_s", "median_after_s",
        F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value"))
