"""What document filters remove, alone and after one another, in every order.

Each document is reduced to the set of filters that it fails.  Documents are
counted by that set, so all orders of the filters are compared on a table of a
few rows for each part of the corpus, whatever its size.
"""

from __future__ import annotations

import string
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takt.llm.term_matrix import with_word_counts

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"

#: A few words, few different words, many capitals, symbols, and copies of an earlier text.
FILTERS = "ABCDE"


def _letters(**fails: Column) -> Column:
    """The letters of the conditions that hold, in order."""
    return F.concat(*[F.when(condition, letter).otherwise("") for letter, condition in fails.items()])


def failed_filters(docs: DataFrame, labels: DataFrame, part_column: str = "lang") -> DataFrame:
    """Documents counted by ``part``, the filters they ``failed``, and how many are ``good`` and ``toxic``.

    A null text is empty and a null part is the empty string.  A document fails
    E if its exact text also stands under a smaller id; a null id is larger
    than any other.  Rows that repeat an id count each, and fail E only if a
    smaller id has their text.  Of labels that repeat an id, any 1 counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    rows = with_word_counts(docs.select(
        F.col("doc_id").alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        (100 * capitals > MOST_CAPITALS_PERCENT * F.length(text)).alias("c"), text.rlike(SYMBOLS).alias("d")))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    alone = _letters(A=F.col("n_words") < LEAST_WORDS,
                     B=100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"), C=F.col("c"), D=F.col("d"))
    kind = ["part", "content", "alone", "good", "toxic"]
    by_id = rows.withColumn("alone", alone).join(marks, "id", "left").fillna(False, ["good", "toxic"]).groupBy("id", *kind).agg(
        F.count("*").alias("n"))
    # Copies are counted before they meet, so a text with very many copies is a few rows.
    copies = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "n")).alias("first"))
    earliest = F.min(F.struct(F.col("first.id").isNull(), "first.id")).over(Window.partitionBy("content"))["id"]
    originals = F.when(F.col("first.id").eqNullSafe(F.col("earliest")), F.col("first.n")).otherwise(0)
    by_failure = copies.withColumn("earliest", earliest).withColumn("originals", originals).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("alone").alias("failed"), F.col("originals").alias("n")),
            F.struct(F.concat("alone", F.lit("E")).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))))
    return by_failure.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def compare_orders(failed: DataFrame) -> DataFrame:
    """What each filter does at each step of every order: one row per part, order and step.

    ``kept`` documents pass this step and all before, ``removed`` ones fail
    first here, ``redundant`` ones fail here but were removed earlier, and
    ``unique_fails`` fail nothing else.  ``good_lost`` and ``toxic_lost`` are
    those of ``removed``, and ``shapley`` is what the filter removes in all
    orders together.  A corpus without documents has no parts and no rows.
    """
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = failed.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).withColumn(
        "filter", F.expr("substring(filter_order, step, 1)"))
    fails = F.contains("failed", "filter")
    gone = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') <> failed")

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    return steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"), total(~gone & fails, "toxic").alias("toxic_lost")).withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
