"""Licence phrases and notices in texts, found by diagonal voting, in DataFrame functions only.

Every run of ``WIDTH`` consecutive words of a text is hashed and joined to the
places of the same run in short templates.  A hit votes for a diagonal, its
position in the text less its place in the template: a copy puts all its votes
on one, and an edited copy on a few neighbouring ones, which are merged.  What
is left are spans, each with the share of its template that it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takt.llm.exact_dedup import lower_ascii
from takt.llm.license_templates import NOTICES, PHRASES

#: Words of a run; a template with fewer is one run of its own length.
WIDTH = 4
#: The least share of a notice's runs that a span must hold.
LEAST_SHARE = 0.6
#: Merged diagonals differ by at most one for so many runs of the template, so a phrase never merges.
RUNS_PER_SHIFT = 8

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased runs of digits, ASCII letters and characters above U+007F."""
    return F.array_remove(F.split(lower_ascii(text), _BETWEEN_WORDS), "")


def _runs(widths: list[int]) -> Column:
    """An array of (width, hash) of the runs of ``words`` that begin at position ``at``."""
    return F.array(*[F.struct(
        F.lit(w).alias("width"), F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(w)]).alias("hash"))
        for w in widths])


def template_index(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]],
                   width: int = WIDTH) -> tuple[DataFrame, list[int]]:
    """Every run of every template with its place, and the different widths of the runs."""
    named = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices]
    rows = [F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                     F.lit(phrase).alias("phrase")) for i, (text, label, phrase) in enumerate(named)]
    split = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words(F.col("text"))).withColumn(
        "width", F.least(F.size("words"), F.lit(width))).withColumn("n_runs", F.size("words") - F.col("width") + 1)
    widths = [r.width for r in split.select("width").distinct().orderBy("width").collect()]
    index = split.select("*", F.explode(F.sequence(F.lit(0), F.col("n_runs") - 1)).alias("at")).select(
        "*", F.inline(F.filter(_runs(widths), lambda r: r.width == F.col("width"))).alias("run_width", "hash"))
    return index.select(
        "template", "label", "phrase", "n_runs", F.col("at").alias("place"), "run_width", F.col("hash").alias("run_hash"),
        F.slice("words", F.col("at") + 1, F.col("width")).alias("run")), widths


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per input row: its id, ``n_words`` and ``spans``, an array sorted by position.

    A span has ``first_word`` and ``last_word`` (counted from 0), ``label``,
    ``phrase`` (true for a phrase, which stands there word for word) and
    ``share``, the part of the template that it holds; notices count from
    ``least_share`` on.  A null text is empty and has no spans.  Rows that
    repeat an id, and those without one, are scanned like any other.  Texts of
    any length are read whole.  Other columns are left out, whatever their names.
    """
    index, widths = template_index(docs.sparkSession, phrases, notices)
    texts = docs.select(F.col(id_column).alias("id"), words(F.col(text_column).cast("string")).alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "id", "words", F.size("words").alias("n_words"))
    # One position past the last word keeps texts without a hit.
    runs = texts.select("*", F.explode(F.sequence(F.lit(0), F.col("n_words"))).alias("at")).select(
        "*", F.inline(_runs(widths)))
    # The index has one row per word of the templates given.
    near = runs.join(F.broadcast(index), (F.col("hash") == F.col("run_hash")) & (F.col("width") == F.col("run_width")), "left")
    hits = near.where((F.slice("words", F.col("at") + 1, F.col("width")) == F.col("run")) | (F.col("at") == F.col("n_words"))).select(
        "row", "id", "n_words", "template", "label", "phrase", "n_runs", "place", "width", "at",
        (F.col("at") - F.col("place")).alias("diagonal")).repartition("row")

    template = ["row", "id", "n_words", "template", "label", "phrase", "n_runs"]
    votes = hits.groupBy(*template, "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max(F.col("at") + F.col("width") - 1).alias("last"))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(in_order)
    apart = F.coalesce(shift > F.floor(F.col("n_runs") / RUNS_PER_SHIFT), F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    spans = merged.groupBy(*template, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
        F.min("first").alias("first"), F.max("last").alias("last")).withColumn("share", F.col("held") / F.col("n_runs"))
    verified = F.col("template").isNotNull() & (F.col("share") >= least_share)
    found = F.struct(F.col("first").cast("long").alias("first_word"), F.col("last").cast("long").alias("last_word"),
                     "label", "phrase", "share")
    return spans.groupBy("row", "id", "n_words").agg(
        F.array_sort(F.collect_list(F.when(verified, found))).alias("spans")).select(
        F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), "spans")


def labels(spans: Column) -> Column:
    """The different labels of an array of spans, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
