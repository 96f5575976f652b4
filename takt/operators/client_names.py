"""Client names within two typing errors of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.orders import client_key
from takt.session import materialize

MOST_EDITS = 2


def _with_deletions(names: DataFrame) -> DataFrame:
    """Each name with a hash of it without any one or two characters, and of the whole."""
    # Characters i and j are left out; 0 stands for none.
    pairs = names.withColumn("i", F.explode(F.sequence(F.lit(0), F.length("name")))).withColumn(
        "j", F.explode(F.sequence("i", F.length("name")))).where("j > i or j = 0")
    rest = F.expr("concat(substring(name, 1, i - 1), substring(name, i + 1, j - i - 1), substring(name, j + 1))")
    return pairs.select("name", "n", F.xxhash64(rest).alias("rest")).distinct()


def name_variants(orders: DataFrame) -> DataFrame:
    """Pairs of names that one or two inserted, deleted or replaced characters turn into one another.

    Two such names become equal when the changed characters are left out of
    both, so only names that share a shortened form are compared.  The name with
    more orders comes first.
    """
    names = materialize(orders.groupBy(client_key(F.col("Client")).alias("name")).agg(
        F.count("*").alias("n")).where("name <> ''"), "client-names")
    shortened = _with_deletions(names)
    a, b = shortened, shortened.select(F.col("name").alias("other"), F.col("n").alias("other_n"), "rest")
    distance = F.levenshtein("name", "other")
    before = (F.col("n") > F.col("other_n")) | (F.col("n") == F.col("other_n")) & (F.col("name") < F.col("other"))
    return a.join(b, "rest").where(before).select("name", "other", "n", "other_n").distinct().withColumn(
        "distance", distance).where(F.col("distance") <= MOST_EDITS).select(
        F.col("name").alias("client_a"), F.col("other").alias("client_b"), "distance",
        F.col("n").alias("orders_a"), F.col("other_n").alias("orders_b"))
