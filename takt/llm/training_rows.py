"""A bounded, repeatable sample of labelled documents for training, and the held-out rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takt.operators.joins import bounded_broadcast
from takt.session import materialize

HELD_OUT_FOLDS = 5


def held_out(id_column: Column) -> Column:
    """True for the fifth of the ids that training never sees.  A null id counts as held out."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(HELD_OUT_FOLDS)) == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents that aren't held out, chosen by a hash of their id.

    Null labels are left out.  The sample takes part in no other result than the model.
    """
    chosen = materialize(
        labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
        .select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label"))
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most), "training-ids")
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        bounded_broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label", "id")
