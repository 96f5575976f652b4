"""Exact duplicates found by progressive refinement, in DataFrame functions only.

Texts are equal when they are identical after lower-casing A-Z.  Rows are
grouped by length, then by a hash of their first characters, and only rows that
still share a group have their full content hashed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takt.operators.joins import bounded_broadcast
from takt.session import materialize

PREFIX_CHARACTERS = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The row with the largest id of a group of equal texts stays; a null id is
    smaller than any other.  Of rows that repeat the largest id, all are marked
    kept.  The hash of a text that no other can equal is null unless
    ``hash_all`` asks for it.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).alias("bytes"))
    prefix = F.xxhash64(lower_ascii(F.substring("text", 1, PREFIX_CHARACTERS))).alias("prefix")
    lengths = materialize(rows.groupBy("bytes").count().where("count > 1").select("bytes"), "text-lengths")
    shared = materialize(
        rows.join(bounded_broadcast(lengths), "bytes", "left_semi").select("bytes", prefix)
        .groupBy("bytes", "prefix").count().where("count > 1").select("bytes", "prefix", F.lit(True).alias("shared")),
        "text-prefixes")
    digest = F.sha2(lower_ascii(F.col("text")), 256)
    hashed = materialize(
        rows.withColumn("prefix", prefix).join(bounded_broadcast(shared), ["bytes", "prefix"], "left").select(
            "id", "bytes", "shared", (digest if hash_all else F.when(F.col("shared"), digest)).alias("text_sha256")),
        "text-hashes")
    groups = materialize(hashed.where("shared").groupBy("bytes", "text_sha256").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "copies")
    result = hashed.join(bounded_broadcast(groups), ["bytes", "text_sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return result.select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
