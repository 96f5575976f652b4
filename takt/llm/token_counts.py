"""Exact token counts of a corpus for every context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takt.llm.tokens import encoded_slices

_BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """(tokens, documents): how many documents have each encoded length.  A null text has length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, offsets in encoded_slices(batch.column(0), tokenizer_file):
                lengths, documents = np.unique(np.diff(offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents)], ["tokens", "documents"])

    return (docs.select(F.col(text_column).cast("string").alias("text"))
            .mapInArrow(count, "tokens long, documents long")
            .groupBy("tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in a histogram means as a context limit, by suffix sums.

    For a limit of ``tokens``: ``documents`` have exactly that length,
    ``documents_over`` are longer, ``truncated_tokens`` are left when every
    document is cut to the limit, ``lost_tokens`` are cut off, ``whole_tokens``
    lie in documents that fit, and ``quantile`` is the share of documents that
    fit.  Limits between two rows follow from the lower row: each longer
    document adds one token per step.  An empty histogram gives no rows.

    Sums run within blocks of lengths first, so no task sorts the whole histogram.
    """
    rows = histogram.select("tokens", "documents", (F.col("tokens") * F.col("documents")).alias("sum"),
                            F.floor(F.col("tokens") / _BLOCK).alias("block"))
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("sum").alias("s")).select(
        "block", F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("s").over(later_blocks), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"), F.sum("s").over(everything).alias("all_tokens"))
    later = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = rows.join(blocks, "block").select(
        "tokens", "documents", "all_documents", "all_tokens",
        (F.coalesce(F.sum("documents").over(later), F.lit(0)) + F.col("later_documents")).alias("documents_over"),
        (F.coalesce(F.sum("sum").over(later), F.lit(0)) + F.col("later_tokens")).alias("tokens_over"))
    truncated = F.col("all_tokens") - F.col("tokens_over") + F.col("tokens") * F.col("documents_over")
    return over.select(
        "tokens", "documents", "documents_over", truncated.alias("truncated_tokens"),
        (F.col("all_tokens") - truncated).alias("lost_tokens"),
        (F.col("all_tokens") - F.col("tokens_over")).alias("whole_tokens"),
        (1 - F.col("documents_over") / F.nullif("all_documents", F.lit(0))).alias("quantile"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limits`` for chosen limits, whether or not a document has that length.

    Each different limit gives one row.  Without any documents all counts are 0 and ``quantile`` is null.
    """
    asked = histogram.sparkSession.createDataFrame([(limit, 0) for limit in set(limits)], "tokens long, documents long")
    lengths = histogram.select("tokens", "documents").union(asked).groupBy("tokens").agg(F.sum("documents").alias("documents"))
    return context_limits(lengths).where(F.col("tokens").isin(limits))
