"""Training sequences without padding: documents cut into pieces of power-of-two length.

A document of 1,300 tokens becomes pieces of 1024, 256, 16 and 4 tokens.  Every
piece is a sequence of its own, so no sequence crosses documents and none is
padded; a trainer takes its batches from one length bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.tokens import encoded_slices


def piece_bounds(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length) of the pieces of documents with these token counts, in order.

    ``longest`` is a power of two; lengths add up whole pieces of it and the
    binary digits of the rest, largest first.
    """
    whole = lengths // longest
    documents = [np.repeat(np.arange(len(lengths)), whole)]
    ends = np.cumsum(whole)
    starts = [(np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - whole, whole)) * longest]
    sizes = [np.full(len(starts[0]), longest)]
    size = longest // 2
    while size:
        has = np.flatnonzero(lengths & size)
        documents.append(has)
        starts.append(lengths[has] // (2 * size) * (2 * size))
        sizes.append(np.full(len(has), size))
        size //= 2
    documents, starts, sizes = map(np.concatenate, (documents, starts, sizes))
    order = np.lexsort((starts, documents))
    return documents[order], starts[order], sizes[order]


def _with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after the ids of every document."""
    ends = offsets[1:] + np.arange(1, len(offsets))
    out = np.zeros(len(ids) + len(ends), dtype="<u4")
    text = np.ones(len(out), dtype=bool)
    text[ends - 1] = False
    out[text] = ids
    out[ends - 1] = end_id
    return out, np.concatenate([[0], ends])


def pack(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every document into sequences of power-of-two length, at most ``longest`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned
    32-bit ids), ``sequence_id`` and ``offset``.  ``end_id`` closes every
    document, so a null or empty text gives one piece of one token.  Ids may be
    null or repeated: every input row is cut on its own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, offsets in encoded_slices(batch.column(1), tokenizer_file):
                ids, offsets = _with_end(ids, offsets, end_id)
                tokens = np.diff(offsets)
                documents, starts, sizes = piece_bounds(tokens, longest)
                # The pieces, in order, are the whole id buffer.
                ends = np.concatenate([[0], np.cumsum(sizes)]) * 4
                pieces = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first).take(pa.array(documents)), pa.array(starts),
                    pa.array(sizes), pa.array(tokens[documents]), pieces,
                ], ["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = small_batches(rows).mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, "
                                  "doc_tokens long, ids binary")
    return pieces.select(F.col("id").alias(id_column), "start", "length", "doc_tokens", "ids",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences under one folder per length, the buckets a trainer draws batches from."""
    pieces.write.partitionBy("length").parquet(path)
