"""A sparse document-term matrix of a whole corpus, built in shards.

The dictionary holds every different word of the corpus once and gives it a
column.  Each task then builds the rows of its documents as shards in compressed
sparse row form, so no matrix is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.words import SPACED, run_bounds, run_hashes, text_bytes, text_slices
from takt.operators.joins import bounded_broadcast
from takt.session import materialize

#: Words that share a 63-bit hash get columns of their own.  Ten billion words have about five such pairs.
MOST_SHARED = 100_000


class Shard(NamedTuple):
    """Some rows of the matrix: row i has the columns ``columns[ends[i]:ends[i + 1]]``, with ``counts`` beside them."""

    ends: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        """The number of words of each document."""
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.ends])

    def row_lengths(self) -> np.ndarray:
        """The number of different words of each document."""
        return np.diff(self.ends)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, as they are written, and the n + 1 offsets of each text's words."""
    data, offsets = text_bytes(texts)
    inside = SPACED[data]
    starts, ends = run_bounds(inside, offsets)
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def _hashes(words: pa.Array, bits: int) -> np.ndarray:
    data, offsets = text_bytes(words)
    return (run_hashes(data, offsets[:-1], offsets[1:]) >> np.uint64(64 - bits)).view(np.int64)


def dictionary(docs: DataFrame, text_column: str = "text", bits: int = 63) -> DataFrame:
    """Every different ``word`` of the corpus with its ``hash`` of so many bits, written as a table."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(0)):
                found = _words(batch.column(0).slice(first, last - first))[0].dictionary
                yield pa.RecordBatch.from_arrays([found.cast(pa.string()), pa.array(_hashes(found, bits))], ["word", "hash"])

    texts = small_batches(docs).select(F.col(text_column).cast("string").alias("text"))
    return materialize(texts.mapInArrow(distinct, "word string, hash long").distinct(), "dictionary")


def shared_hashes(words: DataFrame) -> dict[str, int]:
    """A negative number for each word of a dictionary whose hash another word has too; few do."""
    shared = words.groupBy("hash").count().where("count > 1").select("hash")
    found = words.join(bounded_broadcast(shared), "hash", "left_semi").select("word").orderBy("word").limit(MOST_SHARED + 1).collect()
    if len(found) > MOST_SHARED:
        raise ValueError("too many words share a hash; use more bits")
    return {r.word: -1 - i for i, r in enumerate(found)}


def shard(texts: pa.Array, shared: dict[str, int], bits: int = 63) -> Shard:
    """The rows of some texts.  A word's column is its hash, or its number if it shares that hash."""
    encoded, ends = _words(texts)
    columns = _hashes(encoded.dictionary, bits)
    if shared:
        words = encoded.dictionary.to_pylist()
        columns = np.array([shared.get(w, c) for w, c in zip(words, columns.tolist())], dtype=np.int64)
    width = max(len(columns), 1)
    rows = np.repeat(np.arange(len(texts)), np.diff(ends))
    cells, counts = np.unique(rows * width + encoded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    return Shard(np.searchsorted(cells, np.arange(len(texts) + 1) * width), columns[cells % width], counts)


def with_word_counts(docs: DataFrame, text_column: str = "text", bits: int = 63) -> DataFrame:
    """The other columns of ``docs`` with ``n_words`` and ``n_distinct``, read from the document-term matrix."""
    shared = shared_hashes(dictionary(docs, text_column, bits))
    others = [c for c in docs.columns if c != text_column]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(0)):
                part = batch.slice(first, last - first)
                rows = shard(part.column(0), shared, bits)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(rows.row_sums(), pa.int64()), pa.array(rows.row_lengths(), pa.int64())],
                    [*others, "n_words", "n_distinct"])

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return small_batches(docs).select(F.col(text_column).cast("string"), *others).mapInArrow(
        counted, ", ".join([*types, "n_words long", "n_distinct long"]))
