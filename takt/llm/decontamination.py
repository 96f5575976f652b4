"""Benchmark texts found in a corpus through a distributed positional inverted index.

``build_index`` stores, for every two megabytes of documents, the positions of
each term (a posting list).  ``find_phrases`` looks phrases up in every part of
that index: it starts with a phrase's rarest term, shifts its positions to where
the phrase would begin, and keeps the beginnings that the posting lists of the
next rarest terms confirm.  Parts are independent, so a common passage or a long
document never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.words import ALNUM, run_bounds, text_slices, word_hashes
from takt.operators.joins import bounded_broadcast
from takt.session import materialize

#: Distinct phrases looked up together; their terms, at most 8 bytes each, are broadcast.
PHRASES_AT_ONCE = 200_000
#: Bytes of text that one row of the index covers.
PART_BYTES = 2 << 20
#: Beginnings checked together, which bounds a task's memory.
_BEGINNINGS_AT_ONCE = 1 << 20

_INDEX = ("ids array<{id}>, word_starts array<int>, terms array<long>, term_starts array<int>, positions array<int>")


def _lists(values: np.ndarray | pa.Array) -> pa.Array:
    """One row that holds all the values as its list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the positional index of whole texts and return it; a row covers about 2 MB of documents.

    ``terms`` are the hashes of the distinct words, ascending; the positions of
    term i are ``positions[term_starts[i]:term_starts[i + 1]]``, counted over the
    row's documents one after another, of which document d begins at
    ``word_starts[d]``.  A null text has no words.
    """
    def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``word_hashes``, a small slice at a time: hashing takes many times the memory of its result."""
        words, starts = [], [np.zeros(1, np.int64)]
        for first, last in text_slices(texts):
            found, ends = word_hashes(texts.slice(first, last - first), ALNUM)
            words.append(found)
            starts.append(starts[-1][-1] + ends[1:])
        return np.concatenate(words).view(np.int64), np.concatenate(starts)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1), PART_BYTES):
                words, starts = hashed(batch.column(1).slice(first, last - first))
                positions = np.argsort(words, kind="stable").astype(np.int32)
                ordered = words[positions]
                term_starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(words) else []
                yield pa.RecordBatch.from_arrays([
                    _lists(batch.column(0).slice(first, last - first)), _lists(starts.astype(np.int32)),
                    _lists(ordered[term_starts] if len(words) else ordered),
                    _lists(np.append(term_starts, len(words)).astype(np.int32)), _lists(positions),
                ], ["ids", "word_starts", "terms", "term_starts", "positions"])

    rows = small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    index = rows.mapInArrow(postings, _INDEX.format(id=rows.schema["id"].dataType.simpleString()))
    return materialize(index.withColumn("part", F.monotonically_increasing_id()), "positional-index")


def phrases(items: DataFrame, width: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(item, terms): every ``width`` consecutive words of each item; a shorter item is one phrase."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column(1), ALNUM)
            words = words.view(np.int64)
            found = [(row, words[at:min(at + width, end)])
                     for row, (start, end) in enumerate(zip(starts[:-1], starts[1:]))
                     for at in range(start, max(end - width, start) + 1) if end > start]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([row for row, _ in found], pa.int64())),
                pa.array([terms for _, terms in found], pa.list_(pa.int64()))], ["item", "terms"])

    return (items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(windows, "item string, terms array<long>").distinct())


class _Part:
    """One row of the index, for lookups."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.word_starts, self.terms, self.term_starts = row["word_starts"].astype(np.int64), row["terms"], row["term_starts"]
        self.positions, self.size = row["positions"], len(row["positions"]) + 1
        ranks = np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.term_starts))
        # Ascending, as terms are and positions within a term are.
        self.postings = ranks * self.size + self.positions

    def lookup(self, table: np.ndarray, lengths: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the phrases, rows of ``table``."""
        rank = np.minimum(np.searchsorted(self.terms, table), max(len(self.terms) - 1, 0))
        used = np.arange(table.shape[1]) < lengths[:, None]
        known = (self.terms[rank] == table) | ~used if len(self.terms) else np.zeros_like(used)
        phrase = np.flatnonzero(known.all(axis=1))
        rank, used = rank[phrase].astype(np.int64), used[phrase]
        counts = np.where(used, np.diff(self.term_starts)[rank], np.iinfo(np.int32).max) if len(phrase) else rank
        rarest = np.argsort(counts, axis=1, kind="stable")
        found = []
        beginnings = counts[np.arange(len(phrase)), rarest[:, 0]].cumsum() if len(phrase) else np.zeros(0, np.int64)
        for block in np.split(np.arange(len(phrase)), np.flatnonzero(np.diff(beginnings // _BEGINNINGS_AT_ONCE)) + 1):
            found.append(self._intersect(block, rank, rarest, lengths[phrase], slop))
        which, at = (np.concatenate(x) for x in zip(*found))
        return phrase[which], at

    def _intersect(self, which, rank, rarest, lengths, slop):
        offset = rarest[which, 0]
        first = self.term_starts[rank[which, offset]]
        count = self.term_starts[rank[which, offset] + 1] - first
        which = np.repeat(which, count)
        steps = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        at = self.positions[np.repeat(first, count) + steps].astype(np.int64)
        document = np.searchsorted(self.word_starts, at, side="right") - 1
        at -= np.repeat(offset, count)
        low, high = self.word_starts[document], self.word_starts[document + 1]
        inside = (at >= low) & (at + lengths[which] <= high)
        which, at, low, high = which[inside], at[inside], low[inside], high[inside]
        for k in range(1, rarest.shape[1]):
            offset = rarest[which, k]
            place, base = at + offset, rank[which, offset] * self.size
            nearest = np.searchsorted(self.postings, base + np.maximum(place - slop, low))
            there = self.postings[np.minimum(nearest, len(self.postings) - 1)] if len(self.postings) else nearest
            held = (offset >= lengths[which]) | (nearest < len(self.postings)) & (
                there >= base) & (there <= base + np.minimum(place + slop, high - 1))
            which, at, low, high = which[held], at[held], low[held], high[held]
        return which, at


def _search(index: DataFrame, found: list, slop: int, id_type: str) -> DataFrame:
    """Look up one block of (terms, items) rows in every part of the index."""
    lengths = np.array([len(row.terms) for row in found], dtype=np.int64)
    table = np.zeros((len(found), int(lengths.max(initial=1))), dtype=np.int64)
    for row, values in zip(table, found):
        row[:len(values.terms)] = values.terms
    items = [row.items for row in found]
    block = index.sparkSession.sparkContext.broadcast((table, lengths, items))

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lengths, items = block.value
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].values.to_numpy(zero_copy_only=False)
                       for name in ("word_starts", "terms", "term_starts", "positions")}
                part = _Part(row)
                phrase, at = part.lookup(table, lengths, slop)
                edges = np.bincount(at, minlength=part.size) - np.bincount(at + lengths[phrase], minlength=part.size)
                starts, ends = run_bounds(np.cumsum(edges)[:-1] > 0, part.word_starts)
                of = np.searchsorted(part.word_starts, starts, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts - part.word_starts[of]), pa.array(ends - part.word_starts[of])], ["start", "end"])
                n = len(part.word_starts) - 1
                names = [set() for _ in range(n)]
                document = np.searchsorted(part.word_starts, at, side="right") - 1
                for d, p in np.unique(np.stack([document, phrase]), axis=1).T.tolist():
                    names[d].update(items[p])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, batch.column("part")[k].as_py())), pa.array(np.arange(n)),
                    batch.column("ids")[k].values, pa.array(np.diff(part.word_starts)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, part.word_starts).astype(np.int32)), spans),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    ["part", "row", "id", "n_words", "spans", "items"])

    return index.mapInArrow(lookup, f"part long, row long, id {id_type}, n_words long, "
                                    "spans array<struct<start:long,end:long>>, items array<string>")


def find_phrases(index: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """One row per indexed document with the phrases it holds.

    ``spans`` are the word ranges of the occurrences, merged where they overlap,
    ``n_hit`` counts their words, ``items`` names the items they come from
    (sorted; a null item has no name) and ``n_words`` is the document's length.
    With ``slop`` 0 a phrase occurs where its words follow each other exactly;
    otherwise every word may stand up to ``slop`` words from its place.

    Phrases are searched for in blocks of bounded size, so any number of items will do.
    """
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    wanted = materialize(items.groupBy("terms").agg(F.collect_set("item").alias("items")), "phrases")
    blocks = max(1, -(-wanted.count() // PHRASES_AT_ONCE))
    key = F.pmod(F.xxhash64("terms"), F.lit(blocks))
    results = [_search(index, wanted.where(key == b).collect(), slop, id_type) for b in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start:long,end:long>>)"),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                             F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    rows = found.groupBy("part", "row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return rows.select("id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
                       .alias("n_hit"), "spans", "items")


def contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``find_phrases`` for every ``width`` consecutive words of the items' texts, over whole documents."""
    return find_phrases(build_index(docs), phrases(items, width))


def decontaminate(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents without those that hold a phrase of a benchmark item; rows that share an id go together."""
    hit = materialize(contaminated(docs, items, width).where("n_hit > 0").select(F.col("id").alias("hit_id")).distinct(), "hits")
    hit = bounded_broadcast(hit)
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
