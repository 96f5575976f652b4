"""Exact Jaccard self-join of documents on word n-grams, as connected groups.

The join treats light (small) and heavy (large) sets apart, and a cost estimate
sets the boundary between them:

* Two small sets are similar exactly when a subset that is large enough belongs
  to both.  Every small set lists those subsets, and equal subsets meet.
* Large sets are posted in inverted lists under their rarest n-grams; similar
  sets share one of these (prefix filter).  The lists are scanned and the
  candidates' overlaps are counted.

Sets that can have no partner leave early.  Cut the range of n-gram hashes into
more pieces than similar sets may have differences: some pieces are the same in
both.  A set that shares fewer pieces with others than that has no partner.

Groups of copies stay linear.  Equal sets are one node.  In a list, members are
first compared with a single pivot, the one with the fewest n-grams of its own;
only pairs that the resulting components leave apart are compared further.  In
long lists these are found through what sets them apart from the pivot.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.components import components
from takt.llm.words import SPACED, mix, text_slices, window_hashes, word_hashes
from takt.operators.joins import bounded_broadcast
from takt.session import materialize

#: The boundary between small and large sets is sought below this size.
LARGEST_LIGHT = 50
#: In inverted lists up to this long, sets that the pivot leaves apart are compared directly.
SHORT_LIST = 16


class Similarity:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent
        self.band_starts = [1]
        while self.band_starts[-1] < 1 << 40:
            self.band_starts.append(self.band_starts[-1] * 100 // percent + 1)

    def band(self, size: int) -> int:
        """Similar sets lie in the same size band or in neighbouring ones."""
        return int(np.searchsorted(self.band_starts, size, side="right")) - 1

    def differences(self, band: int) -> int:
        """The most differences between similar sets of this band and the one below."""
        return 2 * (self.band_starts[band + 1] - 1) * (100 - self.percent) // (100 + self.percent)

    def pieces(self, band: int) -> int:
        """Pieces to cut sets into: one more than they may have differences, and some that may be empty."""
        return self.differences(band) * 9 // 8 + 2

    def spare(self, size: int) -> int:
        """Elements that a similar partner may lack."""
        return size * (100 - self.percent) // 100

    def holds(self, overlap: Column, union: Column) -> Column:
        return 100 * overlap >= self.percent * union


@functools.lru_cache(maxsize=100_000)
def _edges(pieces: int) -> np.ndarray:
    return np.arange(1, pieces, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // pieces)


def _piece_hashes(values: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, int]:
    """Hashes of the pieces of a sorted set, for its own size band and the next one.

    Also returns how many of them any similar set has too, at least.

    Empty pieces say nothing and are left out, unless there are so many that
    similar sets might have no other piece in common.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    out, common = [], []
    for band in (similarity.band(len(values)), similarity.band(len(values)) + 1):
        pieces = similarity.pieces(band)
        cuts = np.concatenate([[0], np.searchsorted(values, _edges(pieces)), [len(values)]])
        hashes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(pieces, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                     + np.uint64(band + 1))
        filled = cuts[1:] > cuts[:-1]
        # As many pieces as this are the same in both sets, and some of them may be empty.
        same = int(filled.sum()) - similarity.differences(band)
        out.append(hashes[filled] if same > 0 else hashes)
        common.append(max(same, 1))
    return np.concatenate(out), min(common)


def _ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for first, last in text_slices(texts):
        hashes, offsets = window_hashes(*word_hashes(texts.slice(first, last - first), SPACED), width)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.unique(hashes[start:end])


def _set_key(values: np.ndarray) -> int | None:
    """A 64-bit name of a set; none for the empty set."""
    return int(mix(np.sum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True, dtype=np.uint64) + np.uint64(len(values)))
               .view(np.int64)[0]) if len(values) else None


def _subsets(values: np.ndarray, spare: int) -> Iterator[tuple[int, int]]:
    """(size, hash) of the subsets that lack at most ``spare`` elements."""
    marks = [int(x) for x in mix(values)]
    total = sum(marks)
    for lacking in range(spare + 1):
        for gone in itertools.combinations(marks, lacking):
            yield len(marks) - lacking, ((total - sum(gone)) & (1 << 64) - 1) - (1 << 63)


def cheapest_boundary(sizes: dict[int, int], similarity: Similarity) -> int:
    """The set size from which inverted lists are cheaper than listing subsets.

    ``sizes`` counts the sets of each size.  A small set costs a posting per
    subset; a large one costs its pieces and its n-grams.  Sets just below the
    boundary take part in both, as their partners may lie above it.
    """
    light = {n: c * sum(math.comb(n, k) for k in range(similarity.spare(n) + 1)) for n, c in sizes.items()}
    heavy = {n: c * (n + similarity.pieces(similarity.band(n)) + similarity.pieces(similarity.band(n) + 1))
             for n, c in sizes.items()}
    return min(range(1, LARGEST_LIGHT + 1), key=lambda b: sum(x for n, x in light.items() if n < b)
               + sum(x for n, x in heavy.items() if 100 * n >= similarity.percent * b))


def _sets(docs: DataFrame, width: int, similarity: Similarity) -> DataFrame:
    """(id, n, key, pieces, common, light) of every document; ``light`` holds the n-grams of small sets."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                sets = list(_ngram_sets(batch.column(1).slice(first, last - first), width))
                pieces = [_piece_hashes(s, similarity) if len(s) else (np.zeros(0, np.uint64), 0) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(map(_set_key, sets), pa.int64()), pa.array([p.view(np.int64) for p, _ in pieces], pa.list_(pa.int64())),
                    pa.array([common for _, common in pieces], pa.int64()),
                    pa.array([s.view(np.int64) if len(s) < LARGEST_LIGHT else None for s in sets], pa.list_(pa.int64())),
                ], ["id", "n", "key", "pieces", "common", "light"])

    return materialize(docs.mapInArrow(
        describe, f"id {docs.schema['id'].dataType.simpleString()}, n long, key long, "
                  "pieces array<long>, common long, light array<long>"),
        "ngram-sets")


def _light_links(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Links between small sets through common subsets."""
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                size, subset = zip(*_subsets(np.array(values, np.int64).view(np.uint64), similarity.spare(len(values))))
                yield pa.RecordBatch.from_arrays([
                    pa.array([key] * len(size)), pa.array([len(values)] * len(size)), pa.array(size), pa.array(subset)],
                    ["key", "n", "size", "subset"])

    postings = materialize(sets.select("key", "light").dropDuplicates(["key"]).mapInArrow(
        subsets, "key long, n long, size long, subset long"), "subsets")
    # Of all sets around a subset, the smallest is similar to every set that is similar to any.
    smallest = postings.groupBy("size", "subset").agg(F.min(F.struct("n", "key")).alias("pivot"), F.count("*").alias("c"))
    return postings.join(smallest.where("c > 1"), ["size", "subset"]).where(
        similarity.holds(F.col("size"), F.col("n") + F.col("pivot.n") - F.col("size"))).select(
        F.col("key").alias("a"), F.col("pivot.key").alias("b"))


def _heavy_lists(docs: DataFrame, sets: DataFrame, width: int, similarity: Similarity) -> tuple[DataFrame, DataFrame]:
    """The sets that may have partners, and their inverted lists (ngram, key, own, shared).

    Of each set, (key, n, ngrams) hold its size and the n-grams that other sets have too, rarest first.
    """
    pieces = sets.select("id", "key", "common", F.explode("pieces").alias("piece"))
    common = materialize(pieces.groupBy("piece").agg(F.min("key").alias("x"), F.max("key").alias("y")).where("x < y")
                         .select("piece"), "common-pieces")
    partners = materialize(pieces.join(bounded_broadcast(common), "piece", "left_semi")
                           .groupBy("id", "key", "common").count().where("count >= common").select("key").distinct(), "partners")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                found = [(k, s.view(np.int64)) for s in _ngram_sets(batch.column(1).slice(first, last - first), width)
                         if (k := _set_key(s)) is not None]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.int64()))],
                    ["key", "ngrams"])

    ngrams = materialize(docs.mapInArrow(named, "key long, ngrams array<long>").join(bounded_broadcast(partners), "key")
                         .groupBy("key").agg(F.first("ngrams").alias("ngrams")), "partner-ngrams")
    postings = ngrams.select("key", F.size("ngrams").cast("long").alias("n"), F.explode("ngrams").alias("ngram"))
    counts = postings.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    # A set's own n-grams can lead to no one.
    common = F.size("ngrams").cast("long")
    shared = materialize(postings.join(counts, "ngram").groupBy("key", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("rarest")).select(
        "key", "n", F.col("rarest.ngram").alias("ngrams")).where(similarity.holds(common, F.col("n"))), "shared-ngrams")
    own = F.col("n") - common
    prefix = F.floor(F.col("n") * (100 - similarity.percent) / 100) + 1 - own
    return shared, materialize(shared.select(
        F.explode(F.slice("ngrams", F.lit(1), prefix.cast("int"))).alias("ngram"), "key", own.alias("own"),
        common.alias("shared")), "inverted-lists")


def _verified(pairs: DataFrame, shared: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of the (a, b) pairs whose sets are similar."""
    left, right = shared.toDF("a", "n_a", "x"), shared.toDF("b", "n_b", "y")
    overlap = F.size(F.array_intersect("x", "y"))
    return (pairs.distinct().join(left, "a").join(right, "b")
            .select("a", "b", overlap.alias("overlap"), (F.col("n_a") + F.col("n_b")).alias("both"))
            .where(similarity.holds(F.col("overlap"), F.col("both") - F.col("overlap"))).select("a", "b"))


def _heavy_links(docs: DataFrame, sets: DataFrame, width: int, similarity: Similarity) -> DataFrame:
    shared, lists = _heavy_lists(docs, sets, width, similarity)

    def possible(a: str, b: str) -> Column:
        """Whether two sets can be similar, given how many n-grams each has for itself."""
        return similarity.holds(F.least(f"{a}.shared", f"{b}.shared"),
                                F.col(f"{a}.own") + F.col(f"{b}.own") + F.greatest(f"{a}.shared", f"{b}.shared"))

    pivots = materialize(lists.groupBy("ngram").agg(
        F.min(F.struct("own", "key", "shared")).alias("p"), F.count("*").alias("members")).where("members > 1"), "pivots")
    with_pivot = lists.alias("a").join(pivots.select("ngram", "p.*").alias("b"), "ngram")
    links = materialize(_verified(
        with_pivot.where(F.col("a.key") != F.col("b.key")).where(possible("a", "b"))
        .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")), shared, similarity), "pivot-links")
    labelled = materialize(
        lists.join(pivots.select("ngram", F.col("p.key").alias("pivot"), "members"), "ngram")
        .join(components(links).withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key")), "labelled-lists")
    short = labelled.where(F.col("members") <= SHORT_LIST)
    apart = short.alias("a").join(short.alias("b"), (F.col("a.ngram") == F.col("b.ngram"))
                                  & (F.col("a.key") < F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
                                  & possible("a", "b")).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    around = _around_pivots(labelled.where(F.col("members") > SHORT_LIST), shared, similarity)
    return links.union(_verified(apart.union(around), shared, similarity))


def _around_pivots(lists: DataFrame, shared: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of unlinked sets in long lists that may be similar, found by their differences from the pivot.

    Take from the pivot the n-grams that no other set has.  Let x and y differ
    from the rest by the n-gram sets X and Y; they differ from each other by
    |X| + |Y| - 2 |X & Y| n-grams.

    If X and Y have nothing in common, each of x and y is at least as similar to
    the pivot as to the other, because no set in the list has fewer n-grams of
    its own than the pivot.  So similar sets that the pivot leaves apart have a
    common n-gram in X and Y.  They have more than (|Y| - the pivot's own) *
    percent / (100 + percent) if x is too far from the pivot to be linked with
    it, and at least |X| less the most differences between x and a similar set.
    So they meet among the rarest n-grams of X and of Y.  Neither changed copies
    of one text nor different texts in one template often agree in these.
    """
    percent = similarity.percent
    members = lists.where("key <> pivot").select("pivot", "key", "root").distinct()
    split = members.groupBy("pivot").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    centres = materialize(split.select("pivot").join(shared.toDF("pivot", "n_pivot", "centre"), "pivot"), "pivot-ngrams")
    apart = members.join(centres, "pivot").join(shared, "key").select(
        "pivot", "key", "root", "n", "n_pivot", (F.col("n_pivot") - F.size("centre")).alias("pivot_own"),
        (F.col("n") - F.size("ngrams")).alias("own"),
        F.concat(F.array_except("ngrams", "centre"), F.array_except("centre", "ngrams")).alias("gap"))
    both, from_pivot = F.col("n") + F.col("n_pivot"), F.col("d") + F.col("pivot_own")
    gaps = materialize(apart.withColumn("d", F.col("own") + F.size("gap")).withColumn(
        "far", ~similarity.holds(both - from_pivot, both + from_pivot)), "differences")
    places = gaps.select("pivot", "key", "root", "n", "d", "pivot_own", "far", F.explode("gap").alias("ngram"))
    counts = places.groupBy("pivot", "ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = places.join(counts, ["pivot", "ngram"]).groupBy(
        "pivot", "key", "root", "n", "d", "pivot_own", "far").agg(
        F.count("*").alias("common"), F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("rarest"))
    overlap = F.when(F.col("far"), F.greatest(F.lit(1), F.col("d") - F.floor(F.col("n") * (100 - percent) / percent))
                     ).otherwise(F.floor((F.col("d") - F.col("pivot_own")) * percent / (100 + percent)) + 1)
    # As before, n-grams that no other set has come first and can lead to no one.
    prefix = F.greatest(F.lit(0), F.col("common") - overlap + 1).cast("int")
    short = materialize(ranked.select("pivot", "key", "root", "n", "d", "far", "common",
                                      F.explode(F.slice("rarest", F.lit(1), prefix)).alias("r"))
                        .withColumn("ngram", F.col("r.ngram")).drop("r"), "difference-lists")
    a, b = short.where("far").alias("a"), short.alias("b")
    least_apart = F.col("a.d") + F.col("b.d") - 2 * F.least("a.common", "b.common")
    return a.join(b, (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.ngram") == F.col("b.ngram"))
                  & (F.col("a.root") != F.col("b.root")) & (~F.col("b.far") | (F.col("a.key") < F.col("b.key")))
                  & ((100 + percent) * least_apart <= (100 - percent) * (F.col("a.n") + F.col("b.n")))).select(
        F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"))


def similar_groups(docs: DataFrame, percent: int = 80, width: int = 5,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked when the Jaccard similarity of their sets of ``width``
    consecutive words (lower-cased A-Z, split at white space) is at least
    ``percent`` / 100; shorter texts have their whole word sequence as only
    element.  ``component_id`` is the smallest id reachable by links.  Texts
    without words, nulls included, are linked with nothing.  Repeated ids keep a
    row each; null ids take part but never name a component, unless no other is there.

    Sets and n-grams are told apart by 64-bit hashes.
    """
    similarity = Similarity(percent)
    docs = small_batches(docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")))
    sets = _sets(docs, width, similarity)
    sizes = sets.where((F.col("n") > 0) & (F.col("n") < LARGEST_LIGHT)).groupBy("n").count().collect()
    boundary = cheapest_boundary({r["n"]: r["count"] for r in sizes}, similarity)
    light = _light_links(sets.where((F.col("n") > 0) & (F.col("n") < boundary)), similarity)
    heavy = _heavy_links(docs, sets.where(100 * F.col("n") >= percent * boundary), width, similarity)
    roots = components(light.union(heavy)).withColumnRenamed("node", "key")
    labelled = materialize(sets.select("id", "n", "key").join(bounded_broadcast(roots), "key", "left").select(
        "id", "n", F.coalesce("root", "key").alias("root")), "labelled")
    groups = materialize(labelled.where("root is not null").groupBy("root").agg(
        F.min("id").alias("first_id"), F.count("*").alias("c")).where("c > 1").select("root", "first_id"), "groups")
    return labelled.join(bounded_broadcast(groups), "root", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("first_id", "id").alias("component_id"))


def one_per_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents without near copies: of each group, those with its ``component_id`` stay."""
    groups = similar_groups(docs, percent, width)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(bounded_broadcast(materialize(gone, "near-copies")), F.col("doc_id") == F.col("gone_id"), "left_anti")
