"""Text quality, scored by gradient-boosted trees over statistics of the document.

Statistics are turned into at most 64 bins each, so a tree is grown from
histograms of gradients.  Trees are complete and stored level by level in flat
arrays; scoring walks all documents down one tree at a time with array indexing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.training_rows import held_out, labelled_sample
from takt.llm.words import SPACED, text_bytes, text_slices, word_hashes
from takt.operators.joins import bounded_broadcast
from takt.session import materialize

#: Labelled documents used for training at most; their statistics are 25 numbers each.
SAMPLE = 50_000
_BINS = 64
#: Words of a passage; the worst passage of a long text also counts.
_PASSAGE = 50

_KINDS = np.full(256, 7, np.uint8)  # 7: letters beyond a-z
_KINDS[:0x80] = 6  # 6: other ASCII characters
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[0x61:0x7B], _KINDS[0x41:0x5B], _KINDS[0x30:0x3A] = 1, 2, 3
_KINDS[[ord(c) for c in ".,;:?'\"-()"]], _KINDS[ord("!")] = 4, 5


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _worst(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The largest mean of ``values`` over ``_PASSAGE`` consecutive words of each text, or over a shorter text."""
    out = np.zeros(len(offsets) - 1)
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end > start:
            size = min(_PASSAGE, end - start)
            out[i] = (total[start + size:end + 1] - total[start:end + 1 - size]).max() / size
    return out


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for every text; a null text has those of the empty one."""
    return np.concatenate([np.zeros((0, 25)), *(_statistics(texts.slice(a, b - a)) for a, b in text_slices(texts))])


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    words, word_offsets = word_hashes(texts, SPACED)
    size, count = np.diff(offsets), np.diff(word_offsets)
    kinds = _KINDS[data]
    shares = [_sums(kinds == k, offsets) / np.maximum(size, 1) for k in range(8)]
    lines = _sums(data == 0x0A, offsets) + 1
    inside = SPACED[data]
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if len(begins) != len(words):  # a text ends in the middle of what looks like one word
        begins = np.unique(np.concatenate([begins, offsets[:-1][size > 0][inside[offsets[:-1][size > 0]]]]))
    places = np.append(begins, len(data))
    length = _sums(inside, places)
    symbols = _sums((kinds == 5) | (kinds == 6), places)
    capitals = _sums(kinds == 2, places)
    repeats = np.zeros(len(words), dtype=bool)
    repeats[1:] = words[1:] == words[:-1]
    repeats[word_offsets[:-1][count > 0]] = False
    text = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((words, text))
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    per_word = np.maximum(count, 1)
    odd, loud = symbols > 0, (capitals == length) & (length > 1)
    return np.stack([
        np.log1p(size), np.log1p(count), *shares, lines / per_word, _sums(length, word_offsets) / per_word,
        np.sqrt(np.maximum(_sums(length**2, word_offsets) / per_word - (_sums(length, word_offsets) / per_word)**2, 0)),
        _sums(fresh, word_offsets) / per_word, _sums(fresh, word_offsets) / np.sqrt(per_word),
        _sums(repeats, word_offsets) / per_word, _sums(odd, word_offsets) / per_word, _sums(loud, word_offsets) / per_word,
        _sums(length <= 3, word_offsets) / per_word, _sums(length > 12, word_offsets) / per_word,
        _worst(repeats, word_offsets), _worst(odd, word_offsets), _worst(capitals / np.maximum(length, 1), word_offsets),
        _worst(length > 12, word_offsets), _worst(symbols, word_offsets),
    ], axis=1)


class Trees:
    """Boosted trees for a yes-or-no label, as flat arrays (tree, node)."""

    def __init__(self, depth: int = 4, rounds: int = 80, rate: float = 0.15, least: float = 1.0):
        self.depth, self.rounds, self.rate, self.least = depth, rounds, rate, least
        inner = (1 << depth) - 1
        self.feature = np.zeros((rounds, inner), np.int32)
        self.threshold = np.full((rounds, inner), np.inf)
        self.value = np.zeros((rounds, inner + 1))
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        if not len(y):
            return self
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS)[1:-1])) for c in x.T]
        # A value falls left of edge b when its bin is at most b.
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
        cells = binned + np.arange(x.shape[1]) * _BINS
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        total = np.full(len(y), self.base)
        for t in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, width = (1 << level) - 1, x.shape[1] * _BINS
                cell = ((node - first)[:, None] * width + cells).ravel()
                g, h = (np.bincount(cell, np.repeat(v, x.shape[1]), width << level)
                        .reshape(1 << level, x.shape[1], _BINS).cumsum(axis=2) for v in (gradient, weight))
                g_all, h_all = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + 1) + (g_all - g)**2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                gain[(h < self.least) | (h_all - h < self.least)] = 0
                best = gain.reshape(1 << level, -1).argmax(axis=1)
                for k, cut in enumerate(best):
                    f, b = divmod(int(cut), _BINS)
                    if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                        self.feature[t, first + k], self.threshold[t, first + k] = f, edges[f][b]
                node = self._down(t, node, x)
            leaf = node - ((1 << self.depth) - 1)
            g, h = (np.bincount(leaf, v, 1 << self.depth) for v in (gradient, weight))
            self.value[t] = self.rate * g / (h + 1)
            total += self.value[t][leaf]
        return self

    def _down(self, t: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (x[np.arange(len(x)), self.feature[t, node]] > self.threshold[t, node])

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for t in range(self.rounds):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self._down(t, node, x)
            total += self.value[t][node - ((1 << self.depth) - 1)]
        return 1 / (1 + np.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Trees:
    """Train on the statistics of at most ``sample`` labelled documents."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array(list(statistics(batch.column(0))), pa.list_(pa.float64()))], ["label", "x"])

    rows = labelled_sample(docs, labels, label, sample).select("text", "label").mapInArrow(
        describe, "label double, x array<double>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, 25)
    return Trees().fit(x, rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``held_out`` (not used in training), ``score`` and ``predicted`` (score >= 0.3).

    Whole texts are scored; a null or empty text by the statistics of the empty
    text.  Without any labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(small_batches(docs), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.predict(statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts; rows that share an id go together."""
    rejected = score_quality(docs, labels).where("predicted = 0").select(F.col("doc_id").alias("bad_id")).distinct()
    rejected = materialize(rejected, "rejected-documents")
    return docs.join(bounded_broadcast(rejected), docs["doc_id"].eqNullSafe(rejected["bad_id"]), "left_anti")
