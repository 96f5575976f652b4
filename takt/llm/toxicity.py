"""Toxic text, scored by FTRL-proximal logistic regression on hashed words, word pairs and skip-grams.

Training goes through a bounded sample once per epoch, document by document,
with a learning rate for every weight.  L1 regularisation leaves few weights
above zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.training_rows import held_out, labelled_sample
from takt.llm.words import ALNUM, mix, text_slices, word_hashes

BITS = 22
#: Labelled documents used for training at most.
SAMPLE = 15_000


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct hashed features of its words, neighbouring pairs and pairs with one word between.

    Feature 0 is in every text.
    """
    for first, last in text_slices(texts):
        words, offsets = word_hashes(texts.slice(first, last - first), ALNUM)
        shift = np.uint64(64 - BITS)
        single = (mix(words) >> shift).astype(np.int64)
        pair = (mix(words[:-1] * np.uint64(3) + words[1:]) >> shift).astype(np.int64)
        skip = (mix(words[:-2] * np.uint64(5) + words[2:]) >> shift).astype(np.int64)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.unique(np.concatenate([[0], single[start:end], pair[start:max(end - 1, start)],
                                            skip[start:max(end - 2, start)]]))


class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates (McMahan et al., 2013)."""

    def __init__(self, rate: float = 2.0, smoothing: float = 1.0, l1: float = 12.0, l2: float = 0.1, toxic: float = 4.0):
        """``toxic`` is what a toxic example counts for; they are rare.

        The defaults had the best F1 when each fold of the training documents was scored by a model of the others.
        """
        self.rate, self.smoothing, self.l1, self.l2, self.toxic = rate, smoothing, l1, l2, toxic
        self.z = np.zeros(1 << BITS, np.float32)
        self.n = np.zeros(1 << BITS, np.float32)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        scale = (self.smoothing + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / scale, 0)

    def learn(self, at: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = (probability(weights.sum()) - label) * (self.toxic if label else 1)
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate * weights
        self.n[at] = n + gradient**2


def probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(examples: list[tuple[np.ndarray, float]], epochs: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(features, weights) other than zero."""
    model = Ftrl()
    for _ in range(epochs):
        for features, label in examples:
            model.learn(features, label)
    at = np.flatnonzero(model.z)
    weights = model.weights(at)
    return at[weights != 0], weights[weights != 0].astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Train on at most ``sample`` labelled documents, in one task; returns the sparse weights."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(f.astype(np.int32), y) for b in batches
                    for f, y in zip(text_features(b.column(0)), b.column(1).to_pylist())]
        at, weights = train(examples)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights)], ["at", "weight"])

    rows = labelled_sample(docs, labels, label, sample).repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    model = rows.select("text", "label").mapInArrow(learn, "at long, weight float").toArrow()
    return model["at"].to_numpy(), model["weight"].to_numpy()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``held_out`` (not used in training), ``score`` and ``predicted`` (score >= 0.5).

    Whole texts are scored.  A null or empty text gets the score of the constant
    alone; without any labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(small_batches(docs), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.value[0]] = model.value[1]
        for batch in batches:
            scores = [probability(weights[f].sum()) for f in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
