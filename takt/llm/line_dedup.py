"""Passages that repeat across a corpus, removed by overlapping windows of three lines.

A line ends at a line break or at the end of a sentence, so a passage is found
however it is wrapped.  Long sentences are divided further, at words chosen by
the words around them, so a passage that begins and ends inside sentences has
whole lines too.  Every three consecutive lines are hashed; where the same
three stand more than once, all but the first place are covered, and covered
lines are removed where enough words of them follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.words import LOWER, SPACED, mix, run_bounds, run_hashes, sequence_hashes, text_bytes, text_slices, window_hashes
from takt.operators.joins import bounded_broadcast
from takt.session import materialize

WINDOW = 3
#: Covered lines with fewer words in a row, such as three headings, may repeat by chance.
LEAST_WORDS = 10
#: The same for less than three whole sentences, where common phrases repeat.
LEAST_PHRASE_WORDS = 20
#: No line is longer than about so many words, so 46 words in a row always hold three whole lines.
SPAN = 8
_LINE_ENDS = re.compile(rb"(?<=[.!?])(?= )|(?<=\n)")
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?"]] = True


def _divided(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where lines begin: at ``begins``, and at the least hash of every ``SPAN`` words within a sentence."""
    n = len(words) - SPAN + 1
    if n <= 0:
        return begins
    sentence = np.cumsum(begins, dtype=np.int32)
    least, step = words, 1
    while step < SPAN:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    # The largest of the least hashes around a word is its own if it is the least of any.
    most = np.zeros(len(words) + SPAN - 1, dtype=np.uint64)
    most[SPAN - 1:SPAN - 1 + n] = np.where(sentence[:n] == sentence[SPAN - 1:], least, 0)
    step = 1
    while step < SPAN:
        most, step = np.maximum(most[:-step], most[step:]), 2 * step
    return begins | (most == words)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the first byte of each, those that begin a sentence, a line, and the n + 1 offsets of each text's words."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = SPACED[data]
    starts, ends = run_bounds(inside, offsets)
    words, text_words = run_hashes(data[inside], starts, ends), np.searchsorted(starts, offsets)
    breaks = np.cumsum(data == 0x0A, dtype=np.int32)
    begins = np.ones(len(words), dtype=bool)
    begins[1:] = (breaks[starts[1:]] > breaks[starts[:-1]]) | (_STOPS[data[ends[:-1] - 1]] & (data[ends[:-1]] == 0x20))
    begins[text_words[:-1][np.diff(text_words) > 0]] = True
    return words, starts, begins, _divided(words, begins), text_words


def _line_bytes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, number of words and number of the sentence of every line with words."""
    words, starts, sentences, begins, _ = _lines(pa.array([text], pa.binary()).cast(pa.string()))
    ends = np.array([0, *(m.start() for m in _LINE_ENDS.finditer(text)), len(text)])
    places = np.flatnonzero(begins)
    first, whole = starts[places], sentences[places]
    at = np.searchsorted(ends, first, side="right")
    # A sentence begins with the space before its first word.
    begin = np.where(whole, ends[at - 1], first)
    end = ends[np.minimum(at, len(ends) - 1)]
    end[:-1] = np.where(whole[1:], end[:-1], first[1:])
    return begin, end, np.diff(np.append(places, len(words))), np.cumsum(whole)


def lines_of(text: str | None) -> list[str]:
    """The lines of a text with all their white space; joined, they are the text."""
    data = (text or "").encode()
    begin, end, *_ = _line_bytes(data)
    bounds = sorted({0, len(data), *begin.tolist(), *end.tolist()})
    return [data[a:b].decode() for a, b in pairwise(bounds)]


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first line, hash) of the windows of all texts; only lines with words count.

    A text of fewer lines is one window.
    """
    words, _, _, begins, text_words = _lines(texts)
    firsts = np.flatnonzero(begins)
    text_lines = np.searchsorted(firsts, text_words)
    hashes, text_windows = window_hashes(sequence_hashes(words, firsts), text_lines, WINDOW)
    text = np.repeat(np.arange(len(texts)), np.diff(text_windows))
    line = np.arange(len(hashes)) - text_windows[text]
    return text, line, hashes


def _without(text: str, runs: list[tuple[int, int]], least_words: int = LEAST_WORDS,
             least_phrase_words: int = LEAST_PHRASE_WORDS) -> tuple[str, int]:
    """The text without the windows that begin at the first to last line of each run, and the number of sentences cut."""
    data = text.encode()
    begin, end, words, sentence = (x.tolist() for x in _line_bytes(data))
    covered = sorted({k for a, b in runs for k in range(a, min(b + WINDOW, len(begin)))})
    kept, at, cut = [], 0, set()
    for _, group in groupby(enumerate(covered), lambda x: x[1] - x[0]):
        run = [k for _, k in group]
        first, last = run[0], run[-1]
        whole = len({sentence[k] for k in run})
        whole -= first > 0 and sentence[first - 1] == sentence[first]
        whole -= last + 1 < len(begin) and sentence[last + 1] == sentence[last]
        least = least_words if whole >= min(WINDOW, sentence[-1]) else least_phrase_words
        if sum(words[first:last + 1]) >= least:
            cut.update(sentence[k] for k in run)
            for k in run:
                kept.append(data[at:begin[k]])
                at = end[k]
    return (b"".join([*kept, data[at:]]).decode().strip(), len(cut)) if cut else (text, 0)


def _later_in_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every window that stands earlier in the same text, too."""
    later = np.ones(len(hashes), dtype=bool)
    later[np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]] = False
    return later


def _runs(lines: Column) -> Column:
    """(first, last) of the runs of consecutive numbers in an ascending array."""
    firsts = F.filter(lines, lambda x, i: (i == 0) | (F.get(lines, i - 1) != x - 1))
    lasts = F.filter(lines, lambda x, i: F.coalesce(F.get(lines, i + 1) != x + 1, F.lit(True)))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             least_words: int = LEAST_WORDS, least_phrase_words: int = LEAST_PHRASE_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, the text without later copies of passages, and ``lines_removed``.

    A sentence or line of which any part is removed counts as one.  Repeats of
    fewer than ``least_words`` words stay, or of ``least_phrase_words`` where
    they are less than three whole sentences; with 0 every repeat goes.

    The first place of a passage is that with the smallest id, then the earliest
    line; a null id is larger than any other.  A null text stays null, and a
    text of nothing but copies becomes empty.  Rows that repeat the id of a
    first place keep the passage too.
    """
    others = [c for c in docs.columns if c != text_column]
    rows = small_batches(docs).select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(id_column).alias("id"),
        F.xxhash64(F.col(text_column)).alias("key"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                text, _, window = _windows(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(window.view(np.int64))], ["id", "window"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(2)):
                part = batch.slice(first, last - first)
                text, line, window = _windows(part.column(2))
                of = pa.array(text)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(of), part.column(1).take(of), pa.array(line.astype(np.int32)),
                    pa.array(_later_in_text(text, window)), pa.array(window.view(np.int64))], ["id", "key", "line", "later", "window"])

    # Repeated windows grow with the corpus, so they are never broadcast.
    repeated = materialize(
        rows.select("id", "text").mapInArrow(found, f"id {id_type}, window long").groupBy("window").agg(
            F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("window", "first_id"), "repeated-windows")
    copies = rows.select("id", "key", "text").mapInArrow(
        places, f"id {id_type}, key long, line int, later boolean, window long").join(repeated, "window").where(
        F.col("later") | ~F.col("id").eqNullSafe(F.col("first_id")))
    covered = materialize(copies.groupBy(F.col("id").alias("copy_id"), F.col("key").alias("copy_key")).agg(
        F.array_sort(F.collect_set("line")).alias("lines")).select("copy_id", "copy_key", _runs(F.col("lines")).alias("runs")), "copies")
    n_runs = covered.agg(F.sum(F.size("runs"))).first()[0] or 0

    @F.pandas_udf("text string, lines_removed long")
    def cut(texts, runs):
        import pandas as pd
        return pd.DataFrame([(None, 0) if r is None else _without(t, [(x["first"], x["last"]) for x in r], least_words, least_phrase_words)
                             for t, r in zip(texts, runs)], columns=["text", "lines_removed"])

    joined = rows.join(bounded_broadcast(covered, known_rows=n_runs),
                       F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("key") == F.col("copy_key")), "left")
    # Only texts that hold copies go to Python.
    whole = F.col("runs").isNull()
    text = F.when(whole, F.col("text")).otherwise(F.col("cut.text"))
    return joined.withColumn("cut", cut(F.when(~whole, F.col("text")), F.col("runs"))).select(
        *[text.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns],
        F.col("cut.lines_removed").alias("lines_removed"))
