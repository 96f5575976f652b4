"""Documents rearranged for training a model to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with a
marker before each part and the middle last.  Cuts fall between units: runs of
ASCII letters, or single other characters.  Every text gets a Fenwick tree over
blocks of fixed size, which counts the units and code points that begin in each
block, so a cut in a text of any length is found by descending the tree and
looking into one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takt.llm.batches import small_batches
from takt.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class BlockTree:
    """Units and code points of one UTF-8 text, counted by block in a Fenwick tree."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        data = np.frombuffer(text, dtype=np.uint8)
        letters = _LETTERS[data]
        self.block = block
        self.points = (data & 0xC0) != 0x80
        self.units = self.points.copy()
        self.units[1:] &= ~(letters[1:] & letters[:-1])
        starts = np.arange(0, len(data), block)
        self.tree = np.zeros((len(starts) + 1, 2), dtype=np.int64)
        if len(starts):
            self.tree[1:, 0] = np.add.reduceat(self.units, starts, dtype=np.int64)
            self.tree[1:, 1] = np.add.reduceat(self.points, starts, dtype=np.int64)
        self.n_units = int(self.tree[:, 0].sum())
        step = 1
        while 2 * step <= len(starts):
            parents = np.arange(2 * step, len(starts) + 1, 2 * step)
            self.tree[parents] += self.tree[parents - step]
            step *= 2

    def cut(self, units: int) -> tuple[int, int]:
        """(byte, code point) at which the first ``units`` units end."""
        if units >= self.n_units:
            return len(self.units), self._points_before(len(self.tree) - 1)
        node, left, points = 0, units, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            after = node + step
            if after < len(self.tree) and self.tree[after, 0] <= left:
                node = after
                left -= int(self.tree[after, 0])
                points += int(self.tree[after, 1])
            step //= 2
        first = node * self.block
        byte = first + int(np.flatnonzero(self.units[first:first + self.block])[left])
        return byte, points + int(np.count_nonzero(self.points[first:byte]))

    def _points_before(self, node: int) -> int:
        points = 0
        while node:
            points += int(self.tree[node, 1])
            node &= node - 1
        return points


def _draws(seed: int, name: str) -> list[int]:
    """Four evenly distributed 32-bit numbers that depend on nothing but the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    return np.frombuffer(digest, dtype=">u4", count=4).tolist()


def rearrange(text: str, name: str, seed: int, plain_percent: int, suffix_first_percent: int):
    """(number of units, form, code points of the prefix, of the middle, rearranged text) of one document."""
    data = text.encode()
    tree = BlockTree(data)
    first, second, plain, suffix_first = _draws(seed, name)
    if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return tree.n_units, "plain", None, None, text
    cuts = sorted((first % (tree.n_units + 1), second % (tree.n_units + 1)))
    (a, prefix_chars), (b, both_chars) = (tree.cut(c) for c in cuts)
    prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
    if suffix_first % 100 < suffix_first_percent:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return tree.n_units, form, prefix_chars, both_chars - prefix_chars, out


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per input row: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain"
    for ``plain_percent`` of the documents, empty texts, and texts that already
    hold a marker; those stay as they are.  Form and cuts depend only on the
    seed and the id, so rows that repeat an id and text get equal results.  A
    null text is empty; a null id counts as an empty one.  Texts of any length
    are cut whole.  Other columns are left out, whatever their names.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = small_batches(docs).select(
        F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(2)):
                part = batch.slice(first, last - first)
                made = [rearrange(text, name, seed, plain_percent, suffix_first_percent)
                        for name, text in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                n, form, prefix, middle, output = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(
        rearranged, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text, read back from a rearranged one; its parts hold no markers."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(output))
