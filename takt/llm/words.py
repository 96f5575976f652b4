"""Words of whole texts as 64-bit hashes, computed column-wise with numpy.

An Arrow string column is one long byte buffer with offsets.  Words are runs of
bytes that a 256-entry table marks as word bytes, so splitting, lower-casing and
hashing a thousand texts takes a handful of array operations and no loop over
words.  UTF-8 keeps this exact: the bytes of characters above U+007F are all
0x80 or more, and no separator has such a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; numpy needs about 40 times as much for a moment.
SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are whatever stands between spaces, tabs and line breaks.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of digits, letters a-z and characters above U+007F.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 2 * len(_POWERS)), _FACTOR, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each, one row at least, that cover the column."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(lengths):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield first, last
        first = last
    # Memory kept for a later batch counts against the executor, whatever runs there next.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def run_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses from one text to the next."""
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(inside)]
    before[firsts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    after[lasts] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every run; the runs, ascending, hold all of ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.zeros(len(starts), dtype=np.int64)
    np.cumsum(lengths[:-1], out=firsts[1:])
    place = np.arange(len(data), dtype=np.int32)
    place -= np.repeat(firsts.astype(np.int32), lengths)
    values = _BYTE_VALUES[data]
    values *= _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))


def sequence_hashes(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A hash of every sequence of words; one begins at each of ``firsts``, the first of them at 0."""
    if not len(firsts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(firsts, len(words)))
    place = np.arange(len(words)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(words * _powers(int(lengths.max()))[place], firsts) + lengths.astype(np.uint64))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the n + 1 offsets of each text's words.

    Only A-Z are lower-cased.  A null text has no words.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    starts, ends = run_bounds(inside, offsets)
    return run_hashes(data[inside], starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words within a text, and their n + 1 offsets.

    A text with fewer words, but not none, has one hash: that of its whole sequence.
    """
    counts = np.diff(offsets)
    n_windows = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(n_windows, out=out[1:])
    first = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], n_windows)
    length = np.repeat(np.minimum(counts, width), n_windows)
    total = length.astype(np.uint64)
    for k in range(width):
        has = length > k
        word = words[np.where(has, first + k, 0)] if len(words) else np.zeros(0, np.uint64)
        total = np.where(has, mix(total * _FACTOR + word), total)
    return total, out


class HashIndex:
    """Numbers distinct non-zero 64-bit hashes in the order they are added; a numpy hash table that grows with them."""

    def __init__(self):
        self.size = 0
        self._resize(12)

    def _resize(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.zeros(1 << bits, np.int32)

    def _slots(self, hashes: np.ndarray, step: int) -> np.ndarray:
        return ((hashes >> np.uint64(64 - self.bits)).astype(np.int64) + step) & (len(self.keys) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 where it is unknown."""
        out = np.full(len(hashes), -1, np.int32)
        left, step = None, 0
        while left is None or len(left):
            sought = hashes if left is None else hashes[left]
            slots = self._slots(sought, step)
            there = self.keys[slots]
            hit = there == sought
            if left is None:
                out[hit] = self.rows[slots[hit]]
                left = np.flatnonzero(~hit & (there != 0))
            else:
                out[left[hit]] = self.rows[slots[hit]]
                left = left[~hit & (there != 0)]
            step += 1
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number new hashes; they are distinct and none is known yet."""
        if 2 * (self.size + len(hashes)) > len(self.keys):
            taken = self.keys != 0
            keys, rows = self.keys[taken], self.rows[taken]
            self._resize(int(2 * (self.size + len(hashes))).bit_length())
            self._place(keys, rows)
        self._place(hashes, np.arange(self.size, self.size + len(hashes), dtype=np.int32))
        self.size += len(hashes)

    def _place(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        left, step = np.arange(len(hashes)), 0
        while len(left):
            slots = self._slots(hashes[left], step)
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[left[free]]
            won = free & (self.keys[slots] == hashes[left])
            self.rows[slots[won]] = rows[left[won]]
            left, step = left[~won], step + 1
