"""Token ids of whole texts, each distinct word tokenized once per worker.

A text's ids are the ids of its units in order, where units are cut at white
space and between a letter or digit and ASCII punctuation: the tokenizer this
module is for never joins characters across such a place.  Natural text repeats
its words, so a worker keeps the ids of the units it has met and looks them up,
many times faster than tokenizing every occurrence.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from takt.llm.words import LOWER, SPACED, HashIndex, run_bounds, run_hashes, text_bytes, text_slices

WORD_TOKENIZER = "word_bpe_49k.json"
#: Units a worker remembers before it starts afresh (about 70 bytes each).
REMEMBERED_UNITS = 2_000_000

_ALNUM_ASCII = np.zeros(256, dtype=bool)
_ALNUM_ASCII[0x30:0x3A] = _ALNUM_ASCII[0x61:0x7B] = True
#: Punctuation that always starts a new token after a letter or digit; an apostrophe may not.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[0x21:0x30] = _BREAKS[0x3A:0x41] = _BREAKS[0x5B:0x61] = _BREAKS[0x7B:0x7F] = True
_BREAKS[0x27] = False
#: Second bytes of the capitals from U+00C0 to U+00DE, whose first byte is 0xC3; 0x97 is a sign.
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[0x80:0x9F] = True
_CAPITALS[0x97] = False
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[0x80:0xC0] = True
_LETTERS[[0x97, 0xB7]] = False
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: Byte-level vocabularies write bytes that don't print as characters from U+0100 on.
_PRINTING = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTING}))}


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class UnitTokenizer:
    """Tokenizes Arrow string columns with a lower-casing word tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.known = HashIndex()
        self.ids = np.zeros(0, self.id_type)
        self.firsts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        # A unit of small Latin letters is one word that normalising and splitting leave as it is.
        texts = [u.decode("utf-8", "replace") for u in units]
        ids = [[t.id for t in self.model.tokenize(
                   text if text.isascii() else u.decode("latin-1").translate(_BYTE_NAMES))]
               if _PLAIN.fullmatch(text) else None for u, text in zip(units, texts)]
        other = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(other, self.tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False)):
            ids[i] = e.ids
        self.known.add(hashes)
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        self.firsts = np.concatenate([self.firsts, len(self.ids) + np.cumsum(lengths, dtype=np.int32) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter((t for x in ids for t in x), self.ids.dtype)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and the n + 1 offsets of each text's ids."""
        if any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            encoded = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            offsets = np.concatenate([[0], np.cumsum([len(e.ids) for e in encoded], dtype=np.int64)])
            return np.fromiter((t for e in encoded for t in e.ids), self.ids.dtype), offsets
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        after_c3 = np.zeros(len(data), dtype=bool)
        after_c3[1:] = data[:-1] == 0xC3
        data[after_c3 & _CAPITALS[data]] += 0x20
        inside = SPACED[data]
        starts, ends = run_bounds(inside, offsets)
        cuts = np.flatnonzero((_ALNUM_ASCII[data] | after_c3 & _LETTERS[data])[:-1] & _BREAKS[data[1:]]) + 1
        cuts = cuts[~np.isin(cuts, offsets)] if len(cuts) else cuts
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        hashes = run_hashes(data[inside], starts, ends)
        rows = self.known.find(hashes)
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            new, where = np.unique(hashes[unknown], return_index=True)
            if self.known.size + len(new) > REMEMBERED_UNITS:
                self.forget()
                new, where = np.unique(hashes, return_index=True)
                unknown = np.arange(len(hashes))
            raw = data.tobytes()
            self._learn(new, [raw[starts[w]:ends[w]] for w in unknown[where].tolist()])
            rows[unknown] = self.known.find(hashes[unknown])
        lengths = self.lengths[rows]
        ends_at = np.zeros(len(rows) + 1, dtype=np.int64)
        np.cumsum(lengths, out=ends_at[1:])
        from_ids = np.repeat(self.firsts[rows] - ends_at[:-1], lengths)
        from_ids += np.arange(len(from_ids))
        return self.ids[from_ids], ends_at[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=2)
def worker_tokenizer(path: str) -> UnitTokenizer:
    """The tokenizer of this Python worker, loaded once and kept with what it has learnt."""
    return UnitTokenizer(path)


def encoded_slices(texts: pa.Array, path: str):
    """Yields (first row, last row, ids, offsets) over a whole column, a few MB at a time."""
    tokenizer = worker_tokenizer(path)
    for first, last in text_slices(texts):
        yield first, last, *tokenizer.encode(texts.slice(first, last - first))
