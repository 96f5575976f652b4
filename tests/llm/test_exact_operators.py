"""Operators with exact answers against plain-Python versions, on rows with nulls, repeats and odd text."""

import hashlib
import struct
import zlib
from collections import Counter

import pytest

from takt.llm.decontamination import build_index, contaminated, decontaminate, find_phrases, phrases
from takt.llm.exact_dedup import exact_duplicates
from takt.llm.packing import pack, write_buckets
from takt.llm.token_counts import at_limits, context_limits, length_histogram
from takt.llm.tokens import UnitTokenizer, tokenizer_path
from tests.llm.brute import LOWER, phrase_hits

LONG = " ".join(f"word{i % 977} x" for i in range(6000))
# Made-up texts: capitals, accents, control characters, special-token strings and repeats.
TEXTS = [
    None, "", " \t\n", "one", "One", "ONE", "É", "é", "a b c d e f g h i j k l", "A b, c. d e; f g h i j k\nl m",
    "x a b c d e f g h i j", "it's don't 'tis we'll 42 7x", "½ ＡＢ ß ſ Σας é à,b", "<|endoftext|> a <|startoftext|>",
    "wor d next\u0085line", "\x00\x1f,;", "naïve, café... ÀÉ×÷þ!", "🙂🙂 ok🙂.", LONG, LONG, LONG.upper(),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(3, "one", "x", 1), (None, "one", None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length int").repartition(3)


def test_tokens_are_those_of_the_library(docs):
    import pyarrow as pa
    units = UnitTokenizer(tokenizer_path())
    for texts in (TEXTS, [t for t in TEXTS if "<|" not in (t or "")]):
        ids, offsets = units.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == units.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_pieces_rebuild_every_document(docs):
    tokenizer = UnitTokenizer(tokenizer_path()).tokenizer
    pieces = pack(docs, tokenizer_path(), longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and len(p.ids) == 4 * p.length for p in pieces)
    rebuilt, text = Counter(), []
    for p in pieces:  # a document's pieces follow each other
        text.extend(struct.unpack(f"<{p.length}I", p.ids))
        if len(text) == p.doc_tokens:
            rebuilt[p.doc_id, zlib.crc32(str(text).encode())] += 1
            text = []
        else:
            assert len(text) < p.doc_tokens
    expected = Counter((r.doc_id, zlib.crc32(str([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]).encode()))
                       for r in docs.collect())
    assert rebuilt == expected


def test_context_limits_match_direct_sums(docs):
    tokenizer = UnitTokenizer(tokenizer_path()).tokenizer
    lengths = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    rows = context_limits(length_histogram(docs, tokenizer_path())).collect()
    assert {r.tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.documents == lengths.count(r.tokens)
        assert r.documents_over == sum(n > r.tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.tokens) for n in lengths)
        assert r.truncated_tokens + r.lost_tokens == sum(lengths)
        assert r.whole_tokens == sum(n for n in lengths if n <= r.tokens)
        assert r.quantile == pytest.approx(sum(n <= r.tokens for n in lengths) / len(lengths))


@pytest.mark.parametrize("hash_all", [True, False])
def test_exact_duplicates(docs, hash_all):
    groups = {}
    for r in docs.collect():
        groups.setdefault((r.text or "").translate(LOWER), []).append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), i == keep, digest if hash_all or len(ids) > 1 else None) for i in ids)
    found = exact_duplicates(docs, hash_all=hash_all).collect()
    if not hash_all:  # a shared length and beginning also has a text hashed
        found = [r if r.group_size > 1 else (*r[:4], None) for r in found]
    assert Counter(map(tuple, found)) == expected


def test_phrases_are_found_where_they_stand(spark, docs):
    items = [(1, "b c d e"), (1, "zz"), (2, None), (3, "ONE"), (4, "f, g h i j k l m n"), (None, "42 7x"), (10, "word1 x word2 x word3")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = Counter((r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in contaminated(docs, bench, 4).collect())
    named = [(n, t) for n, t in items if n is not None]
    for r in docs.collect():
        n, hit, names = phrase_hits(r.text, items, 4)
        key = (r.doc_id, n, hit, tuple(phrase_hits(r.text, named, 4)[2]))
        assert found[key] > 0, key
        found[key] -= 1
    assert not any(found.values())
    kept = decontaminate(docs, bench, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 6, 7, 12, 13, 14, 15, 16, 17}


def test_blocks_and_slop(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(1, "a c d f"), (2, "b c d e f")], "item_id long, text string")
    index, wanted = build_index(docs), phrases(bench, 4)
    whole = sorted(map(str, find_phrases(index, wanted).collect()))
    near = {r.id: r["items"] for r in find_phrases(index, wanted, slop=2).collect() if r.n_hit}
    assert near[8] == near[9] == ["1", "2"] and near[10] == ["1", "2"]
    monkeypatch.setattr("takt.llm.decontamination.PHRASES_AT_ONCE", 1)
    assert sorted(map(str, find_phrases(index, wanted).collect())) == whole


def test_empty_tables(spark, docs):
    none, bench = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert pack(none, tokenizer_path()).count() == exact_duplicates(none).count() == 0
    assert context_limits(length_histogram(none, tokenizer_path())).count() == 0
    assert contaminated(none, bench).count() == 0
    assert decontaminate(docs, bench).count() == docs.count()


def test_any_context_limit_can_be_asked_for(spark):
    lengths = [0, 3, 3, 700, 5000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "tokens long, documents long")
    asked = [1, 3, 2048, 2048, 9000]
    rows = {r.tokens: r for r in at_limits(histogram, asked).collect()}
    assert set(rows) == set(asked)
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit) and r.documents_over == sum(n > limit for n in lengths)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert r.whole_tokens == sum(n for n in lengths if n <= limit)
        assert r.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    (nothing,) = at_limits(histogram.limit(0), [5]).collect()
    assert (nothing.truncated_tokens, nothing.quantile) == (0, None)


def test_buckets_hold_sequences_of_one_length(spark, docs, tmp_path):
    pieces = pack(docs, tokenizer_path(), longest=64)
    write_buckets(pieces, f"{tmp_path}/buckets")
    assert {f.name for f in (tmp_path / "buckets").iterdir() if f.is_dir()} == {
        f"length={r.length}" for r in pieces.select("length").distinct().collect()}
    back = spark.read.parquet(f"{tmp_path}/buckets")
    assert back.where("octet_length(ids) <> 4 * length").count() == 0
    columns = ["doc_id", "start", "length", "ids"]
    assert Counter(map(tuple, back.select(columns).collect())) == Counter(map(tuple, pieces.select(columns).collect()))
