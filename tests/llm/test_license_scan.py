"""Licence spans against a word-by-word search, and notices with small edits."""

import pytest

from takt.llm.jobs import license_mentions
from takt.llm.license_scan import find_licenses
from takt.llm.license_templates import NOTICES, PHRASES
from tests.llm.brute import plain_words


def phrase_places(text):
    words = plain_words(text)
    return len(words), sorted((at, at + len(p.split()) - 1, label) for p, label in PHRASES.items()
                              for at in range(len(words)) if words[at:at + len(p.split())] == p.split())


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [None, "", "cc", "cc by", "CC-BY cc by, CC BY", "mit license mit licenses MIT\nLicense", "the GNU General  Public license!",
             "żcc by", "gnu general public", "apache license " * 3_000, "by cc", "cc b y", "İ mit license K"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "mit license", 2, "y"), (3, "cc by", 3, "z"), (3, "cc by", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, template string")
    found = find_licenses(docs)
    assert found.columns == ["doc_id", "n_words", "spans"]
    got = [(r.doc_id, r.n_words, [(s.first_word, s.last_word, s.label) for s in r.spans if s.phrase]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(((i, *phrase_places(t)) for i, t, *_ in rows), key=str)
    assert find_licenses(docs.limit(0)).count() == 0


def test_edited_notices_are_one_span(spark):
    label, notice = next(n for n in NOTICES if n[0] == "mit" and len(n[1]) > 100)
    words = notice.split()
    edited = " ".join([*words[:12], "whosoever", *words[12:20], *words[21:]])
    texts = ["so it begins " + notice + " and ends", edited, " ".join(words[:9]), " ".join(reversed(words)), notice + " x " + notice]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.first_word, s.label, s.share) for s in r.spans] for r in find_licenses(docs).collect()}
    n = len(plain_words(notice))
    assert spans[0] == [(3, label, 1.0)]
    assert len(spans[1]) == 1 and spans[1][0][:2] == (0, label) and 0.6 <= spans[1][0][2] < 1
    assert spans[2] == spans[3] == []
    assert spans[4] == [(0, label, 1.0), (n + 1, label, 1.0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mentions_in_stored_documents(spark, which, request):
    folder = request.getfixturevalue(which)
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        n, places = phrase_places(text)
        starts = [p[0] for p in places]
        want.append((doc_id, n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[2] for p in places}))))
    got = license_mentions(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
