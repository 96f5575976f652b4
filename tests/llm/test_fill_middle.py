"""Fill-in-the-middle texts against a version that lists all units, and exact restoration."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from takt.llm.fill_middle import BlockTree, fill_in_middle, restored
from takt.llm.jobs import fill_in_middle_digests


def units_of(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)


def expected(doc_id, text):
    """(n, form, prefix code points, middle code points, output) by counting units one by one."""
    text = text or ""
    units = units_of(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(alphabet="aZ9 \nż漢😀<P", max_size=60), st.integers(1, 9))
@settings(max_examples=200, deadline=None)
def test_every_cut_of_a_text(text, block):
    units, tree = units_of(text), BlockTree(text.encode(), block)
    assert tree.n_units == len(units)
    for k in range(len(units) + 1):
        head = "".join(units[:k])
        assert tree.cut(k) == (len(head.encode()), len(head))


def test_rows_match_the_plain_version(spark):
    texts = [None, "", "a", " ", "ab cd", "a <P> b", "<", "<P", "x<S", "Zażółć gęślą jaźń 漢字 😀 end", "word " * 40_000, "q" * 300_000]
    rows = [(i * 40 + k, t, "id", 1) for i in range(12) for k, t in enumerate(texts)] + [(None, "no id", "n", 2), (3, "a", "again", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string, n int")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = sorted((tuple(r) for r in made.collect()), key=str)
    assert got == sorted(((i, *expected(i, t)) for i, t, *_ in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = made.select("doc_id", restored(made.output, made.form).alias("text")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, t or "") for i, t, *_ in rows), key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_digests_of_stored_documents(spark, which, request):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = [(i, *expected(i, t)[:4], digest(expected(i, t)[4]), digest(t or "")) for i, t in docs]
    assert sorted(map(tuple, fill_in_middle_digests(spark, folder).collect()), key=str) == sorted(want, key=str)
