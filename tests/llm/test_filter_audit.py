"""Orders of filters against a document-by-document replay, and word counts from the document-term matrix."""

import re
from itertools import permutations

import pyarrow as pa
import pytest

from takt.llm.filter_audit import FILTERS, compare_orders, failed_filters
from takt.llm.jobs import filter_interactions
from takt.llm.term_matrix import dictionary, shard, shared_hashes, with_word_counts


def replay(docs, labels):
    """Apply every order to every document; (part, order, step, counts...) rows."""
    smallest = {}
    for doc_id, text, _ in docs:
        key = (doc_id is None, doc_id or 0)
        smallest[text or ""] = min(smallest.get(text or "", key), key)
    marks = {}
    for doc_id, quality, toxic in labels:
        good, bad = marks.get(doc_id, (False, False))
        marks[doc_id] = (good or quality == 1, bad or toxic == 1)
    failed = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": smallest[text] < (doc_id is None, doc_id or 0)}
        failed.append((lang or "", {f for f in fails if fails[f]}, *(marks.get(doc_id, (0, 0)) if doc_id is not None else (0, 0))))
    out, total = [], {}
    for part in {f[0] for f in failed}:
        for order in permutations(FILTERS):
            gone = [False] * len(failed)
            for step, f in enumerate(order, 1):
                counts = dict.fromkeys(("kept", "removed", "redundant", "unique", "good", "toxic"), 0)
                for i, (p, fails, good, toxic) in enumerate(failed):
                    if p != part:
                        continue
                    counts["unique"] += fails == {f}
                    if f in fails and gone[i]:
                        counts["redundant"] += 1
                    elif f in fails:
                        gone[i] = True
                        counts["removed"] += 1
                        counts["good"] += good
                        counts["toxic"] += toxic
                    counts["kept"] += not gone[i]
                total[part, f] = total.get((part, f), 0) + counts["removed"]
                out.append((part, "".join(order), step, *counts.values(), f))
    return sorted((*row[:-1], total[row[0], row[-1]]) for row in out)


def test_orders_match_a_replay(spark):
    long = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", "a", "A", "a a a", long, long, long.upper(), long + " $5", "x " * 250, "ŻÓŁĆ " * 3, "tab\tand\x0bfeed", long]
    rows = [(i, t, lang, "c") for i, t in enumerate(texts) for lang in ([None, "pl"][i % 2],)]
    rows += [(20, "a", "", "c"), (None, "a", "pl", "c"), (None, "only", "pl", "c"), (5, long, "pl", "c"), (5, "other", "en", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, content string")
    labels = [(1, 1, 0), (2, 0, 1), (2, 1, None), (5, 1, 1), (None, 1, 1), (99, 1, 1)]
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, compare_orders(failed_filters(docs, marked)).collect()))
    assert got == replay([r[:3] for r in rows], labels)
    assert compare_orders(failed_filters(docs.limit(0), marked)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_orders_on_stored_documents(spark, which, request):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert sorted(map(tuple, filter_interactions(spark, folder).collect())) == replay(docs, labels)


@pytest.mark.parametrize("bits", [3, 63])
def test_words_that_share_a_hash_keep_columns_of_their_own(spark, bits):
    texts = ["a b a", None, "", " a  c d e f g h i j k ", "b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = dictionary(docs, bits=bits)
    assert sorted(r.word for r in words.collect()) == list("abcdefghijk")
    rows = shard(pa.array(texts), shared_hashes(words), bits)
    assert rows.ends.tolist() == [0, 2, 2, 2, 12, 13] and sorted(rows.counts[:2].tolist()) == [1, 2]
    assert len(set(rows.columns.tolist())) == 11
    got = with_word_counts(docs, bits=bits).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, 3, 2), (1, 0, 0), (2, 0, 0), (3, 10, 10), (4, 1, 1)]
