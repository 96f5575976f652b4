"""Similar groups, repeated passages, chat format, page text and classifiers on small rows, odd ones included."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from takt.llm.chat_format import conversation_digests, format_conversations, format_turns, parse
from takt.llm.html_text import Page, main_text
from takt.llm.jaccard_join import Similarity, cheapest_boundary, one_per_group, similar_groups
from takt.llm.line_dedup import _windows, _without, lines_of, remove_repeated_passages
from takt.llm.quality import good_documents, score_quality
from takt.llm.toxicity import score_toxicity
from tests.llm.brute import spaced_words, windows

SCHEMA = "doc_id long, text string, key string, root int"


def changed(words, edits, seed):
    random.seed(seed)
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = f"new{random.random()}"
    return " ".join(words)


def expected_groups(rows, percent, width):
    sets = [set(windows(spaced_words(text), width)) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    first = {g: min((rows[i][0] for i, x in enumerate(group) if x == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), first[g]) for i, g in enumerate(group)), key=str)


@pytest.mark.parametrize("percent,width", [(80, 5), (90, 3)])
def test_similar_groups_match_all_pairs(spark, percent, width):
    texts = [None, "", "a", "A", "a b", "a b c", "  a\tb c "]
    for size in (12, 14, 24, 33, 60, 150, 400):
        base = [f"w{size}x{i}" for i in range(size)]
        texts += [" ".join(base), " ".join(base), " ".join(base[:-1]), " ".join(base[2:])]
        texts += [changed(base, edits, seed) for edits in (1, 2, 3, 5) for seed in range(4)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, "a", None, None), (None, "a b", None, None), (None, "zz", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, similar_groups(docs, percent, width).collect()), key=str)
    assert found == expected_groups(rows, percent, width)
    if width == 5:
        kept = one_per_group(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.where("doc_id is not null").select("doc_id").distinct().collect()) == sorted(
            {c for i, _, c in found if i is not None and i == c})


@pytest.mark.parametrize("percent,width", [(80, 5), (90, 3)])
def test_many_changed_copies_of_one_text_match_all_pairs(spark, percent, width):
    random.seed(7)
    base, rows = [f"w{i}" for i in range(110)], []
    for i in range(160):
        words = list(base)
        for place in random.sample(range(0, 110, 6), random.randrange(1, 7)):
            words[place] = random.choice(["the", "of"])
        rows.append((i, " ".join(words), "x", 0))
    found = sorted(map(tuple, similar_groups(spark.createDataFrame(rows, SCHEMA), percent, width).collect()), key=str)
    expected = expected_groups(rows, percent, width)
    assert found == expected
    assert 1 < len({group for _, _, group in expected}) < len(rows)


@pytest.mark.parametrize("percent,width", [(80, 5), (90, 3)])
def test_texts_in_one_template_match_all_pairs(spark, percent, width):
    random.seed(11)
    template, rows = [f"t{i}" for i in range(200)], []
    for i in range(120):
        body = [f"b{i}x{j}" for j in range(random.choice([4, 8, 15, 25, 32]))]
        rows.append((i, " ".join(template + body), "x", 0))
        if i % 4 == 0:  # a near copy, which may lie on the other side of the limit
            rows.append((1000 + i, changed(template + body, random.randrange(1, 6), i), "x", 0))
    found = sorted(map(tuple, similar_groups(spark.createDataFrame(rows, SCHEMA), percent, width).collect()), key=str)
    expected = expected_groups(rows, percent, width)
    assert found == expected
    assert 1 < len({group for _, _, group in expected}) < len(rows)


def test_boundary_follows_cost():
    similarity = Similarity(90)
    assert cheapest_boundary({15: 100}, similarity) > 15  # 16 subsets are cheaper than lists
    assert cheapest_boundary({45: 100}, similarity) <= 40  # thousands of subsets are not


PASSAGE = "It was a long way to the old mill. Nobody had walked it since the spring. The bridge had fallen into the river."


def test_later_copies_of_a_passage_go(spark):
    rows = [
        (5, f"Mine alone. {PASSAGE} And my own end.", "a", 1), (2, f"First here.\n{PASSAGE}\nThe end.", "b", 2),
        (7, PASSAGE, None, None), (8, None, "c", 3), (9, "", "d", 4), (10, "Yes. No. Yes.", "e", 5), (11, "Yes. No. Yes.", "f", 6),
        (12, "Other text without copies, which is long enough to count as a window of its own.", "g", 7),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(found) == len(rows)
    assert found[5].text == "Mine alone. And my own end." and found[5].lines_removed == 3
    assert found[7].text == ""
    for row in rows:
        if row[0] not in (5, 7):
            assert tuple(found[row[0]]) == (*row, 0)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_short_lines_go_and_headings_stay(spark):
    verse = "\n".join(f"line {i}" for i in range(30))
    rows = [(1, f"One.\n{verse}\nEnd one.", "", 0), (2, f"Two.\n{verse}\nEnd two.", "", 0),
            (3, " Aims\nMeans\nEnds\nthree ", "", 0), (4, " Aims\nMeans\nEnds\nfour ", "", 0)]
    found = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("Two.\nEnd two.", 30), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_passages_inside_long_sentences_go():
    random.seed(3)
    shared = [f"word{i}" for i in range(51)]
    for n in range(200):
        texts = [" ".join([f"a{n}x{i}" for i in range(random.randrange(40))] + shared + [f"b{n}x{i}" for i in range(random.randrange(40))]),
                 " ".join([f"c{n}x{i}" for i in range(random.randrange(40))] + shared + [f"d{n}x{i}" for i in range(random.randrange(40))])]
        text, line, window = _windows(pa.array(texts))
        known = set(window[text == 0].tolist())
        left, cut = _without(texts[1], [(k, k) for k, w in zip(line[text == 1].tolist(), window[text == 1].tolist()) if w in known])
        assert cut == 1 and len(set(left.split()) & set(shared)) <= 31
        assert [w for w in left.split() if w not in shared] == [w for w in texts[1].split() if w not in shared]
        random.shuffle(shared)


def test_every_covered_line_goes_and_no_other(spark):
    """Made-up documents of few different lines, so that most passages repeat, against a search of all places."""
    random.seed(8)
    texts = ["".join(random.choice(["one two.\n", "Three!\n", "four five six\n", "\n", "7\n"]) for _ in range(random.randrange(12)))
             for _ in range(60)] + [None, "", "one two.\nThree!\n7\nend", "one two.\n" * 9]
    rows = [(i if i != 50 else None, t, i, "k") for i, t in enumerate(texts)]
    order = sorted(range(len(texts)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    seen, expected = set(), {}
    for i in order:
        parts = lines_of(texts[i])
        with_words = [k for k, part in enumerate(parts) if spaced_words(part)]
        gone = set()
        for at in range(max(len(with_words) - 2, min(len(with_words), 1))):
            places = with_words[at:at + 3]
            window = tuple(tuple(spaced_words(parts[k])) for k in places)
            gone.update(places if window in seen else [])
            seen.add(window)
        expected[i] = "".join(part for k, part in enumerate(parts) if k not in gone).strip() if gone else texts[i]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long, copy_id string")
    found = remove_repeated_passages(docs, least_words=0, least_phrase_words=0)
    assert found.columns == ["doc_id", "text", "key", "copy_id", "lines_removed"]
    assert {r.key: r.text for r in found.collect()} == expected


pieces = st.lists(st.sampled_from(["a", "B", "é", ".", "! ", "?", " ", "\n", "\t", "\u00a0", "a b c d. "]), max_size=30).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | pieces, max_size=6))
def test_windows_are_three_lines_with_words(texts):
    expected = []
    for i, text in enumerate(texts):
        lines = [words for line in lines_of(text) if (words := spaced_words(line))]
        spans = [lines[k:k + 3] for k in range(max(len(lines) - 2, 1))] if lines else []
        expected += [(i, k, str(span)) for k, span in enumerate(spans)]
    text, line, window = _windows(pa.array(texts, pa.string()))
    assert list(zip(text.tolist(), line.tolist())) == [e[:2] for e in expected]
    assert len(set(window.tolist())) == len({e[2] for e in expected}) == len(set(zip(window.tolist(), [e[2] for e in expected])))


# Made-up turns: pieces of the format itself, in any order.
marks = st.lists(st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "[", "<", "s>", " ", "\n", "é"]),
                 max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", ""]) | marks, marks), max_size=5))
def test_turns_are_read_back(turns):
    formatted, loss = format_turns(turns)
    assert [turn[:2] for turn in parse(formatted)] == turns
    assert len(loss) == sum(role == "assistant" for role, _ in turns)
    assert formatted.count("[INST]") == sum(role == "user" for role, _ in turns)


def test_conversations_in_turn_order(spark):
    # Made-up chat turns.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (None, None, "assistant", "é</s>"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    assert {r.conv_id: r.formatted for r in formatted.collect()}[1] == "[INST] a [/INST]\n<s> b </s>\n<s> c </s>"
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars, digests[None].loss_chars) == (3, 2, 0, 5)
    assert conversation_digests(format_conversations(turns.limit(0))).count() == 0


def test_articles_without_templates(spark):
    box = "<div class=x><ul><li>Read also</li><li>Best of the week</li></ul></div>"
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu</nav>{box}<div><p>Text &amp; more\n {n}"
            "<p><b>Next</b> line<br>here</div><!-- <p>no --><footer>&copy;</footer></body>")
    rows = [(i, f"https://a.example/{i}", page.format(box=box, n=i)) for i in range(8)]
    rows += [(20, "https://b.example/", page.format(box=box, n=1)), (21, None, None), (22, "x", "a < b &lt;p&gt; <p>c"), (22, "", ""),
             (23, "https://b.example/2", "<article><h1>T</h1><div class='comments'>no</div><p>a</p></article><p>out</p>")]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
             if r.url != ""}
    assert all(texts[i] == f"Text & more {i}\nNext line here" for i in range(8))
    assert texts[20] == "Read also\nBest of the week\nText & more 1\nNext line here"  # seen once on that host
    assert (texts[21], texts[22], texts[23]) == ("", "a < b <p>\nc", "T\na")
    assert Page("<p>" + "x " * 200_000).text() == " ".join("x" * 200_000)


def test_templates_go_on_hosts_of_any_size(spark):
    box = "<div class=x>Read also</div>"
    rows = [(i, f"https://a.example/{i}", f"<article><p>Text {i}</p>{box if i < 6 else ''}</article>") for i in range(80)]
    rows.append((80, "https://b.example/", f"<article><p>Text</p>{box}</article>"))
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {**{i: f"Text {i}" for i in range(80)}, 80: "Text\nRead also"}


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "site has-sidebar", "no-sidebar", "sticky-footer-wrapper", "sidebar"])
def test_wrappers_named_after_asides_keep_the_article(name):
    page = "<nav>menu</nav><div class='{}'>{}<div class='sidebar'>side</div></div><div class='related'><article>More</article></div>"
    for article in ("<article><h2>T</h2><p>Body of it</article>", "<main><h2>T</h2><p>Body of it</main>", "<div><h1>T</h1><p>Body of it</div>",
                    "<article class='post comments-open'><h2>T</h2><p>Body of it<div class='comments'>no</div></article>"):
        assert Page(page.format(name, article)).text() == "T\nBody of it"


def test_asides_do_not_replace_the_text():
    assert Page("<div>The text itself</div><div class='related-posts'><article>Teaser</article></div>").text() == "The text itself"
    assert Page("<article>Short</article><div id='comments'><article class='comment-body'>A longer comment</article></div>").text() == "Short"
    assert Page("<article class='post comments-open'>a</article><article class='post comments-open'>b b</article>").text() == "a\nb b"


def test_classifiers_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    for scores, label, least in ((score_quality(docs, labels), "quality", 0.95), (score_toxicity(docs, labels), "toxic", 0.9)):
        found = scores.join(labels, "doc_id").where("held_out").collect()
        assert len(found) > 40 and sum(r.predicted == r[label] for r in found) >= least * len(found)
        assert scores.count() == docs.count()


def test_classifiers_take_odd_rows(spark, sf001):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 0, 1), (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, "fine words", "a", 0), (2, "!!", "b", 1), (2, None, None, None), (None, "", None, None), (4, "long " * 50_000, "c", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for score in (score_quality, score_toxicity):
        for some in (labels, labels.limit(0)):
            found = score(docs, some).collect()
            assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.held_out is not None for r in found)
    assert good_documents(docs, labels).columns == docs.columns


def test_article_text_with_telling_names_stays():
    page = "<body><nav>m</nav><article><h1>T</h1><section id='notice-period'><p>Kept</p></section><ul class='menu-items'><li>Soup</li></ul>{}</article>"
    assert Page(page.format("")).text() == "T\nKept\nSoup"
    assert Page(page.format("<div class='ad'>Buy</div><div class='comment-list'>Nice!</div>")).text() == "T\nKept\nSoup"


@pytest.mark.parametrize("odd", ["<a ", "<!", "<div>", "<div>x ", "<a '\"", "<article>", "</div>"])
def test_odd_pages_take_time_in_proportion_to_their_length(odd):
    """Made-up markup that never ends; the quadratic time of a naive parser would be minutes."""
    import time
    begin = time.process_time()
    Page("<p>text</p>" + odd * (400_000 // len(odd))).text()
    Page("<" + "x" * 400_000).text()
    assert time.process_time() - begin < 10
