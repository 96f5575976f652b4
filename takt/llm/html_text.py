"""The main text of web pages, freed from the templates of their sites.

Every site repeats its menus, banners and boxes on many pages.  The subtrees of
each page are hashed and counted per host; those that recur on many different
pages of the host are deleted.  Elements whose name or class says that they are
not part of an article are left out on any page, unless they hold the article:
wrappers are often named after the sidebar or footer they make room for.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.operators.joins import bounded_broadcast
from takt.session import materialize

#: A subtree belongs to the template when it is on so many different pages of a host, however large the host.
LEAST_PAGES = 5

# Possessive repeats, and a tag or comment that never ends taking all the rest, keep odd pages linear.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote dt dd li td th figcaption caption".split())
_CONTAINERS = frozenset(
    "html body main article section div header footer nav aside form ul ol dl table tbody thead tfoot tr figure "
    "address details fieldset hr".split())
_ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer comment comments disqus share sharing social related newsletter "
    "subscribe popup modal".split())
#: Inside an article only whole names count, so that "notice-period" or "menu-items" stays.
_ASIDE_IN_ARTICLE = _ASIDE_NAMES | frozenset(
    "comment-list comments-area comments-section related-posts share-buttons social-links cookie-banner cookie-notice "
    "newsletter-signup".split())
_MODULUS, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681


class Page:
    """The text pieces of a page in order, and which of them each element spans."""

    def __init__(self, source: str | None):
        self.pieces: list[str | None] = []  # None: a block begins or ends
        self.aside: list[tuple[int, int]] = []
        self.named: list[tuple[int, int, frozenset[str], bool]] = []  # asides by name: the words, and if one is a whole name
        self.titles: list[int] = []
        self.main: dict[str, list[tuple[int, int]]] = {"article": [], "main": []}
        self.subtrees: list[tuple[int, int, int]] = []
        self.open: list[tuple[str, int, str, bool, frozenset[str]]] = []
        self.n_open: Counter[str] = Counter()
        self.running = [(0, 0)]  # hash of the pieces so far, and number of those with text
        source, at = source or "", 0
        for m in _TOKEN.finditer(source):
            if m.start() > at:
                self.pieces.append(html.unescape(source[at:m.start()]))
            at = m.end()
            if m["tag"]:
                self._tag(m["tag"].lower(), bool(m["close"]), m["attributes"])
        self.pieces.append(html.unescape(source[at:]))
        while self.open:
            self._close()
        if self.named:
            self._keep_wrappers()
        self.aside += [(start, end) for start, end, *_ in self.named]

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        block = tag in _TEXT_BLOCKS or tag in _CONTAINERS
        if block:
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append(" ")
        if closes:
            if self.n_open[tag]:
                while self._close() != tag:
                    pass
        elif tag not in _VOID:
            if block and self.n_open["p"]:  # a paragraph ends where a block begins
                while self._close() != "p":
                    pass
            names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower() if attributes else ""
            inside = self.n_open["article"] or self.n_open["main"]
            aside = (tag in _ASIDE_TAGS and tag != "form") or (tag == "header" and not inside)
            words = frozenset()
            if names and tag not in ("html", "body"):
                words = (_ASIDE_IN_ARTICLE.intersection(names.split()) if self.n_open["article"]
                         else _ASIDE_NAMES.intersection(re.split(r"[^a-z]+", names)))
            if tag == "h1":
                self.titles.append(len(self.pieces))
            self.n_open[tag] += 1
            self.open.append((tag, len(self.pieces), names, aside, words | {"form"} if tag == "form" else words))

    def _close(self) -> str:
        tag, start, names, aside, words = self.open.pop()
        self.n_open[tag] -= 1
        end = len(self.pieces)
        if tag in self.main:
            self.main[tag].append((start, end))
        if aside:
            self.aside.append((start, end))
        elif words:
            self.named.append((start, end, words, not words.isdisjoint(names.split())))
        elif tag in _CONTAINERS and tag not in self.main and tag not in ("html", "body"):
            if text := self._hash(start, end):
                key = xxhash.xxh64_intdigest(f"{tag} {names} {text}") - (1 << 63)
                self.subtrees.append((key, start, end))
        return tag

    def _hash(self, start: int, end: int) -> int | None:
        """A hash of the text of these pieces, whatever its white space; None without text.

        It is the difference of two running hashes, so nested elements don't read their text again.
        """
        for piece in self.pieces[len(self.running) - 1:]:
            before, n = self.running[-1]
            words = " ".join(piece.split()) if piece else ""
            if words:
                before, n = (before * _BASE + xxhash.xxh64_intdigest(words)) % _MODULUS, n + 1
            self.running.append((before, n))
        (first, first_n), (last, last_n) = self.running[start], self.running[end]
        if first_n == last_n:
            return None
        return (last - first * pow(_BASE, last_n - first_n, _MODULUS)) % _MODULUS

    def _keep_wrappers(self) -> None:
        """Take the elements that are or hold the page's article or main element off the named asides.

        The page's article is the one with the title, else the longest; one
        without the title must be longer than the text beside all asides, so a
        teaser doesn't replace the text.  Where no article has the title, what
        holds the title and most of the text, or all of it, is a wrapper too.
        """
        def holds(outer: tuple, inner: tuple) -> bool:
            return outer[0] <= inner[0] and inner[1] <= outer[1]

        def size(start: int, end: int) -> int:
            return sum(len(x.strip()) for x, hidden in zip(self.pieces[start:end], firm[start:end]) if x and not hidden)

        def beside() -> int:
            """Length of the text in the main element, else on the page, that is in no aside."""
            shown = bytearray(b"\1" * len(firm)) if mains else bytearray(firm)
            for start, end in mains:
                shown[start:end] = firm[start:end]
            for start, end, *_ in self.named:
                shown[start:end] = b"\1" * (end - start)
            return sum(len(x.strip()) for x, hidden in zip(self.pieces, shown) if x and not hidden)

        def titled(span: tuple) -> bool:
            return any(span[0] <= at < span[1] and not firm[at] for at in self.titles)

        firm = bytearray(len(self.pieces))
        for start, end in self.aside:
            firm[start:end] = b"\1" * (end - start)
        mains = [x for x in self.main["main"] if not all(firm[x[0]:x[1]])]
        self.named = [x for x in self.named if not any(holds(x, main) for main in mains)]
        articles = [x for x in self.main["article"] if not all(firm[x[0]:x[1]])
                    and (not mains or any(holds(main, x) for main in mains))]
        if not any(map(titled, articles)):
            while wrappers := [x for x in self.named if x[:2] not in articles and (not mains or any(holds(main, x) for main in mains))]:
                best = max(wrappers, key=lambda x: (titled(x), size(*x[:2])))
                left, held = beside(), size(*best[:2])
                if not held or (left and not (titled(best) and held > left)):
                    break
                self.named.remove(best)
        if not any(holds(x, article) for x in self.named for article in articles):
            return
        around = {x: [y for y in self.named if holds(y, x)] for x in articles}
        whole = {x: sum(y[3] for y in around[x]) for x in articles}
        best = max(articles, key=lambda x: (titled(x), -whole[x], size(*x)))
        left = beside()
        if titled(best) or not left or (not whole[best] and size(*best) > left):
            # On a page of many articles, those named and placed like the best one are as good.
            own = {x: [y[2] for y in around[x] if y[:2] == x] for x in articles}
            outer = {x: [y for y in around[x] if y[:2] != x] for x in articles}
            alike = [x for x in articles if own[x] == own[best] and outer[x] == outer[best]]
            self.named = [x for x in self.named if not holds(x, best) and x[:2] not in alike]

    def text(self, template: frozenset[int] | set[int] = frozenset()) -> str:
        """The blocks of the article, else of the main element, else of the page, one per line."""
        edges = [0] * (len(self.pieces) + 1)
        for start, end in [*self.aside, *((a, b) for key, a, b in self.subtrees if key in template)]:
            edges[start] += 1
            edges[end] -= 1
        gone = bytearray(map(bool, accumulate(edges[:-1])))
        for name in ("article", "main"):
            spans = [(a, b) for a, b in self.main[name] if not all(gone[a:b])]
            if spans:
                outside = bytearray(b"\1" * len(self.pieces))
                for a, b in spans:
                    outside[a:b] = gone[a:b]
                gone = outside
                break
        blocks = "".join("\0" if piece is None else "" if hidden else piece.replace("\0", "\ufffd")
                         for piece, hidden in zip(self.pieces, gone)).split("\0")
        return "\n".join(block for b in blocks if (block := " ".join(b.split())))


def page_templates(pages: DataFrame) -> DataFrame:
    """(id, key, host, template): hashes of those subtrees of each page that recur on many pages of its host.

    ``pages`` has these columns and html; pages without such subtrees are left
    out.  Pages with the same main text count once, so copies of an article
    don't make it a template.
    """
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys, contents = [], [], []
            for place, source in enumerate(batch.column(3).to_pylist()):
                page = Page(source)
                if found := {key for key, _, _ in page.subtrees}:
                    places += [place] * len(found)
                    keys += found
                    contents += [xxhash.xxh64_intdigest(page.text()) - (1 << 63)] * len(found)
            rows = pa.array(places, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(rows) for k in range(3)), pa.array(keys, pa.int64()), pa.array(contents, pa.int64())],
                ["id", "key", "host", "subtree", "content"])

    id_type = pages.schema["id"].dataType.simpleString()
    found = materialize(pages.select("id", "key", "host", "html").mapInArrow(
        subtrees, f"id {id_type}, key long, host string, subtree long, content long"), "page-subtrees")
    recurring = materialize(found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count()
                            .where(f"count >= {LEAST_PAGES}").select("host", "subtree"), "site-templates")
    return found.join(bounded_broadcast(recurring), ["host", "subtree"], "left_semi").groupBy("id", "key", "host").agg(
        F.collect_set("subtree").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and ``text``, the blocks of its article, one per line.

    White space within a block is one space.  A null page has an empty text;
    pages without a url count as one host.
    """
    rows = pages.select(F.col("page_id").alias("id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"),
                        F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]*:?//([^/?#]+)", 1)), F.lit("")).alias("host")).withColumn("key", F.xxhash64("html"))
    templates = materialize(page_templates(rows), "page-templates")
    size = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    marked = bounded_broadcast(templates.select(*[F.col(c).alias(f"_{c}") for c in ("id", "key", "host")], "template"), known_rows=size)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source).text(set(template or ())) for source, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    same_page = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")) & (F.col("host") == F.col("_host"))
    return rows.join(marked, same_page, "left").select("id", "url", "html", "template").mapInArrow(
        extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string").withColumnRenamed("id", "page_id")
