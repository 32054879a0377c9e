"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple tree
matching and merged into one tree for the host. Places whose text is the same on all pages
that have them, and on enough of them, belong to the template. Other places vary, and the smallest
one that holds most of the text that varies is where the host puts its articles. Elements that name
their purpose (navigation, adverts, forms, comments ...) are left out on every page, and marked
articles are preferred; on hosts with too few pages that alone decides.

Partial trees are merged within each task first, so a host with a large part of all pages
is no burden to one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.url_rules import url_host
from vellum.session import materialize

#: Different pages that must have a place before their common text in it counts as template.
EVIDENCE = 4
#: Share of a host's varying text that its article place holds at least.
MOST_TEXT = 0.7
#: Levels of a tree; what lies deeper counts for its last place. Places of a host's tree and of
#: all trees of a task, beyond which the rare ones or whole trees are put away.
DEEPEST, PLACES, HELD_PLACES = 40, 4_000, 100_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text; neighbours are one place in the tree however many there are.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption address "
                 "table thead tbody tfoot tr td th caption hr details summary".split())
CONTAINERS = frozenset("html body div section article main nav header footer aside form fieldset center menu dialog "
                       "search hgroup".split())
#: Elements that never hold the article's text.
DROPPED = frozenset("head title nav footer aside form script style noscript template iframe object svg math canvas audio "
                    "video button select textarea menu dialog search".split())
#: Elements that end an open element of the same kind, and what they end.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id or role that say what an element is for.
PURPOSES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored sponsors promo promotion "
    "banner menu nav navbar navigation breadcrumb breadcrumbs sidebar sidenav footer cookie cookies consent gdpr notice "
    "newsletter subscribe subscription signup login share sharing social related recommended recommendations comment "
    "comments commentlist disqus respond reply replies popup modal overlay widget widgets toolbar pagination pager search "
    "complementary contentinfo disclaimer alert".split())
#: Purposes of elements whose entries are often articles of their own.
LISTED = frozenset("comment comments commentlist disqus respond reply replies related recommended".split())
#: Tags that only a form around a whole page holds.
PAGE_PARTS = regex.compile(r"<(?:article|main|nav|header|footer|h1)\b", regex.IGNORECASE)
LINE_END = regex.compile("\n")
FORM_END = regex.compile(r"</form\b", regex.IGNORECASE)
#: How an element is left out: not at all, save for articles in it, or with all it holds.
KEPT, ASIDE, GONE = range(3)
#: What a block belongs to: no article, one in an element that is left out, or the page's own.
NO_ARTICLE, ARTICLE_ASIDE, ARTICLE = range(3)
WORDS = regex.compile(r"\p{Lu}?\p{Ll}+|\p{Lu}+")


@dataclass
class Place:
    """An element, or a run of text, in the tree of a page or host.

    ``text`` is the digest of the text, or None if it varies. ``pages`` holds digests of up to
    ``EVIDENCE`` different pages with this text. ``seen`` and ``letters`` are summed over pages, and
    ``title`` says whether a main heading was there.
    """

    name: str
    text: str | None = ""
    parts: list[Place] = field(default_factory=list)
    pages: set[str] = field(default_factory=set)
    seen: int = 1
    letters: int = 0
    title: bool = False

    def packed(self) -> list:
        return [self.name, self.text, [p.packed() for p in self.parts], sorted(self.pages), self.seen, self.letters, self.title]

    @classmethod
    def unpacked(cls, packed: list) -> Place:
        return cls(packed[0], packed[1], [cls.unpacked(p) for p in packed[2]], set(packed[3]), *packed[4:])

    def below(self) -> Iterator[Place]:
        """This place and all in it."""
        yield self
        for part in self.parts:
            yield from part.below()


class Page(HTMLParser):
    """Text blocks of a page, each with its place in the tree of elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tree = Place("page")
        self.html = html
        #: (tag, place, how left out, in which article) of each open element
        self.open: list[tuple[str, Place, int, int]] = [("", self.tree, KEPT, NO_ARTICLE)]
        self.levels = {id(self.tree): 0}
        self.lines = [0, *(m.end() for m in LINE_END.finditer(html))]
        self.blocks: list[tuple[str, Place, int]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        digest = xxhash.xxh3_64_hexdigest("\n".join(text for text, _, _ in self.blocks))
        for _, run, _ in self.blocks:
            run.pages = {digest}

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        _, place, dropped, article = self.open[-1]
        if text and not dropped:
            if not place.parts or place.parts[-1].name != "text":
                place.parts.append(Place("text"))
            run = place.parts[-1]
            run.text = xxhash.xxh3_64_hexdigest(run.text + text)
            run.letters += len(text)
            run.title = run.title or any(tag == "h1" for tag, *_ in self.open[-3:])
            self.blocks.append((text, run, article))

    def wraps_page(self) -> bool:
        """Whether the form that starts here holds parts of a page, not only fields."""
        line, column = self.getpos()
        begin = self.lines[line - 1] + column
        end = FORM_END.search(self.html, begin)
        return PAGE_PARTS.search(self.html, begin, end.start() if end else len(self.html)) is not None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "img"):
                self.text.append(" ")
            return
        block = tag in FLOW or tag in CONTAINERS or tag in DROPPED
        if not block and not any(k in ("class", "id", "role", "hidden") for k, _ in attrs):
            return  # part of the text around it
        if block:
            self.end_block()
            closed = ENDS.get(tag, ())
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == "p" or self.open[i][0] in closed:
                    del self.open[i:]
                    break
                if self.open[i][0] in CONTAINERS or self.open[i][0] in ("ul", "ol", "dl", "table"):
                    break
        _, place, dropped, article = self.open[-1]
        named = {k: v or "" for k, v in attrs}
        purpose = " ".join(named.get(k, "") for k in ("class", "id", "role"))
        words = [w.lower() for w in WORDS.findall(purpose)]
        if tag not in ("html", "body", "main"):
            if tag in DROPPED and not (tag == "form" and self.wraps_page()) or "hidden" in named or not LISTED.isdisjoint(words):
                dropped = GONE
            elif not PURPOSES.isdisjoint(words) or not article and (tag == "header" or "header" in words or "masthead" in words):
                dropped = max(dropped, ASIDE)
        if tag in ("article", "main") and dropped != GONE:
            article = ARTICLE_ASIDE if tag == "article" and (dropped or article == ARTICLE_ASIDE) else ARTICLE
            dropped = KEPT
        if not block and not dropped:
            return
        if not block:
            self.end_block()
        level = self.levels[id(place)]
        if tag in CONTAINERS and not dropped and level < DEEPEST:
            place.parts.append(Place(" ".join([tag, *sorted(set(words))])))
            place = place.parts[-1]
            self.levels[id(place)] = level + 1
        self.open.append((tag, place, dropped, article))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.end_block()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def texts(trees: list[Place]) -> set[str | None]:
    return {p.text for tree in trees for p in tree.below() if p.letters}


def form(tree: Place, known: set[str | None], forms: dict[tuple, int]) -> int:
    """A number for all that makes a tree like others whose texts are ``known``: equal for equal trees."""
    text = tree.letters > 0 and tree.text in known and (tree.text,)
    return forms.setdefault((tree.name, text, *[form(p, known, forms) for p in tree.parts]), len(forms))


def likeness(x: Place, y: Place) -> int:
    """How many places two trees share; equal text counts as one more."""
    return 1 + alignment(x.parts, y.parts)[0] + (x.letters > 0 and x.text == y.text)


def alignment(a: list[Place], b: list[Place]) -> tuple[int, list[tuple[int, int]]]:
    """The largest likeness of two sequences of trees in order, and the pairs of trees.

    Long sequences repeat few forms of trees, so only different forms are compared. Of the table of
    likenesses of all ends of both, some rows are kept and those between them are computed again.
    """
    if [x.name for x in a] == [y.name for y in b]:
        return sum(map(likeness, a, b)), [(i, i) for i in range(len(a))]
    if not {x.name for x in a} & {y.name for y in b}:
        return 0, []
    known, forms = texts(a) & texts(b), {}
    rows, columns = ([form(tree, known, forms) for tree in trees] for trees in (a, b))
    different = dict(zip(columns, b))
    place = {f: k for k, f in enumerate(different)}
    last_first = np.array([place[f] for f in reversed(columns)])
    like = {f: np.array([likeness(x, y) if x.name == y.name else 0 for y in different.values()]) for f, x in dict(zip(rows, a)).items()}

    def above(row: np.ndarray, i: int) -> np.ndarray:
        """The row of the table for the end of ``a`` from ``i``, by that from ``i + 1``; the shortest end of ``b`` is first."""
        return np.maximum.accumulate(np.append(0, np.maximum(row[1:], row[:-1] + like[rows[i]][last_first])))

    step = isqrt(len(a)) + 1
    row = np.zeros(len(b) + 1, np.int64)
    kept = {len(a): row}
    for i in reversed(range(len(a))):
        row = above(row, i)
        if i % step == 0:
            kept[i] = row
    pairs, left = [], len(b)
    for start in range(0, len(a), step):
        end = min(start + step, len(a))
        table = [kept[end]]
        for i in reversed(range(start + 1, end)):
            table.append(above(table[-1], i))
        here = kept[start]
        for i in range(start, end):
            after = table.pop()
            while left:
                alike = like[rows[i]][last_first[left - 1]]
                if alike and here[left] == after[left - 1] + alike:
                    pairs.append((i, len(b) - left))
                    left -= 1
                    break
                if here[left] == after[left]:
                    break
                left -= 1
            here = after
    return int(row[-1]), pairs


def merge(a: Place, b: Place) -> Place:
    """One tree with the places of both; text that differs between them varies."""
    parts, i, j = [], 0, 0
    for x, y in [*alignment(a.parts, b.parts)[1], (len(a.parts), len(b.parts))]:
        parts += a.parts[i:x] + b.parts[j:y]
        if x < len(a.parts):
            parts.append(merge(a.parts[x], b.parts[y]))
        i, j = x + 1, y + 1
    same = a.text == b.text
    return Place(a.name, a.text if same else None, parts, set(sorted(a.pages | b.pages)[:EVIDENCE]),
                 a.seen + b.seen, a.letters + b.letters, a.title or b.title)


def trimmed(tree: Place) -> Place:
    """A tree without its rarest places, if it has more than ``PLACES``."""
    seen = sorted((p.seen for p in tree.below()), reverse=True)
    if len(seen) > PLACES:
        least = seen[PLACES // 2]
        for place in tree.below():
            place.parts = [p for p in place.parts if p.seen > least]
    return tree


def is_fixed(place: Place) -> bool:
    """Whether the text of a host's place is template."""
    return bool(place.text) and len(place.pages) >= EVIDENCE


def article_place(host: Place) -> Place | None:
    """The smallest place of a host that holds most of the text that varies, and the main headings.

    None if too few different pages are known. A marked article is never divided.
    """
    texts = [p for p in host.below() if p.letters and not is_fixed(p)]
    if len(set().union(*(p.pages for p in texts))) < EVIDENCE:
        return None
    inside: dict[int, tuple[int, int]] = {}

    def weigh(place: Place) -> tuple[int, int]:
        own = (0, 0) if is_fixed(place) else (place.letters, int(place.title))
        inside[id(place)] = tuple(map(sum, zip(own, *map(weigh, place.parts))))
        return inside[id(place)]

    letters, titles = weigh(host)
    place = host
    while place.name.split(" ")[0] not in ("article", "main"):
        smaller = [p for p in place.parts if p.name != "text" and inside[id(p)][0] >= MOST_TEXT * letters and inside[id(p)][1] == titles]
        if not smaller:
            break
        place = smaller[0]
    return place


def aligned(template: Place, page: Place) -> Iterator[tuple[Place, Place]]:
    """The places of a host's tree that a page has, with those of the page."""
    yield template, page
    for x, y in alignment(template.parts, page.parts)[1]:
        yield from aligned(template.parts[x], page.parts[y])


@dataclass
class Wrapper:
    """What is known of a host's pages: their merged tree, and where articles are."""

    tree: Place
    article: Place | None

    @classmethod
    def read(cls, packed: str) -> Wrapper:
        tree = Place.unpacked(json.loads(packed))
        return cls(tree, article_place(tree))


def main_text(page: Page, host: Wrapper | None) -> str:
    """The blocks of a page that hold content, one a line.

    They come from the place where the host has its articles, if that is known and has text on this page. If
    the page marks its article, only that is taken. An article in an element that is left out
    is taken if it is longer than the text without article. Text of the template is left out where
    enough different pages of the host show it, unless nothing else would be left.
    """
    found = list(aligned(host.tree, page.tree)) if host else []
    fixed = {id(own) for place, own in found if is_fixed(place)}
    inside = {id(p) for place, own in found if place is host.article for p in own.below()}
    blocks = [b for b in page.blocks if id(b[1]) in inside and id(b[1]) not in fixed]
    blocks = [b for b in page.blocks if id(b[1]) in inside] if blocks else page.blocks
    parts = [[b for b in blocks if b[2] == kind] for kind in (ARTICLE, NO_ARTICLE, ARTICLE_ASIDE)]
    fresh = [[b for b in own if id(b[1]) not in fixed] for own in parts]
    best = 0 if parts[0] else max((1, 2), key=lambda i: [sum(len(b[0]) for b in blocks[i]) for blocks in (fresh, parts)])
    return "\n".join(text for text, _, _ in fresh[best] or parts[best])


def learn_templates(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``host`` and ``template``, the packed tree of all pages of each host."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Place] = {}
        held = 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(trees, pa.string()), pa.array([json.dumps(t.packed()) for t in trees.values()], pa.string())],
                                              names=["host", "template"])

        for batch in batches:
            for name, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(source).tree
                trees[name] = trimmed(merge(trees[name], page)) if name in trees else page
                held += len(page.parts) + 1
                if held > HELD_PLACES:
                    yield packed()
                    trees.clear()
                    held = 0
        yield packed()

    def combine(table: pa.Table) -> pa.Table:
        trees = (Place.unpacked(json.loads(t)) for t in table.column("template").to_pylist())
        tree = reduce(lambda a, b: trimmed(merge(a, b)), trees)
        return pa.table({"host": [table.column("host")[0].as_py()], "template": [json.dumps(tree.packed())]})

    partial = (pages.where(F.col(html).isNotNull()).select(F.col(host).alias("host"), F.col(html).alias("html"))
               .mapInArrow(induce, "host string, template string").withColumn("task", F.spark_partition_id() % 32))
    halfway = partial.groupBy("host", "task").applyInArrow(combine, "host string, template string")
    return halfway.groupBy("host").applyInArrow(combine, "host string, template string")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` without ``html``, but with the main ``text`` of each page.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line breaks. A null or empty page has an empty text. Pages without URL are
    treated as those of one host. Repeated pages have equal texts and are one page as evidence. Pages may be of any
    length, depth and number of elements. A column with the name of the new one is replaced.
    """
    names = [c for c in pages.columns if c not in (html, text)]
    host = F.coalesce(url_host(F.col(url)), F.lit(""))
    hosted = pages.select(host.alias("host"), F.col(html).alias("html"), F.struct(*names).alias("row"))
    templates = materialize(learn_templates(hosted), "templates").withColumnRenamed("host", "of")
    joined = hosted.join(templates, F.col("host") == F.col("of"), "left").select("html", "template", "row")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            texts = []
            for source, packed in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
                if packed and packed not in known:
                    if len(known) > 500:
                        known.clear()
                    known[packed] = Wrapper.read(packed)
                texts.append(main_text(Page(source), known.get(packed)) if source else "")
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", text])

    found = joined.mapInArrow(extract, joined.select("row").withColumn(text, F.lit("")).schema)
    return found.select(*[F.col("row")[c].alias(c) for c in names], text)
