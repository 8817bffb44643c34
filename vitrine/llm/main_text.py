"""Main text of web pages, by rules on blocks in two passes.

A page is cut into blocks at block-level tags.  The first pass decides clear cases:
blocks in menus, notices, comments and the like, and blocks that are mostly links, are
boilerplate; longer blocks rich in stop words are text.  On a page in a language without
a list of stop words, length and few links are enough.  What stays open, such as short
lines, inherits the label of the nearest decided neighbour.  The borders of an article
element count as decided text, so an article of short lines survives whole.

A name such as "search-results" may stand on a wrapper around the whole layout.  So an
article element in or with such a name is still text if it holds most of the page's text, and
so is the content of a form or a named wrapper on a page that has no text elsewhere.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus

MIN_WORDS = 12
MIN_STOP_DENSITY = 0.15
MAX_LINK_DENSITY = 0.4
#: Stop words fit a page's language if blocks rich in them have this share of its longer blocks' words.
MIN_FITTING = 0.25

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be but by for from had has have he her his i if in is it
    not of on or our she that the their there they this to was we were which who will with you
    als am auch auf aus bei das dem den der des die durch ein eine einer er es für hat ich im
    ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum
    au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous ont
    ou où par pas plus pour qu que qui sa se ses son sont sur un une vous
    al como con del el ella ellos era esta este fue hay las lo los más muy no o para pero por
    se ser si sin sobre su sus también una uno y ya""".split())

_BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never text of the page.
_OPAQUE = ("script", "style", "title", "textarea", "noscript", "template", "svg", "iframe",
           "select", "button", "object", "math", "canvas")
_ASIDE = frozenset("nav aside footer form dialog menu".split())
#: Words in class, id or role that mark boilerplate.
_ASIDE_NAMES = frozenset("""
    ad ads advert advertisement advertisements adverts advertising banner breadcrumb breadcrumbs
    comment comments commentlist complementary consent contentinfo cookie cookies copyright discussion
    disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification
    pagination pager popup promo promoted promotion recommended related replies respond search
    share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar
    widget""".split())
#: Those that also stand on wrappers around a whole layout or an article.
_WRAPPER_NAMES = frozenset("""
    banner modal pager popup promo recommended related search share sharing sidebar social tags toolbar
    widget""".split())
_PAGE_TOP = frozenset(("header", "masthead"))
_TAG_NAME = re.compile(r"<(/?)([a-z][a-z0-9-]*)", re.IGNORECASE)
_TAG_REST = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_OPAQUE_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _OPAQUE}
_WORD = re.compile(r"[^\W\d_]+")
#: Scripts without spaces between words: Thai to Khmer, kana, ideographs.  Two characters count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Names that tell of a part elsewhere, such as "has-sidebar".
_ELSEWHERE = re.compile(r"\b(?:has|no|with|without)[-_]+[a-z]+")
_ARTICLE, _MARKED, _MARKED_ARTICLE = range(3)


class Tag(NamedTuple):
    """A stretch of markup; comments and elements without text have no name."""

    start: int
    end: int
    name: str | None = None
    closes: bool = False
    rest: str = ""


class TagEnds:
    """Finds where tags end, in one pass over a page however its quotes are broken."""

    def __init__(self, html: str):
        self._html = html
        self._places: list[int] | None = None
        self._none_after = len(html)

    def find(self, at: int) -> int:
        """Place of the ``>`` that ends the tag whose attributes begin at ``at``, or -1.

        It is the first one outside quotes or, if there is none, the first one.
        """
        if self._places is None:
            if rest := _TAG_REST.match(self._html, at):
                return rest.end() - 1
            self._read_backwards(at)
        k = bisect_left(self._places, at)
        return self._ends[k] if self._ends[k] >= 0 else self.first(at)

    def first(self, at: int) -> int:
        if at >= self._none_after:
            return -1
        end = self._html.find(">", at)
        if end < 0:
            self._none_after = at
        return end

    def _read_backwards(self, at: int) -> None:
        """From each later quote or ``>`` on, the first ``>`` outside quotes."""
        places = [m.start() for m in re.finditer("[>\"']", self._html[at:])]
        ends, following = [-1] * (len(places) + 1), {}
        for k in range(len(places) - 1, -1, -1):
            char = self._html[at + places[k]]
            if char == ">":
                ends[k] = at + places[k]
            else:
                ends[k] = ends[following[char] + 1] if char in following else -1
                following[char] = k
        self._places, self._ends = [at + place for place in places], ends


def find_tags(html: str) -> Iterator[Tag]:
    """All markup of a page, in order."""
    ends, at = TagEnds(html), 0
    while (start := html.find("<", at)) >= 0:
        at = start + 1
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield Tag(start, at)
        elif found := _TAG_NAME.match(html, start):
            end, name = ends.find(found.end()), found[2].lower()
            if end < 0:
                continue
            at, rest = end + 1, html[found.end():end]
            if name in _OPAQUE_END and not found[1] and not (name in ("svg", "math") and rest.endswith("/")):
                close = _OPAQUE_END[name].search(html, at)
                at = close.end() if close else len(html)
                yield Tag(start, at)
            else:
                yield Tag(start, at, name, bool(found[1]), rest)
        elif html[at:at + 1] in ("!", "?") and (end := ends.first(at)) >= 0:
            at = end + 1
            yield Tag(start, at)


class Region(NamedTuple):
    """An open boilerplate or article element, with what holds for it and those around it."""

    name: str
    kind: int
    number: int
    marked: int = -1  # place of the innermost boilerplate element, itself included
    in_aside: bool = False  # an element such as a menu is among them
    in_div: bool = False  # a marked div is among them
    in_article: bool = False
    all_wrap: bool = True  # every boilerplate element may be a wrapper


class Regions:
    """The open regions of a page.  Every step takes the same time, however deep they lie."""

    def __init__(self) -> None:
        self._open: list[Region] = []
        self._same_inside: list[int] = []  # open elements of the region's name, itself included
        self._by_name: dict[str, list[int]] = {}
        self._opened = 0

    @property
    def inner(self) -> Region:
        return self._open[-1] if self._open else Region("", _ARTICLE, 0)

    def push(self, name: str, kind: int, wraps: bool = False) -> None:
        around, at = self.inner, len(self._open)
        self._opened += 1
        self._open.append(Region(
            name, kind, self._opened, at if kind else around.marked, around.in_aside or bool(kind and name in _ASIDE),
            around.in_div or bool(kind and name == "div"), around.in_article or kind != _MARKED,
            around.all_wrap and (not kind or wraps)))
        self._same_inside.append(1)
        self._by_name.setdefault(name, []).append(at)

    def _cut(self, at: int) -> None:
        for region in reversed(self._open[at:]):
            self._by_name[region.name].pop()
        del self._open[at:], self._same_inside[at:]

    def start_article(self, name: str) -> None:
        if name == "div" or not self.inner.in_div:
            while self.inner.kind:  # an unclosed menu ends here
                self._cut(len(self._open) - 1)
        self.push(name, _ARTICLE)

    def start_plain(self, name: str) -> None:
        if self._by_name.get(name):
            self._same_inside[self._by_name[name][-1]] += 1

    def end(self, name: str) -> None:
        if self._by_name.get(name):
            at = self._by_name[name][-1]
            self._same_inside[at] -= 1
            if not self._same_inside[at]:
                self._cut(at)

    def hidden_article(self) -> tuple[int, int]:
        """Numbers of the innermost article's marked wrapper and of the outermost article in that wrapper."""
        inner = self.inner
        if inner.kind == _MARKED or inner.in_aside or inner.marked < 0:
            return 0, 0
        wrapper = self._open[inner.marked]
        return wrapper.number, self._open[inner.marked + (wrapper.kind == _MARKED)].number

    def wrapper(self) -> int:
        """Number of the innermost boilerplate element, if all around may be mere wrappers."""
        inner = self.inner
        return self._open[inner.marked].number if inner.marked >= 0 and inner.all_wrap and not inner.in_article else 0


class Block(NamedTuple):
    text: str
    link_share: float
    aside: bool
    article: int  # number of the article element it stands in, 0 outside
    hidden: tuple[int, int] = (0, 0)  # (wrapper, article) if only a name around the article makes it aside
    wrapper: int = 0  # element that makes it aside but may hold the page's text


def show_main_article(blocks: list[Block]) -> list[Block]:
    """Undo the marks around the longest hidden article if it holds most of the text.

    Without another article, marked blocks don't count against it.
    """
    sizes: dict[tuple[int, int], int] = {}
    for b in blocks:
        if b.hidden[0]:
            sizes[b.hidden] = sizes.get(b.hidden, 0) + len(b.text)
    if not sizes:
        return blocks
    longest = max(sizes, key=sizes.__getitem__)
    other = any(b.article and not b.aside for b in blocks)
    rest = sum(len(b.text) for b in blocks if b.hidden != longest and (other or not b.aside))
    if sizes[longest] <= rest:
        return blocks
    return [b._replace(aside=False) if b.hidden[0] == longest[0] else b for b in blocks]


def show_wrapped_text(blocks: list[Block]) -> list[Block]:
    """On a page without any text outside boilerplate, undo the mark around most of the page's text.

    Some pages stand in a form as a whole, or in an element named after a part of them.
    """
    if any(b.article or first_pass(b)[0] for b in blocks):
        return blocks
    sizes: dict[int, int] = {}
    for b in blocks:
        if b.wrapper and first_pass(b._replace(aside=False))[1]:
            sizes[b.wrapper] = sizes.get(b.wrapper, 0) + len(b.text)
    longest = max(sizes, key=sizes.__getitem__, default=0)
    return [b._replace(aside=False) if b.wrapper == longest else b for b in blocks] if longest else blocks


def cut_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = article = articles = 0
    regions = Regions()
    done = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked / len(text), regions.inner.marked >= 0, article,
                                regions.hidden_article(), regions.wrapper()))
        parts.clear()
        linked = 0

    for tag in find_tags(html):
        if tag.start > done:
            piece = html[done:tag.start]
            parts.append(piece)
            linked += len(piece) if links else 0
        done, name = tag.end, tag.name
        if name == "a":
            links = 0 if tag.closes else 1
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close_block()
            links = 0
            if tag.closes:
                regions.end(name)
                article = article if regions.inner.in_article else 0
                continue
            names = {w for m in _NAMING.finditer(tag.rest)
                     for w in re.findall("[a-z]+", _ELSEWHERE.sub(" ", m[m.lastindex].lower()))} if tag.rest else set()
            marks = names & _ASIDE_NAMES
            top = not article and (name in _PAGE_TOP or bool(names & _PAGE_TOP))
            aside = name not in ("body", "html") and (name in _ASIDE or bool(marks) or top)
            if name in ("article", "main") or "main" in names and not aside:
                if not article or not aside:
                    articles += 1
                    article = articles
                if aside:
                    regions.push(name, _MARKED_ARTICLE)
                else:
                    regions.start_article(name)
            elif aside:
                regions.push(name, _MARKED, not top and marks <= _WRAPPER_NAMES and (name == "form" or name not in _ASIDE))
            else:
                regions.start_plain(name)
    parts.append(html[done:])
    close_block()
    return show_wrapped_text(show_main_article(blocks))


def first_pass(block: Block) -> tuple[bool | None, int]:
    """(label, words): True for text, False for boilerplate, None if the block alone doesn't tell.

    The number of words is 0 for boilerplate and for short blocks.
    """
    if block.aside or block.link_share > MAX_LINK_DENSITY:
        return False, 0
    words = _WORD.findall(block.text.lower())
    size = len(words)
    if not block.text.isascii():
        size = max(size, len(_UNSPACED.findall(block.text)) // 2)
    if size < MIN_WORDS:
        return None, 0
    return sum(w in STOP_WORDS for w in words) >= MIN_STOP_DENSITY * len(words) or None, size


def label_blocks(blocks: list[Block]) -> list[bool | None]:
    """Labels of the first pass; long blocks with few stop words depend on the page's language."""
    first = [first_pass(b) for b in blocks]
    fits = sum(n for label, n in first if label) >= MIN_FITTING * sum(n for _, n in first)
    return [not fits if label is None and n and not b.article else label for b, (label, n) in zip(blocks, first)]


def main_blocks(html: str) -> list[str]:
    """Text of the blocks that belong to the page's article."""
    blocks = cut_blocks(html)
    labels = label_blocks(blocks)

    def nearest(i: int, step: int) -> tuple[int, bool]:
        """(distance, label) of the next decided block or article border in a direction."""
        k = i + step
        while 0 <= k < len(blocks) and blocks[k].article == blocks[i].article and labels[k] is None:
            k += step
        inside = 0 <= k < len(blocks) and blocks[k].article == blocks[i].article
        return abs(k - i), labels[k] if inside else bool(blocks[i].article)

    # Distances are found once per run of open blocks, from its two ends.
    kept, i = [], 0
    while i < len(blocks):
        if labels[i] is not None:
            kept += [blocks[i].text] if labels[i] else []
            i += 1
            continue
        end = i
        while end < len(blocks) and labels[end] is None and blocks[end].article == blocks[i].article:
            end += 1
        before, after = nearest(i, -1)[1], nearest(end - 1, 1)[1]
        for k in range(i, end):
            closer_before = k - i < end - 1 - k
            tied = k - i == end - 1 - k
            if (before or after) if tied else (before if closer_before else after):
                kept.append(blocks[k].text)
        i = end
    return kept


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    ``pages``: page_id, url, html.  Blocks are joined by an empty line.  A null or empty
    page, and one without an article, has an empty text.  Repeated rows are each answered.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = ["\n\n".join(main_blocks(h)) if h else "" for h in rows.column("_html").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "page_id": rows.column("page_id"), "url": rows.column("url"), "text": texts,
                    "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select("page_id", "url", F.col("html").alias("_html")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def run_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_corpus(spark, base_dir, "pages"))
