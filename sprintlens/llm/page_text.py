"""The main text of web pages by tag-path ratios.

Every piece of text on a page hangs on a path of tags from the root.  For each
path the text length and the punctuation are added up and divided by how often
the path occurs; article text sits on paths with much of both.  The ratios are
smoothed along the page, fused into one score and compared with its spread over
the page.  The element that holds the chosen pieces is widened to the whole
article, with its title, lead and lists, and all of its text is returned,
whatever a single piece scored.  Elements whose tag or
name says that they are something else (menus, forms, adverts, comments) take no
part, unless one is a wrapper that holds most of the page's high-scoring text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.common import scan, ship_package

#: Elements that never hold article text.
OTHER_TAGS = frozenset(
    "head title script style noscript template nav footer aside button select option textarea input label "
    "dialog menu iframe object svg canvas audio video map".split())
#: Words in a class, id or role that mark an element as something other than the article, as does the tag form.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navigation navbar menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social "
    "comment comments reply replies respond disqus cookie cookies consent notice notices alert popup modal overlay "
    "newsletter subscribe signup login search form pagination pager toolbar complementary contentinfo".split())
#: Words beside those in a name that say where or how something stands, not what it is.
_PLACES = frozenset("site page main top bottom left right box bar block list item wrapper container section area slot inner outer".split())
#: Elements without content, and those that do not start a block of their own.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt "
    "u var wbr".split())
#: Block elements that end an open paragraph when they start.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
    "p pre section table ul".split())
#: Elements that end an open one of the same kind, up to the element that holds them.
_SIBLINGS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
#: Elements that can be a whole article.
_HOLDERS = frozenset("article main section div td body html".split())
#: Those of texts that can be longer than the article without being it.
_SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion related recommended comment comments "
    "reply replies respond disqus cookie cookies consent notice notices alert newsletter".split())
#: Names of elements that hold a whole article, and those that frame a page rather than an article.
_CONTENT_NAMES = frozenset("content article post entry story main".split())
_FRAME_NAMES = frozenset("nav navigation navbar menu header masthead footer contentinfo".split())
_PUNCTUATION = re.compile(r"[^\w\s]").findall
_NAMES = re.compile(r"[a-z]+").findall
#: The path of a link outside headings.
_LINK = re.compile(r"(?!.*/h[1-6](?:/|$)).*/a(?:/|$)").match
_SMOOTH = np.array([0.25, 0.5, 0.25])


class _Element:
    __slots__ = ("tag", "parent", "path", "other", "depth", "article", "frame", "never", "named", "side")

    def __init__(self, tag: str, parent: _Element | None, names: str = ""):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.path = f"{parent.path}/{tag}" if parent else tag
        parts = [set()] if tag in ("html", "body", "main", "article") else [set(_NAMES(name)) for name in names.split()]
        words = set().union(*parts)
        self.article = tag in ("article", "main") or tag in _HOLDERS and not _CONTENT_NAMES.isdisjoint(words)
        in_article = re.search("/(article|main)/", self.path)
        if in_article or not _CONTENT_NAMES.isdisjoint(words):
            words.discard("header")  # an article's own header has its title
        if in_article:  # there a name counts only where nothing in it speaks of the subject, as in notice-period
            words = set().union(*[part for part in parts if part <= OTHER_NAMES | _PLACES]) - {"header"}
        self.never = tag in OTHER_TAGS or tag == "header" and not in_article
        self.named = tag == "form" or not OTHER_NAMES.isdisjoint(words)
        self.side = not _SIDE_NAMES.isdisjoint(words)
        self.frame = self.never and tag in ("nav", "header", "footer") or not _FRAME_NAMES.isdisjoint(words)
        self.other = self.never or self.named or bool(parent and parent.other)


class _Page(HTMLParser):
    """Collects text pieces, each with its element and the number of its block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open = [_Element("html", None)]
        self._block = 0
        self.pieces: list[tuple[_Element, int, str]] = []
        self.elements = self._open[:]

    def _close(self, at: int) -> None:
        if any(e.tag not in INLINE_TAGS for e in self._open[at:]):
            self._block += 1
        del self._open[at:]

    def _find(self, tags: frozenset | set, until: frozenset | set = frozenset()) -> int | None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                return at
            if self._open[at].tag in until:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in _ENDS_PARAGRAPH and (at := self._find({"p"}, _HOLDERS)) is not None:
            self._close(at)
        elif tag in _SIBLINGS and (at := self._find({tag}, _SIBLINGS[tag])) is not None:
            self._close(at)
        elif tag == "body" and (at := self._find({"head"})) is not None:
            self._close(at)
        if tag not in INLINE_TAGS:
            self._block += 1
        elif tag == "br":
            self.pieces.append((self._open[-1], self._block, " "))
        if tag not in VOID_TAGS:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self._open.append(_Element(tag, self._open[-1], names.lower()))
            self.elements.append(self._open[-1])
            if tag in ("h1", "main"):
                for element in self._open:
                    element.side = False

    def handle_endtag(self, tag: str) -> None:
        if (at := self._find({tag}, frozenset() if tag in _HOLDERS else _HOLDERS)) is not None:
            self._close(at)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self._open[-1], self._block, data))


def _content(elements: list[_Element], texts: list[str]) -> list[bool]:
    """Which blocks score above the page's spread, by the ratios of their tag paths."""
    length, marks, seen = defaultdict(int), defaultdict(int), defaultdict(int)
    for element, text in zip(elements, texts):
        length[element.path] += len(text)
        marks[element.path] += len(_PUNCTUATION(text))
        seen[element.path] += 1
    ratios = np.array([[length[e.path] / seen[e.path], 1 + marks[e.path] / seen[e.path]] for e in elements])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = np.stack([np.convolve(padded[:, i], _SMOOTH, "valid") for i in (0, 1)])
    score = smooth[0] * smooth[1]
    return (score >= min(score.std(), score.max())).tolist()


def _holder(chosen: list[_Element]) -> _Element:
    """The innermost element that holds all the chosen ones and can be an article."""
    top = chosen[0]
    for element in chosen[1:]:
        while top is not element:
            if top.depth >= element.depth:
                top = top.parent
            else:
                element = element.parent
    while top.tag not in _HOLDERS:
        top = top.parent
    return top


def _widened(holder: _Element, found: list[tuple[_Element, str]], frames: list[_Element]) -> _Element:
    """The outermost element around ``holder`` that is still the article.

    That is an article by its tag or name, or any element without menus, page
    headers and footers whose text beside the holder is not mostly links.
    """
    around = [holder]
    while around[-1].parent:
        around.append(around[-1].parent)
    level = {element: at for at, element in enumerate(around)}

    def joins(element: _Element) -> int:
        while element not in level:
            element = element.parent
        return level[element]

    framed = min(map(joins, frames), default=len(around))
    text, links = [0] * len(around), [0] * len(around)
    for element, words in found:
        at = joins(element)
        text[at] += len(words)
        links[at] += len(words) * bool(_LINK(element.path))
    widest, plain = holder, True
    for at, element in enumerate(around[1:], 1):
        plain = plain and at < framed and 2 * links[at] <= text[at]
        if plain or element.article:
            widest = element
    return widest


def _within(element: _Element | None, holder: _Element) -> bool:
    while element is not None and element.depth > holder.depth:
        element = element.parent
    return element is holder


def _blocks(page: _Page) -> list[tuple[_Element, str]]:
    """The blocks of text outside other elements, each with the element of its first piece."""
    owners: dict[int, _Element] = {}
    blocks: dict[int, list[str]] = defaultdict(list)
    for element, block, text in page.pieces:
        if not element.other:
            blocks[block].append(text)
            if text.strip():
                owners.setdefault(block, element)
    return [(element, " ".join("".join(blocks[block]).split())) for block, element in owners.items()]


def _chosen(found: list[tuple[_Element, str]]) -> list[_Element]:
    elements, texts = map(list, zip(*found))
    return [e for e, keep in zip(elements, _content(elements, texts)) if keep]


def _free_wrappers(page: _Page) -> None:
    """Let named elements and forms take part that hold most of the page's high-scoring text.

    Adverts, comments and the like can outweigh a short article.  Without a title
    of their own they are weighed only on a page that has no other text, and so
    is anything named beside an article element.
    """
    in_article = re.compile("/(article|main)(/|$)").search
    if any(not e.other and text.strip() and in_article(e.path) for e, _, text in page.pieces):
        for e in page.elements:
            e.side = e.side or e.named and not in_article(e.path)
    if all(e.side or not e.named for e in page.elements) and any(not e.other and text.strip() for e, _, text in page.pieces):
        return
    for with_side in (False, True):
        for e in page.elements:
            e.other = e.never or e.side and not with_side or bool(e.parent and e.parent.other)
        if found := _blocks(page):
            break
    held = defaultdict(int)
    if found:
        chosen = set(_chosen(found))
        for element, text in found:
            held[element] += len(text) * (element in chosen)
        for e in reversed(page.elements):
            if e.parent:
                held[e.parent] += held[e]
    most = held[page.elements[0]] / 2
    for e in page.elements:
        e.other = e.never or e.named and held[e] <= most or bool(e.parent and e.parent.other)
        e.frame = e.frame and e.other


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space inside a block as one space."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    _free_wrappers(page)
    found = _blocks(page)
    if not found:
        return ""
    holder = _widened(_holder(_chosen(found)), found, [e for e in page.elements if e.frame])
    return "\n".join(text for element, text in found if _within(element, holder))


def page_text(html: Column) -> Column:
    """The main text of an HTML column."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(extract, "string").asNondeterministic()(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Each row of ``pages`` as ``page`` with the main ``text`` of its ``html``.

    A null or empty page, and one without any article text, gives an empty
    text.  Repeated rows get equal texts.
    """
    ship_package(pages.sparkSession)
    return pages.select(F.struct("*").alias("page"), page_text(F.col("html")).alias("text"))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = scan(spark, folder, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
