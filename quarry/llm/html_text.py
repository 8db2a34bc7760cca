"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text between block-level tags. Each block is
described by its words and link density, by those of the blocks around it, by
the nearest enclosing element that says what it is for (``nav`` on one side,
``article`` or ``main`` on the other), and by what class names around it say: a
``cookie-notice`` stands beside the text, while ``has-sidebar`` speaks of the
layout. A decision tree, trained on the labelled blocks below, keeps or drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import as_text, small_batches

# comments, declarations and tags; what is left open runs to the end of the page
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

# elements whose content is no text of the page
_SILENT = frozenset("script style title textarea template noscript iframe object svg math select canvas audio video".split())
# of these, the ones whose content is no markup: only their own closing tag ends them
_RAW_END = {n: re.compile(rf"</{n}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for n in "script style title textarea iframe".split()}
# elements without content
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements inside a line of text; all others end a block
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# elements that the next of their kind closes
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_SIDE_ELEMENTS = frozenset("nav header footer aside form dialog button fieldset menu".split())
_MAIN_ELEMENTS = frozenset("article main".split())
# parts of class names, ids and roles of things beside the main text
_SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies contentinfo dialog disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# parts of class names that say how the page is laid out or what an element allows, not what it is
_STATE_NAMES = frozenset("closed disabled enabled has layout no open with without".split())
# parts of class names of the main text and what is around it
_TEXT_NAMES = frozenset("article body content entry main page post site story wrap".split())

# of the things beside the text, the ones that are no part of it however long they are
_OWN_ARTICLES = frozenset("comment comments disqus related replies reply respond".split())

SIDE, UNKNOWN, MAIN = -1, 0, 1
#: What class names, ids and roles say: nothing, something about the layout, or that an element stands beside the text.
UNNAMED, LAYOUT, BESIDE = 0, 1, 2

#: Labelled blocks, made up after usual pages. Columns: the nearest telling element (-1 beside the text, 0 none, 1 main
#: text), what class names say (0 nothing, 1 the layout, 2 beside the text), words and link density of the block, of the one before and of the one after; then 1 for main text.
LABELLED_BLOCKS = (
    (-1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (-1, 0, 2, 1.0, 1, 1.0, 2, 1.0, 0),
    (-1, 0, 9, 0.0, 1, 1.0, 12, 0.0, 0),
    (-1, 0, 14, 0.0, 80, 0.0, 0, 0.0, 0),
    (-1, 0, 35, 0.1, 4, 0.0, 60, 0.0, 0),
    (-1, 0, 60, 0.0, 12, 0.2, 45, 0.0, 0),
    (-1, 0, 120, 0.0, 90, 0.0, 70, 0.0, 0),
    (-1, 0, 250, 0.0, 3, 0.0, 30, 0.1, 0),
    (-1, 0, 3, 0.0, 70, 0.0, 85, 0.0, 0),
    (-1, 0, 8, 0.0, 40, 0.0, 55, 0.0, 0),
    (-1, 0, 18, 0.0, 22, 0.0, 24, 0.0, 0),
    (-1, 0, 22, 0.0, 7, 0.0, 65, 0.0, 0),
    (-1, 0, 28, 0.0, 33, 0.0, 140, 0.0, 0),
    (-1, 0, 45, 0.0, 26, 0.0, 20, 0.0, 0),
    (-1, 0, 75, 0.0, 55, 0.0, 95, 0.0, 0),
    (1, 0, 1, 0.0, 40, 0.0, 60, 0.0, 1),
    (1, 0, 2, 0.0, 0, 0.0, 90, 0.0, 1),
    (1, 0, 3, 0.0, 3, 0.0, 1, 0.0, 1),
    (1, 0, 8, 0.0, 9, 0.0, 75, 0.0, 1),
    (1, 0, 12, 0.3, 50, 0.0, 80, 0.0, 1),
    (1, 0, 30, 0.1, 12, 0.0, 25, 0.0, 1),
    (1, 0, 90, 0.0, 8, 0.0, 110, 0.0, 1),
    (1, 0, 200, 0.05, 150, 0.0, 12, 0.0, 1),
    (1, 0, 2, 0.0, 45, 0.0, 1, 0.0, 1),
    (1, 0, 7, 0.0, 5, 0.0, 2, 0.0, 1),
    (1, 0, 11, 0.0, 30, 0.0, 4, 0.0, 1),
    (1, 0, 4, 0.0, 6, 0.0, 3, 1.0, 1),
    (1, 0, 9, 0.0, 2, 0.0, 6, 1.0, 1),
    (1, 0, 16, 0.0, 70, 0.0, 12, 1.0, 1),
    (1, 0, 24, 0.0, 4, 1.0, 2, 1.0, 1),
    (1, 0, 26, 0.1, 18, 0.0, 8, 0.5, 1),
    (1, 0, 3, 0.0, 1, 1.0, 0, 0.0, 1),
    (1, 0, 13, 0.0, 9, 0.0, 0, 0.0, 1),
    (1, 0, 55, 0.0, 22, 0.0, 0, 0.0, 1),
    (1, 0, 1, 1.0, 60, 0.0, 70, 0.0, 1),
    (1, 0, 6, 1.0, 45, 0.0, 50, 0.0, 1),
    (1, 0, 5, 1.0, 4, 1.0, 5, 1.0, 0),
    (1, 0, 7, 1.0, 6, 1.0, 8, 1.0, 0),
    (1, 0, 3, 1.0, 2, 1.0, 4, 1.0, 0),
    (0, 0, 1, 1.0, 1, 1.0, 2, 1.0, 0),
    (0, 0, 2, 1.0, 0, 0.0, 1, 1.0, 0),
    (0, 0, 1, 1.0, 1, 1.0, 70, 0.0, 0),
    (0, 0, 3, 1.0, 2, 1.0, 40, 0.0, 0),
    (0, 0, 6, 0.9, 5, 1.0, 7, 1.0, 0),
    (0, 0, 3, 0.0, 2, 1.0, 1, 1.0, 0),
    (0, 0, 5, 0.0, 0, 0.0, 3, 1.0, 0),
    (0, 0, 6, 0.0, 7, 0.0, 4, 0.0, 0),
    (0, 0, 8, 0.0, 4, 0.0, 0, 0.0, 0),
    (0, 0, 3, 0.0, 5, 0.0, 2, 0.0, 0),
    (0, 0, 11, 0.0, 3, 0.0, 3, 0.5, 0),
    (0, 0, 9, 0.5, 3, 0.0, 6, 0.6, 0),
    (0, 0, 25, 0.7, 30, 0.8, 20, 0.6, 0),
    (0, 0, 40, 0.6, 4, 1.0, 8, 1.0, 0),
    (0, 0, 7, 0.0, 2, 1.0, 55, 0.0, 1),
    (0, 0, 3, 0.0, 4, 0.5, 20, 0.0, 1),
    (0, 0, 2, 0.0, 21, 0.0, 23, 0.0, 1),
    (0, 0, 5, 0.0, 1, 1.0, 24, 0.0, 1),
    (0, 0, 8, 0.0, 60, 0.0, 70, 0.0, 1),
    (0, 0, 4, 0.0, 45, 0.0, 50, 0.0, 1),
    (0, 0, 10, 0.1, 80, 0.0, 30, 0.0, 1),
    (0, 0, 22, 0.0, 6, 0.0, 5, 0.0, 1),
    (0, 0, 35, 0.1, 40, 0.0, 2, 1.0, 1),
    (0, 0, 21, 0.0, 3, 0.0, 2, 0.0, 1),
    (0, 0, 45, 0.0, 2, 0.0, 3, 0.0, 1),
    (0, 0, 90, 0.0, 5, 0.0, 1, 1.0, 1),
    (0, 0, 30, 0.0, 3, 1.0, 4, 1.0, 1),
    (0, 0, 60, 0.0, 8, 0.0, 75, 0.1, 1),
    (0, 0, 150, 0.05, 2, 1.0, 90, 0.0, 1),
    # inside an element whose class name holds such a word, but speaks of the layout
    (0, 1, 60, 0.0, 5, 0.0, 80, 0.0, 1),
    (0, 1, 35, 0.05, 60, 0.0, 40, 0.0, 1),
    (0, 1, 25, 0.1, 40, 0.0, 3, 1.0, 1),
    (0, 1, 5, 0.0, 1, 1.0, 60, 0.0, 1),
    (0, 1, 4, 0.0, 70, 0.0, 55, 0.0, 1),
    (0, 1, 2, 1.0, 1, 1.0, 3, 1.0, 0),
    (0, 1, 8, 0.0, 3, 1.0, 2, 1.0, 0),
    (0, 1, 24, 0.8, 5, 1.0, 9, 1.0, 0),
    (0, 1, 1, 1.0, 1, 1.0, 55, 0.0, 0),
    (0, 1, 2, 1.0, 3, 1.0, 95, 0.0, 0),
    (1, 1, 90, 0.0, 8, 0.0, 110, 0.0, 1),
    (1, 1, 40, 0.1, 90, 0.0, 0, 0.0, 1),
    (1, 1, 4, 0.0, 0, 0.0, 60, 0.0, 1),
    (1, 1, 7, 0.0, 2, 0.0, 3, 0.0, 1),
    (1, 1, 3, 1.0, 2, 1.0, 4, 1.0, 0),
    # inside an element whose class name says plainly that it stands beside the text: only a row of long texts overrules it
    (0, 2, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (0, 2, 9, 0.0, 2, 1.0, 70, 0.0, 0),
    (0, 2, 30, 0.0, 60, 0.0, 80, 0.0, 0),
    (0, 2, 45, 0.1, 4, 0.0, 30, 0.0, 0),
    (0, 2, 95, 0.0, 12, 0.0, 40, 0.0, 0),
    (1, 2, 3, 1.0, 50, 0.0, 2, 1.0, 0),
    (1, 2, 8, 0.0, 90, 0.0, 85, 0.0, 0),
    (1, 2, 40, 0.0, 70, 0.0, 65, 0.0, 0),
    (1, 2, 60, 0.0, 5, 0.0, 12, 0.0, 0),
    (0, 2, 1, 1.0, 1, 1.0, 45, 0.0, 0),
    (0, 2, 2, 1.0, 2, 1.0, 90, 0.0, 0),
    (0, 2, 5, 0.0, 1, 1.0, 60, 0.0, 0),
    (1, 2, 2, 1.0, 3, 1.0, 80, 0.0, 0),
    (0, 2, 240, 0.0, 150, 0.0, 180, 0.0, 1),
    (1, 2, 210, 0.02, 190, 0.0, 160, 0.0, 1),
    (1, 2, 220, 0.0, 6, 0.0, 230, 0.0, 1),
)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int  # SIDE, UNKNOWN or MAIN
    named: int = UNNAMED  # or LAYOUT, BESIDE

    @property
    def link_density(self) -> float:
        return self.linked / self.words if self.words else 0.0


def _named(name: str) -> int:
    """What one class name, id or role says about its element; ``SIDE`` for what is never main text."""
    parts = {p.lower() for p in _NAME_PARTS.findall(name)}
    if not parts & _SIDE_NAMES:
        return UNNAMED
    if parts & _STATE_NAMES:
        return LAYOUT
    if parts & _OWN_ARTICLES:
        return SIDE
    return LAYOUT if parts & _TEXT_NAMES else BESIDE


def _place(name: str, rest: str, around: tuple[int, int]) -> tuple[int, int]:
    """What an element says about its content, by its kind and by its names; one that says nothing passes on what is around it."""
    place, named = around
    if name in ("body", "html"):
        return UNKNOWN, UNNAMED
    if place == SIDE:
        return around
    if name in _MAIN_ELEMENTS:
        return MAIN, BESIDE if named == BESIDE else UNNAMED
    if name in _SIDE_ELEMENTS and not (name == "header" and place == MAIN):  # an article's header holds its headline
        return SIDE, named
    for values in _ATTRIBUTE.findall(rest) if "=" in rest else ():
        for one in "".join(values).split():
            said = _named(one)
            if said == SIDE:
                return SIDE, named
            if not (place == MAIN and one.lower() == "header"):
                named = max(named, said)
    return place, named


def text_blocks(html: str) -> list[Block]:
    """The page's text between block-level tags, in order, with white space runs as one space."""
    blocks: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    open_elements: list[tuple[str, tuple[int, int]]] = []
    silent, in_link, at = "", False, 0

    def end_block() -> None:
        words = unescape("".join(pieces)).split()
        if words:
            place = open_elements[-1][1] if open_elements else (UNKNOWN, UNNAMED)
            blocks.append(Block(" ".join(words), len(words), min(len(words), len(unescape(" ".join(links)).split())), *place))
        pieces.clear()
        links.clear()

    following = _MARKUP.search(html)
    while tag := following:
        name, after = (tag["name"] or "").lower(), tag.end()
        if name in _RAW_END and not tag["close"] and not tag["rest"].endswith("/>"):
            end = _RAW_END[name].search(html, after)
            after = end.start() if end else len(html)
        following = _MARKUP.search(html, after)
        if silent:
            if name == silent and tag["close"]:
                silent, at = "", tag.end()
            continue
        if tag.start() < at:
            continue
        text = html[at : tag.start()]
        at = tag.end()
        if text:
            pieces.append(text)
            if in_link:
                links.append(text)
        if not name:
            continue
        if name == "a":
            in_link = not tag["close"]
        if name not in _INLINE:
            end_block()
        if tag["close"]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif name in _SILENT:
            silent = "" if tag["rest"].endswith("/>") else name
        elif name not in _EMPTY:
            if name in _SELF_CLOSING and any(n == name for n, _ in open_elements[-3:]):
                while open_elements.pop()[0] != name:
                    pass
            around = open_elements[-1][1] if open_elements else (UNKNOWN, UNNAMED)
            place = _place(name, tag["rest"], around)
            if name in _INLINE and place != around:
                end_block()
            if name not in _INLINE or place != around:
                open_elements.append((name, place))
    if not silent:
        pieces.append(html[at:])
    end_block()
    return blocks


@dataclass
class Node:
    """A test of one feature against a bound, or a leaf with the share of main text."""

    share: float
    feature: int = -1
    bound: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def keeps(self, row: tuple) -> bool:
        node = self
        while node.low is not None:
            node = node.low if row[node.feature] <= node.bound else node.high
        return node.share >= 0.5


def grow(rows: list[tuple], least: int = 1) -> Node:
    """A decision tree over rows whose last value is the label, split by Gini impurity."""
    share = sum(r[-1] for r in rows) / len(rows)
    node = Node(share)
    best = len(rows) * share * (1 - share)
    for f in range(len(rows[0]) - 1):
        values = sorted({r[f] for r in rows})
        for a, b in zip(values, values[1:]):
            sides = [r for r in rows if r[f] <= (a + b) / 2], [r for r in rows if r[f] > (a + b) / 2]
            ones = [sum(r[-1] for r in s) for s in sides]
            impurity = sum(n * (1 - n / len(s)) for n, s in zip(ones, sides))
            if min(map(len, sides)) >= least and impurity < best - 1e-9:
                best, node.feature, node.bound = impurity, f, (a + b) / 2
    if node.feature >= 0:
        node.low = grow([r for r in rows if r[node.feature] <= node.bound], least)
        node.high = grow([r for r in rows if r[node.feature] > node.bound], least)
    return node


@lru_cache(maxsize=1)
def default_tree() -> Node:
    """The tree over ``LABELLED_BLOCKS``."""
    return grow(list(LABELLED_BLOCKS))


def main_text(html: str | None, tree: Node | None = None) -> str:
    """The blocks of main text, joined by one space; empty if there are none."""
    tree = tree or default_tree()
    blocks = text_blocks(html or "")
    edge = Block("", 0, 0, UNKNOWN)
    kept = []
    for before, b, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        row = (b.place, b.named, b.words, b.link_density, before.words, before.link_density, after.words, after.link_density)
        if tree.keeps(row):
            kept.append(b.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, labelled: tuple = LABELLED_BLOCKS, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text`` for every page, from its whole HTML.

    A null or empty page, or one without main text, gets an empty text. Rows
    stay as they are, repeated ones too. Markup that is cut off or never
    closed runs to the end of the page. Other columns are not read. An empty
    table gives an empty result.
    """
    tree = grow(list(labelled))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "html"):
            texts = pa.array([main_text(h, tree) for h in as_text(b, "html")], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), texts], names=["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    found = rows.mapInArrow(extracted, f"id {dict(rows.dtypes)['id']}, url string, text string")
    return found.toDF(id_col, url_col, "text")
