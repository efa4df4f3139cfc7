"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into a flat list of text blocks at its block-level tags. Each
block is described by its number of words and its link density (the share of
its words inside links), by the same figures of the blocks before and after it,
and by the kind of element it lies in. A decision tree fitted on a small
labelled table decides which blocks belong to the article. Menus and other lists
of links are told by their words and links alone; adverts, notices and footers
read like an article, and are told by the names that pages give them.

The time to read a page grows with its length, whatever is wrong with its tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object",
          "textarea", "select", "canvas", "audio", "video"}
#: Elements whose content is read as plain characters up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe"}
#: Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
#: Elements inside a block of text; every other tag ends the block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
          "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt",
          "u", "var", "wbr"}
#: Elements that frame a page rather than carry its article.
CHROME = {"header", "footer", "aside", "form", "button", "dialog", "fieldset"}
ARTICLE = {"article", "main"}
#: Elements that hold links. Inside an article they stand apart from it, and their text decides.
LINKS = {"nav", "menu"}
#: Words of class, id and role values that name something other than the article.
NOTICE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|comments?|comment-?list|consent|cookies?|"
    r"disqus|footer|gdpr|header|hidden|login|masthead|modal|newsletter|notices?|"
    r"popup|promo\w*|related|replies|respond|search|sidebar|signup|"
    r"sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
#: Words of class, id and role values that name a list of links.
LINK_NAMES = re.compile(r"(?:^|[\s_-])(?:breadcrumbs?|menu|nav\w*|pagination|share|sharing|skip|social|toolbar)"
                        r"(?:$|[\s_-])", re.I)
#: Words of class, id and role values that name the article.
BODY = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)
#: Words that say what a page has or lacks, not what an element is.
_FLAG = re.compile(r"(?:^|(?<=\s))(?:has|is|no|with|without)[_-]\S+", re.I)

_OTHER = r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
#: A comment or a tag; of a tag that never ends only the name.
_TOKEN = re.compile(_OTHER + r"(?:((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>))?+", re.S)
#: The same, where a tag ends at its first ">", also inside quotes.
_PLAIN_TOKEN = re.compile(_OTHER + r"(?:([^>]*+)(>))?+", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


@dataclass
class Block:
    """Text between two block-level tags. place: 1 in an article, -1 in a frame, else 0."""

    text: str
    words: int
    linked: int
    place: int


def _place(tag: str, name: str, outer: int) -> int:
    """The place of an element's text, from its tag, its names and the place around it."""
    if tag == "main":
        return 1  # whatever a page wraps it in
    if outer > 0:  # an article's header belongs to it
        tag, name = tag.replace("header", "div"), re.sub("header", "", name, flags=re.I)
    if outer >= 0 and (tag in LINKS or tag not in ("html", "body", *ARTICLE) and LINK_NAMES.search(name)):
        return 0
    body = bool(BODY.search(name))
    if tag in CHROME or tag not in ("html", "body") and NOTICE.search(name) and not (tag in ARTICLE and body):
        return -1
    return 1 if outer == 0 and (tag in ARTICLE or body) else outer


class _Open:
    """The elements that are open at a point of a page.

    Block elements are counted by name, inline ones by name within their block, so
    that an end tag without a start tag costs nothing.
    """

    def __init__(self) -> None:
        self.stack: list[tuple[str, int, bool, bool]] = []  # tag, place, hidden, inside a link
        self.counts = Counter()
        self.starts = [0]  # where the inline elements of each open block begin in the stack
        self.inline = [Counter()]

    @property
    def state(self) -> tuple[int, bool, bool]:
        return self.stack[-1][1:] if self.stack else (0, False, False)

    def push(self, tag: str, place: int, hidden: bool, link: bool) -> None:
        self.stack.append((tag, place, hidden, link))
        if tag in INLINE:
            self.inline[-1][tag] += 1
        else:
            self.counts[tag] += 1
            self.starts.append(len(self.stack))
            self.inline.append(Counter())

    def pop(self) -> str:
        tag = self.stack.pop()[0]
        if tag in INLINE:
            self.inline[-1][tag] -= 1
        else:
            self.counts[tag] -= 1
            self.starts.pop()
            self.inline.pop()
        return tag

    def close(self, tag: str) -> None:
        """Ends the last open element of a name; an inline one only inside the current block."""
        if (self.inline[-1] if tag in INLINE else self.counts)[tag]:
            while self.pop() != tag:
                pass

    def close_paragraph(self) -> None:
        """A paragraph ends where the next block begins."""
        start = self.starts[-1]
        if start and self.stack[start - 1][0] == "p":
            self.close("p")


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, hidden elements left out.

    Where a tag never ends, quotes no longer count from there on; a tag without
    any ``>`` after it is text, and so is the rest of the page.
    """
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    tree = _Open()
    place, hidden, link = tree.state

    def end() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(linked, len(words)), place))
        parts.clear()
        linked = 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw and not hidden:
            raw = unescape(raw) if "&" in raw else raw
            parts.append(raw)
            if link:
                linked += len(raw.split())

    at, token = 0, _TOKEN
    while match := token.search(html, at):
        closing, tag, attributes, closed = match[1], (match[2] or "").lower(), match[3] or "", match[4]
        if tag and not closed:
            if token is _PLAIN_TOKEN:
                break
            token = _PLAIN_TOKEN
            continue
        text(html[at:match.start()])
        at = match.end()
        if not tag:
            continue
        if tag not in INLINE:
            end()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if closing:
            tree.close(tag)
            place, hidden, link = tree.state
        elif tag in RAW:
            close = re.compile(f"</{re.escape(tag)}\\b[^>]*+(?:>|\\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in VOID:
            if tag not in INLINE:
                tree.close_paragraph()
                place, hidden, link = tree.state
            name = ""
            if attributes:
                name = _FLAG.sub("", " ".join(filter(None, (x for m in _NAMED.findall(attributes) for x in m))))
                hidden = hidden or bool(_HIDDEN.search(attributes))
            place, hidden = _place(tag, name, place), hidden or tag in HIDDEN
            link = link or tag == "a"
            tree.push(tag, place, hidden, link)
    text(html[at:])
    end()
    return found


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: place, then words and link density of it and its neighbours."""
    words = np.array([0, *(b.words for b in page), 0], float)
    density = np.array([0, *(b.linked / b.words for b in page), 0], float)
    return np.stack([np.array([b.place for b in page], float), words[1:-1], density[1:-1],
                     words[:-2], density[:-2], words[2:], density[2:]], axis=1)


#: Labelled pages, made up: for each block its place, words, linked words and
#: whether it belongs to the article (1) or not (0).
LABELLED = [
    [(0, 1, 1, 0), (0, 1, 1, 0), (0, 2, 2, 0), (-1, 9, 0, 0), (1, 8, 0, 1), (1, 60, 0, 1),
     (1, 120, 4, 1), (1, 3, 0, 1), (-1, 11, 1, 0)],
    [(0, 1, 1, 0), (0, 3, 3, 0), (1, 5, 0, 1), (1, 4, 0, 1), (1, 1, 0, 1), (1, 200, 10, 1),
     (-1, 40, 2, 0), (-1, 25, 0, 0), (-1, 8, 1, 0)],
    [(0, 2, 2, 0), (0, 1, 1, 0), (0, 3, 3, 0), (0, 9, 0, 1), (0, 45, 1, 1), (0, 80, 3, 1),
     (0, 6, 0, 1), (0, 70, 0, 1), (0, 2, 2, 0), (0, 3, 2, 0), (0, 5, 1, 0)],
    [(0, 1, 1, 0), (0, 4, 4, 0), (0, 30, 0, 1), (0, 12, 0, 1), (0, 33, 2, 1), (0, 4, 3, 0),
     (0, 4, 4, 0), (0, 7, 1, 0)],
    [(-1, 6, 0, 0), (-1, 70, 0, 0), (1, 2, 0, 1), (1, 12, 12, 1), (1, 2, 2, 1), (1, 35, 0, 1),
     (-1, 90, 3, 0), (-1, 2, 2, 0)],
    [(0, 3, 0, 0), (0, 2, 2, 0), (0, 2, 2, 0), (0, 7, 0, 1), (0, 150, 5, 1), (0, 5, 0, 1),
     (0, 90, 0, 1), (0, 4, 0, 0)],
    [(0, 5, 5, 0), (0, 6, 5, 0), (0, 7, 6, 0), (0, 14, 13, 0), (0, 20, 18, 0), (0, 55, 0, 1),
     (0, 8, 8, 0), (0, 16, 15, 0)],
    [(1, 1, 0, 1), (1, 1, 0, 1), (-1, 1, 0, 0), (-1, 300, 0, 0)],
    [(0, 2, 2, 0), (1, 6, 0, 1), (1, 2, 0, 1), (1, 30, 0, 1), (1, 1, 0, 1), (1, 14, 1, 1),
     (1, 2, 0, 1), (1, 90, 0, 1), (1, 2, 0, 1), (1, 250, 0, 1), (1, 1, 0, 1), (-1, 6, 0, 0)],
    [(-1, 8, 0, 0), (1, 3, 0, 1), (1, 1, 0, 1), (1, 5, 5, 1), (1, 1, 0, 1), (1, 60, 0, 1),
     (1, 2, 0, 1), (1, 2, 1, 1), (1, 2, 0, 1), (1, 7, 0, 1), (1, 1, 1, 1), (-1, 2, 0, 0)],
    [(0, 3, 3, 0), (0, 8, 0, 1), (0, 40, 0, 1), (0, 61, 2, 1), (0, 35, 0, 1), (0, 22, 0, 1), (0, 75, 1, 1),
     (0, 52, 0, 1), (0, 33, 3, 1), (0, 18, 0, 1), (0, 90, 2, 1), (0, 27, 0, 1), (0, 4, 4, 0)],
    [(0, 1, 1, 0), (0, 2, 2, 0), (0, 6, 0, 1), (0, 110, 4, 1), (0, 24, 0, 1), (0, 47, 0, 1), (0, 15, 0, 1),
     (0, 83, 2, 1), (0, 38, 0, 1), (0, 29, 1, 1), (0, 64, 0, 1), (0, 19, 0, 1), (0, 2, 2, 0)],
    [(1, 6, 0, 1), (1, 70, 0, 1), (1, 64, 1, 1), (1, 12, 0, 1)], [(0, 2, 2, 0), (1, 9, 0, 1), (1, 55, 0, 1), (1, 80, 0, 1)],
    [(1, 90, 0, 1), (1, 1, 0, 1)], [(0, 1, 1, 0), (0, 30, 0, 1), (0, 66, 0, 1), (0, 20, 0, 1)], [(0, 120, 0, 1), (0, 2, 0, 1)],
    [(0, 25, 0, 1)], [(0, 4, 0, 1)], [(0, 12, 0, 1), (0, 3, 0, 1)],
]


def _grow(x: np.ndarray, y: np.ndarray, depth: int) -> tuple | float:
    """A tree of (feature, bound, at or below, above), split by least Gini impurity."""
    if depth == 0 or len(set(y)) < 2:
        return float(y.mean())
    best = (len(y) * 2 * y.mean() * (1 - y.mean()) - 1e-9, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for bound in (values[:-1] + values[1:]) / 2:
            low = x[:, f] <= bound
            cost = sum(2 * len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            if cost < best[0]:
                best = (cost, (f, bound, low))
    if best[1] is None:
        return float(y.mean())
    f, bound, low = best[1]
    return f, float(bound), _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree(depth: int = 6) -> tuple | float:
    """The decision tree, fitted on the labelled table."""
    rows = [features([Block("", w, a, p) for p, w, a, _ in page]) for page in LABELLED]
    return _grow(np.concatenate(rows), np.array([keep for page in LABELLED for *_, keep in page]), depth)


def _keeps(tree: tuple | float, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, an empty line between two."""
    page = blocks(html)
    if not page:
        return ""
    tree = block_tree()
    return "\n\n".join(b.text for b, row in zip(page, features(page).tolist()) if _keeps(tree, row))


def extract(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole HTML in column ``name``.

    Null and empty HTML give an empty text. A column that is already called ``name`` is
    replaced; all other columns and every row, repeated ones too, stay as they are.
    """
    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "") for h in column.to_pylist()], pa.string())

    return pages.withColumn(name, run(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
