"""The main text of web pages, found by composite text density.

For every element the characters per tag are computed, lowered where much of
the text lies in links.  An article's blocks are dense, so the element with the
largest sum of its children's densities is the article.  The least density on
the way from the body to it tells which other elements are dense enough to
hold more of the article.  If the page marks its article as such, all of that
element is taken, and nothing else.  Elements that are menus, forms or the like
by tag, or discussions by class, never count.  Other elements with a class such as
"sidebar" count only if they hold the article or most of the page's text:
"has-sidebar" may be the name of what is around it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import portions

SKIPPED = {
    "head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea",
    "iframe", "object", "svg", "canvas", "dialog", "menu", "audio", "video",
}
# Page headers are skipped, but not the heading of an article.
SKIPPED_OUTSIDE = {"header"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that only format their text belong to the block around them.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|masthead|"
    r"footer|sidebar|widget|related|recommend\w*|share|sharing|social|comments?|disqus|respond|newsletter|subscribe|signup|login|pagination|pager)(?:$|[\s_-])",
    re.I,
)
# The header of a page, but not that of an article, which holds its title.
PAGE_HEADER = re.compile(r"(?:^|\s)(?!(?:[\w-]*[_-])?(?:article|blog|content|entry|news|post|story)[_-]header)(?:[\w-]*[_-])?header(?:$|[\s_-])", re.I)
# Discussions can be longer than the article that they are about.  "has-comments" names what is around one.
DISCUSSION = re.compile(
    r"(?:^|\s)(?:[\w-]*[_-])?(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:comments?|disqus|respond)"
    r"(?:[_-](?:area|list|section|thread|wrapper|container|body))?(?:$|\s)", re.I,
)
# Any other element, and any text, ends a head whose end tag is left out.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# An opening tag in the first set ends an open element of the second.
CLOSES = {
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(),
        {"p"},
    ),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
    "th": {"td", "th", "p"}, "option": {"option"},
}
STOPS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "html", "td", "blockquote"}


class _Page(HTMLParser):
    """Elements of a page in their order, and its text in pieces; None parts blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.last, self.names = [-1], [0], ["html"]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.open: list[tuple[str, int, bool]] = [("html", 0, False)]  # tag, element, skipped
        self.pieces: list[tuple[int, str | None]] = []
        self.links = 0
        self.named: list[int] = []  # elements that are no part of an article by their class or id

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._leave_head(tag in IN_HEAD)
        if tag in VOID:
            if not self.open[-1][2]:
                self.pieces.append((self.open[-1][1], None if tag == "hr" else " "))
            return
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in CLOSES[tag]:
                    self._close(at)
                    break
                if self.open[at][0] in STOPS:
                    break
        _, parent, skipped = self.open[-1]
        named = False
        if not skipped:
            inside = any(t in ("article", "main") for t, _, _ in self.open)
            skipped = tag in SKIPPED or tag in SKIPPED_OUTSIDE and not inside
            for name, value in attrs:
                if value and name in ("class", "id"):
                    named = named or bool(NOISE.search(value)) or not inside and bool(PAGE_HEADER.search(value))
                    skipped = skipped or bool(DISCUSSION.search(value))
                skipped = skipped or bool(value and name == "role" and value.lower() in ROLES)
                skipped = skipped or name == "hidden" or name == "aria-hidden" and value == "true"
        self.links += tag == "a"
        if tag in INLINE and (skipped or not named):
            self.link_tags[parent] += tag == "a" and not skipped
            self.open.append((tag, parent, skipped))
            return
        if not skipped:
            if named:
                self.named.append(len(self.parents))
            if tag not in INLINE:
                self.pieces.append((len(self.parents), None))
            self.parents.append(parent)
            self.last.append(0)
            self.names.append(tag)
            for counts, first in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, int(tag == "a"))):
                counts.append(first)
            parent = len(self.parents) - 1
        self.open.append((tag, parent, skipped))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "<div/>" opens a div in HTML

    def _leave_head(self, stays: bool) -> None:
        if self.open[-1][0] == "head" and not stays:
            self._close(len(self.open) - 1)

    def _close(self, at: int) -> None:
        for tag, element, skipped in reversed(self.open[at:]):
            self.links -= tag == "a"
            if tag not in INLINE and not skipped:
                self.pieces.append((element, None))
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self._leave_head(not data.strip())
        _, element, skipped = self.open[-1]
        if skipped:
            return
        self.pieces.append((element, data))
        n = len(data) - data.count(" ")
        self.chars[element] += n
        if self.links:
            self.link_chars[element] += n


def _drop_named(page: _Page) -> None:
    """Take out the elements named as no part of an article, but for those that hold it or most of its unlinked text."""
    text, last = [c - n for c, n in zip(page.chars, page.link_chars)], list(range(len(page.parents)))
    for i in range(len(text) - 1, 0, -1):
        p = page.parents[i]
        text[p] += text[i]
        last[p] = max(last[p], last[i])
    # Lists of comments or related pages can be made of articles, too; the page's own is the longest.
    articles = [i for i, name in enumerate(page.names) if name == "article" and text[i]]
    held = [i for i, name in enumerate(page.names) if name == "main" and text[i]] + sorted(articles, key=lambda i: -text[i])[:1]
    around = held[-1] if held else 0  # a page that marks no article is searched as a whole
    gone = [False] * len(text)
    for i in page.named:
        most = around <= i <= last[around] and 2 * text[i] > text[around]
        if not gone[i] and not most and not any(i <= h <= last[i] for h in held):
            gone[i : last[i] + 1] = [True] * (last[i] + 1 - i)
    new = [n - 1 for n in accumulate(not g for g in gone)]
    page.parents = [new[p] if p >= 0 else p for p in page.parents]
    for values in (page.parents, page.names, page.chars, page.tags, page.link_chars, page.link_tags):
        values[:] = [v for v, g in zip(values, gone) if not g]
    page.pieces = [(new[i], piece) for i, piece in page.pieces if not gone[i]]


def _densities(page: _Page) -> list[float]:
    """Composite text density of every element; also turns the page's counts into those of whole subtrees."""
    counts = (page.chars, page.tags, page.link_chars, page.link_tags)
    page.last = list(range(len(page.parents)))
    for i in range(len(page.parents) - 1, 0, -1):
        p = page.parents[i]
        page.last[p] = max(page.last[p], page.last[i])
        for c in counts:
            c[p] += c[i]
    share = page.link_chars[0] / max(1, page.chars[0])
    out = []
    for chars, tags, link_chars, link_tags in zip(*counts):
        base = math.log(chars / max(1, chars - link_chars) * link_chars + share * chars + math.e)
        inner = chars / max(1, link_chars) * max(1, tags) / max(1, link_tags)
        out.append(chars / max(1, tags) * (math.log(inner) / base if inner > 1 else 0.0))
    return out


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one a line, white space in a block as one blank."""
    page = _Page()
    page.feed(html)
    page.close()
    if page.named:
        _drop_named(page)
    density = _densities(page)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parents[i]] += density[i]
    if page.chars[0] == 0:
        return ""
    best = lambda first: max(range(first, page.last[first] + 1), key=lambda i: (sums[i], -i))
    top = best(0)
    least, i, above = density[top], top, {}
    while page.parents[i] >= 0:
        above[page.names[i]] = i
        least, i = min(least, density[i]), page.parents[i]
    kept = [False] * len(density)
    marked = above.get("article", above.get("main"))
    if marked is not None:
        kept[marked : page.last[marked] + 1] = [True] * (page.last[marked] + 1 - marked)
    # Else every element that is dense enough contributes its own densest subtree.
    for first in [] if marked is not None else [0, *(i for i in range(1, len(density)) if density[i] >= least)]:
        if not kept[first]:
            found = best(first)
            found = found if sums[found] else first
            kept[found : page.last[found] + 1] = [True] * (page.last[found] + 1 - found)
    blocks, parts = [], []
    for element, piece in [*page.pieces, (0, None)]:
        if piece is None:
            if block := " ".join("".join(parts).split()):
                blocks.append(block)
            parts = []
        elif kept[element]:
            parts.append(piece)
    return "\n".join(blocks)


def with_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``; text is empty for a page without any, and for a null html."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(h.as_py() or "") for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")


def page_texts(spark, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = with_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
