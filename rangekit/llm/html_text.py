"""Main text of web pages from the density of text between tags.

A page is read as a stream of parser events and cut into lines at block tags. Each line has a ratio of text to
tags; the ratios are smoothed with a Gaussian, and lines above a threshold taken from the page itself are content.
The content region is the smallest element that holds all of the content; its lines are kept whole, short ones
too. Scripts and the like are never read. Elements that are seldom part of an article (menus, headers, footers, forms and
those whose class, id or role says advert, sidebar, comment or the like) are marked, and left out before any of that, unless
they hold the article: layouts are called `has-sidebar`, and whole pages stand in one form or in a menu that is never closed.
Ids are often made from headings, so that a part of an article can be called `related-work`: such a name counts only where
the text is no prose either.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section
select summary table tbody td textarea tfoot th thead title tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of an article.
LEFT_OUT = frozenset("audio button canvas head iframe input noscript object script select style svg template textarea title video".split())
#: Elements that are left out unless they hold the article.
MARKED = frozenset("aside dialog footer form header menu nav search".split())
#: Words in a class, id or role that mark such elements.
LEFT_OUT_NAMES = re.compile(r"""(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|
    footer|footnav|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo\w*|related|replies|
    search|share|sharing|sidebar|sidenav|signup|social|sponsor\w*|subscribe|subscription|toolbar|topbar|widget)(?![a-z])""", re.X)
#: Classes of blocks whose text can be prose, but is never the article's.
OTHERS_TEXT = re.compile(r"(?<!\S)(ads?|advert\w*|comments?|consent|cookies?|disqus|gdpr|newsletter|promo\w*|replies|sponsor\w*)(?!\S)")
#: Words in an id that stay a mark when the id has more words.
NOT_TOPICS = re.compile(r"(?<![a-z])(ads?|advert\w*|comments?|consent|cookies?|disqus|footer|gdpr|newsletter|promo\w*|replies|sidebar|sidenav|sponsor\w*|subscribe)(?![a-z])")
#: Elements whose id only says where a link leads.
LINK_TARGETS = frozenset("a h1 h2 h3 h4 h5 h6".split())
#: Prose has at least so many characters for each tag, and at most this share of them in links.
MIN_PROSE_RATIO, MAX_LINK_SHARE = 5, 0.5
#: Elements that can be the content region.
REGIONS = frozenset("article body div main section table td".split())
ENDED_BY = {"p": BLOCKS - {"br", "body", "html", "title", "option"}, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
            "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


class Before(NamedTuple):
    """What had been read when an element began that is left out unless it turns out to be prose."""

    lines: int
    parts: list[str]
    n_parts: int
    tags: int
    read: tuple[int, int, int]


class PageLines(HTMLParser):
    """Lines of a page as (text, tags in it, region), regions as a tree given by `parents`.

    `marks` has one number for each region: 2 if its element is left out unless it holds an article, 1 if it also stays
    where it holds nearly all prose of the page, else 0.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents, self.names, self.marks = [0], [""], [0]
        self.linked = [0]  # characters in links by region
        self.open: list[tuple[str, int, bool, Before | None]] = []  # tag, region, left out, doubtful since
        self.parts: list[str] = []
        self.tags = 0
        self.in_link = False
        self.read = (0, 0, 0)  # characters, those in links, tags

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of the source are not needed, and counting them takes time."""
        return j

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
            self.tags = 0
        self.parts = []

    def count_tag(self, out: bool) -> None:
        if not out:
            self.tags += 1
            self.read = *self.read[:2], self.read[2] + 1

    def named_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether the names of an element leave it out for certain, and whether they do if it is no prose."""
        names = {k: v.lower() for k, v in attrs if k in ("class", "id", "role") and v and LEFT_OUT_NAMES.search(v.lower())}
        if not names:
            return False, False
        inside = any(t in ("article", "main") for t, *_ in self.open)
        if tag in LINK_TARGETS or tag == "section" and inside:
            names.pop("id", None)
        if inside:
            certain = "role" in names or tag in BLOCKS and bool(OTHERS_TEXT.search(names.get("class", "")))
        else:
            topic = tag in ("section", "div") and list(names) == ["id"] and not LEFT_OUT_NAMES.fullmatch(names["id"])
            certain = bool(names) and not (topic and (tag == "section" or not NOT_TOPICS.search(names["id"])))
        return certain, bool(names) and not certain

    def leave(self, first: int) -> bool:
        """Close the open elements from `first` on, and take back the text of doubtful ones that are no prose."""
        out = False
        for tag, _, out, before in reversed(self.open[first:]):
            if before:
                chars, linked, tags = (now - then for now, then in zip(self.read, before.read))
                if linked > MAX_LINK_SHARE * chars or tag in BLOCKS and chars < MIN_PROSE_RATIO * tags:
                    del self.lines[before.lines :], before.parts[before.n_parts :]
                    self.parts, self.tags, self.read, out = before.parts, before.tags, before.read, True
        del self.open[first:]
        return out

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self.handle_endtag(self.open[-1][0])
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
        region, out = self.open[-1][1:3] if self.open else (0, False)
        before, mark = None, 0
        if out:
            pass
        elif tag in LEFT_OUT:
            out = True
        elif tag in MARKED and (tag != "header" or not any(t in ("article", "main") for t, *_ in self.open)):
            mark = 1 if tag in ("form", "menu", "nav", "search") else 2
        elif attrs and tag not in ("html", "body", "article", "main"):
            named, doubtful = self.named_out(tag, attrs)
            if doubtful:
                before = Before(len(self.lines), self.parts, len(self.parts), self.tags, self.read)
            elif named and tag in BLOCKS and not any(k == "class" and v and OTHERS_TEXT.search(v.lower()) for k, v in attrs):
                mark = 1
            else:
                out = named
        self.count_tag(out or mark > 0)
        if tag in VOID:
            return
        if (tag in REGIONS or mark) and not out:
            self.parents.append(region)
            self.names.append(tag)
            self.marks.append(mark)
            self.linked.append(0)
            region = len(self.parents) - 1
        self.open.append((tag, region, out, before))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.in_link = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                marked = self.marks[self.open[i][1]] > 0 and (i == 0 or self.open[i - 1][1] != self.open[i][1])
                self.count_tag(self.leave(i) or marked)
                if marked:
                    self.tags = 0
                break
            if self.open[i][0] in REGIONS and tag not in REGIONS and tag not in ("html",):
                break

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][2]:
            self.parts.append(data)
            chars, linked, tags = self.read
            size = len(data.strip())
            self.read = chars + size, linked + size * self.in_link, tags
            self.linked[self.open[-1][1] if self.open else 0] += size * self.in_link

    def close(self) -> None:
        super().close()
        self.end_line()
        self.leave(0)


#: A Gaussian with a deviation of one line, cut at three.
GAUSSIAN = np.exp(-0.5 * np.arange(-3, 4) ** 2)
GAUSSIAN /= GAUSSIAN.sum()


def smoothed(values: np.ndarray) -> np.ndarray:
    """Convolution with the Gaussian; beyond the ends the outer values go on."""
    return np.convolve(np.concatenate([values[:1].repeat(3), values, values[-1:].repeat(3)]), GAUSSIAN, mode="valid")


def within(region: int, parents: list[int]) -> np.ndarray:
    """True for a region and all regions inside it."""
    inside = np.zeros(len(parents), bool)
    inside[region] = True
    for r in range(region + 1, len(parents)):
        inside[r] = inside[parents[r]]
    return inside


def dense_text(lines: list[tuple[str, int, int]], parents: list[int]) -> list[float]:
    """Characters in lines above the threshold, by region."""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    ratios = smoothed(sizes / np.maximum([tags for _, tags, _ in lines], 1))
    dense = sizes * (ratios >= min(ratios.std(), ratios.mean()))
    return np.bincount([region for *_, region in lines], dense, len(parents)).tolist()


def summed(own: list[float], parents: list[int]) -> list[float]:
    """What each region has with all regions inside it."""
    own = list(own)
    for region in range(len(parents) - 1, 0, -1):
        own[parents[region]] += own[region]
    return own


def lines_to_judge(page: PageLines) -> list[tuple[str, int, int]]:
    """Lines outside marked elements, after the marks are taken from those that hold the article.

    That is the case if every article or main element with dense text is marked, or, without such an element, nearly all prose.
    """
    marks, parents = page.marks, page.parents
    if not any(marks):
        return page.lines
    dense = dense_text(page.lines, parents)
    held, linked = summed(dense, parents), summed(page.linked, parents)
    named = [name in ("article", "main") for name in page.names]
    articles = summed([h * n for h, n in zip(held, named)], parents)
    while True:
        hidden = [False]
        for region in range(1, len(parents)):
            hidden.append(marks[region] > 0 or hidden[parents[region]])
        visible = summed([0 if h else d for h, d in zip(hidden, dense)], parents)
        outermost = [r for r in range(1, len(parents)) if marks[r] and not hidden[parents[r]]]
        free = any(n and v > 0 for n, v in zip(named, visible))
        around = [r for r in outermost if articles[r] > 0]
        if not free and not around:
            around = [r for r in outermost if marks[r] == 1 and held[r] > 10 * visible[0] and linked[r] <= MAX_LINK_SHARE * held[r]]
        if free or not around:
            return [line for line in page.lines if not hidden[line[2]]]
        marks[max(around, key=lambda r: (articles[r], held[r]))] = 0


def content_region(lines: list[tuple[str, int, int]], parents: list[int], names: list[str]) -> int:
    """The only article or main element, else the smallest element that holds all lines above the threshold."""
    held = summed(dense_text(lines, parents), parents)
    top = 0
    for name in ("main", "article"):
        inside = within(top, parents)
        named = [r for r in range(1, len(parents)) if names[r] == name and held[r] > 0 and inside[r]]
        if len(named) == 1:
            top = named[0]
    if top:
        return top
    return max(r for r in range(len(parents)) if held[r] == held[0])


def main_text(html: str | None) -> str:
    """Lines of the content region joined by line feeds; empty for a page without text or no page."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = lines_to_judge(page) if page.lines else []
    if not lines:
        return ""
    inside = within(content_region(lines, page.parents, page.names), page.parents)
    return "\n".join(text for text, _, r in lines if inside[r])


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Replace the column `html` by the main text of each page, in the column `into`; other columns and rows stay."""
    others = [c for c in pages.columns if c not in (html, into)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], texts], [*others, into])

    schema = pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{html}`").cast("string").alias(into)).schema
    return pages.select(*[F.col(f"`{c}`") for c in [*others, html]]).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every saved web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
