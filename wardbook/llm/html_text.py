"""Main text of web pages, by text density.

The standard library's streaming parser turns a page into lines, one for each
block of text.  A line's ratio of text to tags is high in prose and low in
menus.  The ratios are smoothed along the page with a Gaussian, and lines above a
threshold show where the content is.  The smallest element that holds all of it and the
headline is the article; its short lines belong to it too.  Names of elements and
classes only help to tell adverts, notices and comments, which are prose as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.text_bytes import in_small_batches

# Elements whose text is never part of an article.
LEFT_OUT = set("head title script style noscript template nav footer aside button select textarea menu dialog iframe object svg math canvas audio video".split())
# Elements that can hold an article.
PAGE = set("html body".split())
HOLDERS = PAGE | set("main article section div td table center blockquote".split())
HEADINGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
# Elements that run within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())


def _named(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-]|\d)", re.IGNORECASE)


# Words of a class, id or role that mark notices, adverts, sidebars and comments; layouts around an article can have them too.
ASIDE = _named(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|signup|login|"
    r"sidebar|side|footer|comments?|commentlist|disqus|respond|replies|search|complementary|contentinfo")
# Words that mark lists of links; a part of an article can have them too, and is then mostly plain text.
LINKS = _named(r"nav\w*|menu\w*|breadcrumbs?|pagination|pager|widgets?|masthead|topbar|toolbar|share|sharing|social|related|recommended")
LONG_NUMBER = re.compile(r"&#(\d{8,})")
WIDTH = 1.5  # of the Gaussian, in lines
MOST_OF_IT = 0.8  # share of the dense text that sets an article apart from the rest of its page


class Line(NamedTuple):
    words: str
    tags: int  # since the line before
    linked: float  # share of the text that is in links
    element: int  # the innermost one around it


@dataclass
class Element:
    """An element that can matter for the choice.  Elements are numbered as they open, so a parent's number is smaller."""

    name: str
    parent: int
    aside: str = ""  # "links" or "prose" if its names mark it as one
    header: int = 0  # the header element around it
    heading: bool = False  # is, or is in, a heading
    stated: bool = False  # is, or is in, a declared article


class PageLines(HTMLParser):
    """Collects a page's lines of text and the tree of elements around them, in time proportional to its length."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", 0)]
        self.open: list[tuple[str, int, bool]] = []  # name, number, left out
        self.depth: Counter[str] = Counter()  # open elements by name
        self.headline: tuple[int, int] | None = None  # rank and number of the first highest heading or declared article
        self.hidden = self.links = self.tags = self.linked = 0
        self.body = False
        self.text: list[str] = []
        # Python refuses to read very long numbers; eight digits are beyond the last character already.
        self.feed(LONG_NUMBER.sub(lambda found: "&#" + (found[1].lstrip("0") or "0")[:8], html))
        self.close()
        self.end_line()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take '<![...' for a comment, whatever follows."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if self.text:
            words = " ".join("".join(self.text).split())
            if words:
                self.lines.append(Line(words, self.tags, min(1.0, self.linked / len(words)), self.open[-1][1] if self.open else 0))
                self.tags = self.linked = 0
            self.text = []

    def leave(self) -> str:
        name, _, left_out = self.open.pop()
        self.hidden -= left_out
        self.depth[name] -= 1
        return name

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br" and not self.hidden:
                self.text.append(" ")
            return
        self.end_line()
        self.links = 0
        if tag in VOID:
            return
        if tag == "body" and not self.body:  # an unclosed head ends here
            self.body = True
            while self.open and self.open[-1][0] != "html":
                self.leave()
        layout = tag in PAGE or tag in ("main", "article")
        left_out = tag in LEFT_OUT or not layout and any(name == "hidden" for name, _ in attrs)
        names = "" if layout else " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        aside = "prose" if tag == "form" or ASIDE.search(names) else "links" if LINKS.search(names) else ""
        if left_out or aside or tag in HOLDERS or tag in HEADINGS or tag == "header":
            self.enter(tag, left_out, aside)

    def enter(self, tag: str, left_out: bool, aside: str) -> None:
        number, parent = len(self.elements), self.open[-1][1] if self.open else 0
        around = self.elements[parent]
        stated = tag in ("article", "main")
        header = number if tag == "header" else around.header
        self.elements.append(Element(tag, parent, aside, header, tag in HEADINGS or around.heading, stated or around.stated))
        self.open.append((tag, number, left_out))
        self.depth[tag] += 1
        self.hidden += left_out
        if not self.hidden and (stated or tag in HEADINGS):
            rank = HEADINGS.get(tag, 0) + 10 * bool(header)  # a page's header often has the name of the site
            if self.headline is None or rank < self.headline[0]:
                self.headline = rank, number

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_line()
        if self.depth[tag]:
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def around(self, element: int) -> list[int]:
        """The element and all around it, innermost first; 0 is the page."""
        found = [element]
        while element:
            element = self.elements[element].parent
            found.append(element)
        return found

    def held(self, sizes: Iterable[float], lines: list[Line]) -> list[float]:
        """The sum of the lines' sizes in each element."""
        total = [0.0] * len(self.elements)
        for line, size in zip(lines, sizes):
            total[line.element] += size
        for number in range(len(total) - 1, 0, -1):
            total[self.elements[number].parent] += total[number]
        return total

    def without_asides(self) -> list[Line]:
        """The lines outside forms, notices, comments and the like.

        A list of links is known by its links, not by its name alone.  An aside of several lines with more
        text than there is outside all asides is wrapped around the article and hides nothing, unless
        the headline stands elsewhere, with text of its own.
        """
        text = self.held((len(line.words) for line in self.lines), self.lines)
        linked = self.held((len(line.words) * line.linked for line in self.lines), self.lines)
        inner = [0] * len(self.elements)  # the innermost aside around each element
        for number, element in enumerate(self.elements[1:], 1):
            real = element.aside == "prose" or element.aside == "links" and 2 * linked[number] >= text[number]
            inner[number] = number if real else inner[element.parent]
        own, count = Counter({0: 0.0}), Counter[int]()
        for line in self.lines:
            if not self.elements[line.element].heading and not self.elements[line.element].header:
                own[inner[line.element]] += len(line.words) * (1 - line.linked)
                count[inner[line.element]] += 1
        largest = max(own, key=own.__getitem__)
        open_to = {0}
        if count[largest] > 1 and (not own[0] or self.headline is None or largest in self.around(self.headline[1])):
            open_to.update(self.around(largest))
        kept, passed = [], 0
        for line in self.lines:
            if inner[line.element] in open_to:
                kept.append(line._replace(tags=line.tags + passed))
                passed = 0
            else:
                passed += line.tags
        return kept

    def article(self, lines: list[Line], dense: np.ndarray) -> int:
        """The smallest element with all dense text and the headline; 0 if that is the whole page."""
        held = self.held(dense, lines)
        whole = held[0] * (1 - 1e-9)
        found = max(n for n, e in enumerate(self.elements) if held[n] >= whole and not e.heading)
        headline = self.around(self.headline[1]) if self.headline and held[0] else []
        if headline:
            shared = set(headline)
            found = next(n for n in self.around(found) if n in shared)
        if self.elements[found].name in PAGE:  # other text of the page is dense too
            most = [n for n in headline or range(1, len(held)) if held[n] >= MOST_OF_IT * whole and not self.elements[n].heading and self.elements[n].name not in PAGE]
            found = most[0] if most else 0
        return found


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian average along the page; weights beyond its ends are left out."""
    reach = int(3 * WIDTH)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / WIDTH) ** 2)
    full = slice(reach, reach + len(ratios))
    return np.convolve(ratios, bell)[full] / np.convolve(np.ones(len(ratios)), bell)[full]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    page = PageLines(html)
    elements = page.elements
    lines = page.without_asides()
    plain = np.array([not elements[line.element].header for line in lines], bool)
    if not plain.any():
        return ""
    size = np.array([len(line.words) for line in lines], float)
    linked = np.array([line.linked for line in lines])
    ratio = smoothed(size * (1 - linked) / np.array([max(1, line.tags) for line in lines]))
    dense = plain & (ratio >= ratio.mean() - ratio.std() - 1e-9) & (linked < 0.5)  # of two lines, the thinner is just at the threshold
    if not dense.any():
        return ""
    article = page.article(lines, size * dense)
    inside = [article == 0] + [False] * (len(elements) - 1)
    for number, element in enumerate(elements[1:], 1):
        inside[number] = number == article or inside[element.parent]
    titled = {elements[line.element].header for line in lines if elements[line.element].heading}
    # An article's own header has its headline; a page's header is no part of the article.
    kept = np.array([inside[line.element] and (own or article > 0 and inside[elements[line.element].header] and elements[line.element].header in titled) for line, own in zip(lines, plain)])
    # Menus at the ends do not count, nor do thin ends of a page without a clear article.
    first, last = np.flatnonzero(kept & (linked < 0.5 if article else dense))[[0, -1]]
    while first and kept[first - 1] and elements[lines[first - 1].element].heading:
        first -= 1
    place = np.arange(len(lines))
    kept &= (place >= first) & (place <= last) | np.array([elements[line.element].stated for line in lines])
    return "\n".join(line.words for line, keep in zip(lines, kept) if keep)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of every whole page, and ``n_chars``, its code points.

    A null or empty page has the text ''.  Columns of these two names are replaced.
    """
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in rows], pa.string())

    return in_small_batches(pages).withColumn("text", F.arrow_udf(texts, "string")(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
