"""Main text of web pages from streaming parser events and text-to-tag ratios.

The standard library's HTML parser reports tags and text as it reads. They are gathered into lines,
one per block of text, each with its share of text per tag. Smoothed over neighbouring lines, the
ratios fall into two clusters: running text and page furniture. The smallest part of the page that
holds all running text is the article; all its lines are kept, short ones too. Names in the markup only
help: what they call furniture is left out, unless most of the running text stands in it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose content is never main text.
FURNITURE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script search select style svg template textarea title".split()
)
# A class, id or role that names furniture: one of these words, alone or with others that only say which or where.
_PLACE = r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|list|box|bar|links?|buttons?|icons?|posts?|articles?|section|area)"
_NAME = (
    r"(?:ads?|advert\w*|alerts?|banners?|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notifications?|popup|promo\w*|related|repl(?:y|ies)|search|"
    r"share|sharing|sidebars?|social|sponsor\w*|subscribe|toolbar|widgets?)\d*"
)
NAMED = re.compile(rf"(?<!\S)(?:(?:{_PLACE}|\d+)-+)*{_NAME}(?:-+(?:{_NAME}|{_PLACE}|\d+))*(?!\S)")
# One such word among others, as in user-comments or adSlot.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
FURNITURE_WORD = re.compile(_NAME)
# End tags may be left out: an element ends the ones named here, up to the nearest element named after them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}),
}
# Elements that can stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that can hold an article.
REGIONS = frozenset("article body div main section table".split())
# Blocks of so many characters are running text, also where others have a higher ratio.
LONG = 200
UNFINISHED = re.compile(r"<(?:!--(?:(?!-->).)*|[a-zA-Z/!][^<>]*)\Z", re.S)


@dataclass
class Element:
    """An element with the number of the one around it, and what its tag and names tell."""

    tag: str
    parent: int
    in_article: bool
    furniture: bool
    maybe_furniture: bool


@dataclass
class Line:
    """A block of text in pieces, each with the number of its element, and the tags in and before the block."""

    pieces: list[tuple[str, int]]
    tags: int
    element: int

    def text(self, hidden: list[bool]) -> str:
        return " ".join("".join(piece for piece, element in self.pieces if not hidden[element]).split())


class Lines(HTMLParser):
    """Gathers a page's elements and lines, as the parser reports tags and text. Elements come after those around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, False, False, False)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.pieces: list[tuple[str, int]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.pieces:
            self.lines.append(Line(self.pieces, self.tags, self.open[-1]))
            self.pieces, self.tags = [], 0

    def close_down_to(self, depth: int) -> None:
        """Close all open elements from a depth on."""
        for element in self.open[depth:]:
            self.open_tags[self.elements[element].tag] -= 1
        del self.open[depth:]

    def close(self, tags: set[str] | None = None, within: set[str] = frozenset()) -> None:
        """Close the open elements with some tags, up to the nearest one of ``within``; without tags, end the page."""
        if tags is None:
            super().close()
            return
        if any(self.open_tags[tag] for tag in tags):
            found, depth = None, len(self.open) - 1
            while depth and (tag := self.elements[self.open[depth]].tag) not in within:
                if tag in tags:
                    found = depth
                    if not within:
                        break
                depth -= 1
            if found:
                self.close_down_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in IN_HEAD and self.elements[self.open[-1]].tag == "head"):
            self.end_line()
            self.close({"head"})
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.close({"p"})
        elif tag == "br":
            self.pieces.append((" ", self.open[-1]))
        if tag in ENDS:
            self.close(*ENDS[tag])
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        around = self.elements[self.open[-1]]
        furniture = tag in FURNITURE or (tag == "header" and not around.in_article)
        maybe = False
        if names and tag not in ("html", "body", "main"):
            furniture |= bool(NAMED.search(names.lower().replace("_", "-")))
            maybe = tag != "h1" and any(FURNITURE_WORD.fullmatch(word.lower()) for word in WORD.findall(names))
        self.elements.append(Element(tag, self.open[-1], around.in_article or tag in ("article", "main"), furniture, maybe))
        self.open.append(len(self.elements) - 1)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self.close({tag})

    def handle_data(self, data: str) -> None:
        self.pieces.append((data, self.open[-1]))


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian average of each line's ratio with those of its neighbours."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(ratios, weights)[reach:-reach]
    # rounded, so that equal ratios stay equal at both ends of the page
    return np.round(total / np.convolve(np.ones(len(ratios)), weights)[reach:-reach], 9)


def running_text(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the upper of two clusters, split where their means are equally far."""
    threshold = ratios.mean()
    for _ in range(100):
        upper = ratios >= threshold
        if upper.all():
            break
        moved = (ratios[upper].mean() + ratios[~upper].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return ratios >= threshold


def _inherited(elements: list[Element], own: list[bool]) -> list[bool]:
    """For each element whether it or one around it is marked."""
    for number, element in enumerate(elements):
        own[number] = own[number] or own[element.parent]
    return own


def _amounts(elements: list[Element], lines: list[tuple[str, int]]) -> list[int]:
    """The characters of some lines inside each element."""
    amounts = [0] * len(elements)
    for text, element in lines:
        amounts[element] += len(text)
    for number in range(len(elements) - 1, 0, -1):
        amounts[elements[number].parent] += amounts[number]
    return amounts


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, separated by blank lines."""
    parser = Lines()
    parser.feed(UNFINISHED.sub("", html))
    parser.close()
    parser.end_line()
    elements = parser.elements
    hidden = _inherited(elements, [e.furniture for e in elements])
    lines, ratios, tags = [], [], 0
    for line in parser.lines:
        tags += line.tags
        if text := line.text(hidden):
            lines.append((text, line.element))
            ratios.append(len(text) / max(tags, 1))
            tags = 0
    if not lines:
        return ""
    running = [line for line, runs in zip(lines, running_text(smooth(np.array(ratios))), strict=True) if runs or len(line[0]) >= LONG]
    # an element that may be furniture by its name is none if it holds most of the running text
    amounts = _amounts(elements, running)
    hidden = _inherited(elements, [h or (e.maybe_furniture and 2 * n <= amounts[0]) for h, e, n in zip(hidden, elements, amounts, strict=True)])
    running = [line for line in running if not hidden[line[1]]]
    # text inside elements named for articles goes first
    amounts = _amounts(elements, [line for line in running if elements[line[1]].in_article] or running)
    # the innermost region around all of it, or the whole article if that is a part of one
    region = max((k for k, e in enumerate(elements) if e.tag in REGIONS and amounts[k] == amounts[0]), default=0)
    around = [region]
    while around[-1]:
        around.append(elements[around[-1]].parent)
    for tag in ("main", "article"):
        region = max((k for k in around if elements[k].tag == tag), key=around.index, default=region)
    inside = _inherited(elements, [k == region for k in range(len(elements))])
    return "\n\n".join(text for line in parser.lines if inside[line.element] and (text := line.text(hidden)))


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of column ``html`` as the string column ``into``.

    Whole pages are read; character references are decoded, white space inside a block becomes one
    space, and blocks are joined by blank lines. A null or empty page, or one without text, gives an
    empty string; markup cut off at the end of a page is dropped. Pages are read one by one: repeated
    rows get equal results, other columns pass through, and a column named ``into`` is replaced.
    """

    @F.arrow_udf("string")
    def text_of(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return pages.withColumn(into, text_of(F.col(html)))
