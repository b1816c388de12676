"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams events. Text is gathered in lines, one for each block
element, with the number of tags met in it. The ratio of characters to tags is smoothed over
neighbouring lines by a Gaussian and split in two clusters by its threshold; lines in the
high cluster mark the content. The region is the ``article`` or ``main`` with most of their
text or, where there is none, the closest element that holds all of them and the title before
them. Every line in it belongs to the text, short ones as well, and so does a main heading that
stands beside the ``article``. Elements that never hold article text are skipped while parsing:
scripts, styles, controls, menus and footers. Forms, hidden blocks and those whose class or id
names an advert, a notice, a sidebar or comments are dropped with their lines, unless they turn
out to be wrapped around the content. Headers count only inside the region. Classes of inline
elements say nothing, since those are parts of sentences.

Elements are numbered as they open and know their parents, so sums over all that lies in an
element take one pass from the last to the first, however deep a page is nested.

Null and empty pages have an empty text. Unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGMA = 1.0
LEAST_SHARE = 0.3  # of the text in the high cluster, for an article or main
PROSE_LENGTH = 40  # lines of menus and lists of links are mostly shorter

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br script style noscript template svg button "
                   "select textarea".split())
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe "
                    "svg canvas object menu dialog audio video title".split())
# Closed by the start of the elements given, as HTML lets their end tags be left out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
BLOCKS_THAT_END_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form "
                              "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|"
    r"notice|popup|modal|overlay|newsletter|subscribe|signup|login|sidebar|side|widget|related|recommended|share|"
    r"sharing|social|breadcrumbs?|menu|nav|navbar|navigation|toolbar|footer|comments?|comment-list|replies|reply|"
    r"disqus|pagination|pager|skip-link|masthead|site-header|page-header|header-bar)(?:$|[\s_-])", re.I)
# Of these, the names of elements with prose of their own, which may outweigh the article.
OTHER_TEXTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|notice|"
    r"newsletter|related|recommended|comments?|comment-list|replies|reply|disqus)(?:$|[\s_-])", re.I)
# Says what else is on the page, as in "has-sidebar", and not what the element is.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|without|no)[_-]\S*", re.I)
# Articles may carry layout words in their class; these mean that it is none.
NOT_AN_ARTICLE = re.compile(r"(?:^|\s)(?:comment|reply|advert|promo|sponsored|related|teaser)(?:$|[\s_-])", re.I)
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar".split())
PAGE = ("html", "body")
ARTICLE = ("article", "main")
SPACE = re.compile(r"\s+")


class Lines(HTMLParser):
    """Gathers ``lines`` of (text, tags, number of the element) outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.names, self.parents = ["html"], [0]  # of each element; the first one is the page
        self.open: list[tuple[str, int, bool]] = []
        self.opened: Counter[str] = Counter()
        self.doubtful: dict[int, bool] = {}  # by kind, class or id; whether it names other texts
        self.skipping = 0
        self.text: list[str] = []
        self.tags = 0

    def end_line(self):
        if self.text and (text := SPACE.sub(" ", "".join(self.text)).strip()):
            self.lines.append((text, max(1, self.tags), self.open[-1][1] if self.open else 0))
            self.tags = 0
        self.text = []

    @staticmethod
    def skips(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in (*PAGE, "main"):
            return False
        return any(key == "role" and value in ROLES or key == "hidden" or
                   key == "aria-hidden" and value == "true" and tag in INLINE for key, value in attrs)

    def doubts(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """None for an element that may well hold the article; else whether it is named for
        other texts, and not just a form, a hidden block or a part of the layout."""
        if tag in (*PAGE, "main", "header"):
            return None
        names = NOT_AN_ARTICLE if tag == "article" else BOILERPLATE
        values = [LAYOUT.sub("", value) for key, value in attrs if key in ("class", "id") and value]
        named = [value for value in values if names.search(value)]
        if named:
            return any(map(OTHER_TEXTS.search, named))
        if tag == "form" or ("aria-hidden", "true") in attrs or ("role", "form") in attrs:
            return False
        return None

    def push(self, tag: str, skipped: bool):
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.open.append((tag, len(self.names), skipped))
        self.names.append(tag)
        self.opened[tag] += 1
        self.skipping += skipped

    def pop(self, at: int = -1):
        tag, _, skipped = self.open.pop(at)
        self.opened[tag] -= 1
        self.skipping -= skipped

    def close_to(self, depth: int):
        if not self.skipping:
            self.end_line()
        while len(self.open) > depth:
            self.pop()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            return
        if tag in INLINE:
            # Inline elements matter only where they hide their text.
            if self.skipping or self.skips(tag, attrs):
                self.push(tag, True)
            return
        if not self.skipping:
            self.end_line()
        if tag in BLOCKS_THAT_END_P and self.opened["p"]:
            self.close_to(self.last_open("p"))
        elif tag in CLOSED_BY and any(self.opened[name] and tag in by for name, by in CLOSED_BY.items()):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ("ul", "ol", "dl", "table", "select"):
                    break
                if tag in CLOSED_BY.get(self.open[at][0], ()):
                    self.close_to(at)
                    break
        skipped = bool(self.skipping) or self.skips(tag, attrs)
        if not skipped and (doubts := self.doubts(tag, attrs)) is not None:
            self.doubtful[len(self.names)] = doubts
        self.push(tag, skipped)

    def last_open(self, tag: str) -> int:
        return next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in VOID or not self.opened[tag]:
            return
        at = self.last_open(tag)
        if tag in INLINE:
            self.pop(at)
        else:
            self.close_to(at)

    def handle_data(self, data):
        if not self.skipping:
            self.text.append(data)

    def within(self, elements: set[int]) -> list[bool]:
        """For each element, whether it is one of ``elements`` or lies in one."""
        inside = [0 in elements]
        for element, parent in enumerate(self.parents[1:], 1):
            inside.append(inside[parent] or element in elements)
        return inside

    def totals(self, weights: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the weights given for it and for all in it."""
        sums = [0] * len(self.names)
        for element, weight in weights:
            sums[element] += weight
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums


def content_lines(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Which lines lie in the high cluster of the smoothed ratios."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    # Rounded, so that equal lines stay equal.
    smooth = np.round(np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weights, 9)
    threshold = round(smooth.mean(), 9)
    for _ in range(50):  # two means; the threshold settles between them
        high = smooth >= threshold
        if high.all():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if middle == threshold:
            break
        threshold = middle
    return smooth >= threshold


def without_boilerplate(page: Lines) -> list[tuple[str, int, int]]:
    """The lines outside doubtful elements. One that holds more prose than all these lines is
    a wrapper of the content, and only what is doubtful inside it stays out. Elements named for
    other texts are wrappers only if there is an ``article`` or ``main`` in them."""
    closed = dict(page.doubtful)
    while closed:
        # The outermost closed element around each one, and whether it may be a wrapper as far
        # as that element goes: past the last one named for other texts there is an article.
        outer, may = [0], [True]
        for element, parent in enumerate(page.parents[1:], 1):
            outer.append(outer[parent] or (element if element in closed else 0))
            may.append(not closed[element] and may[parent] if element in closed
                       else may[parent] or page.names[element] in ARTICLE)
        shown, prose, hidden = [], 0, Counter()
        for line in page.lines:
            text, _, element = line
            weight = len(text) if len(text) >= PROSE_LENGTH else 0
            if not outer[element]:
                shown.append(line)
                prose += weight
            elif may[element]:
                hidden[outer[element]] += weight
        wrapper = max(hidden, key=hidden.get, default=None)
        if wrapper is None or hidden[wrapper] <= prose:
            return shown
        del closed[wrapper]
    return page.lines


def main_text(html: str | None) -> str:
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    every = without_boilerplate(page)
    headers = {e for e, name in enumerate(page.names) if name == "header"}
    in_header = page.within(headers)
    lines = [line for line in every if not in_header[line[2]]]
    if not lines:
        return ""
    chosen = content_lines(np.array([len(text) / tags for text, tags, _ in lines])).tolist()
    marks = [line for line, high in zip(lines, chosen, strict=True) if high]
    mass = page.totals((element, len(text)) for text, _, element in marks)
    named = [e for e, name in enumerate(page.names) if name in ARTICLE and mass[e] and mass[e] >= LEAST_SHARE * mass[0]]
    if named:
        region = max(named, key=lambda e: (mass[e], e))
    else:
        before = lines[:chosen.index(True) + 1]
        titles = (line for tag in ("h1", "h2") for line in reversed(before) if page.names[line[2]] == tag)
        shared = [element for _, _, element in (*marks, *islice(titles, 1))]
        held = page.totals((element, 1) for element in shared)
        # Elements are numbered as they open, so the closest to the text has the highest number.
        region = max(e for e, n in enumerate(held) if n == len(shared) and page.names[e] not in (
            "p", "li", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "dd", "dt"))
    # A header of the page itself is no part of the article, even if the whole page is the region.
    in_header = page.within({e for e in headers if page.names[page.parents[e]] in PAGE})
    inside = page.within({region})
    texts = [(text, element) for text, _, element in every if not in_header[element]]
    first = next(at for at, (_, element) in enumerate(texts) if inside[element])
    own_title = any(page.names[element] == "h1" for _, element in texts if inside[element])
    start = first if own_title else title_before(page, [element for _, element in texts[:first]], region)
    return "\n".join([text for text, _ in texts[start:first]] + [text for text, element in texts[first:] if inside[element]])


def title_before(page: Lines, elements: list[int], region: int) -> int:
    """Where the text begins that belongs to a region without a main heading: at the last ``h1``
    before it that stands in the same part of the page, or else at the region."""
    around = set()
    while page.names[region := page.parents[region]] not in PAGE:
        around.add(region)
    beside = page.within(around)
    for at in range(len(elements) - 1, -1, -1):
        if not beside[elements[at]]:
            break
        if page.names[elements[at]] == "h1":
            return at
    return len(elements)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages], dtype=object)

    text = extracted.asNondeterministic()("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
