"""The main text of web pages by minimum cut.

A page is read into blocks of text. A classifier gives each block a cost for calling it content and a cost for
calling it boilerplate, from the elements around it, its length and its links; the costs are capacities of edges
from a source and to a sink. Neighbouring blocks, and blocks of one parent element, are joined by further edges,
so that a short paragraph goes with the article around it. The smallest cut splits the page in two.

A form, or an element named like boilerplate, may also wrap the page itself. One that holds most of the text does not
count as boilerplate if it is a form, or if the page's first article or main heading lies in it.

How long a block must be to look like content is measured against the longest one of its page, so that short pages keep
their text. An element that hides its text but is never closed hides nothing, except a script or style. Broken markup is
read as far as it makes sense and never stops a job.

References are decoded, white space inside a block becomes one space, and blocks are joined by an empty line.
A null, empty or text-free page has an empty text. Every input row gives one output row.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements whose text is never shown as prose. The parser itself finds where the first two end.
CODE = frozenset(("script", "style"))
SILENT = frozenset("noscript template title svg math iframe object select button textarea datalist".split())
# Elements that run inside a line of text; every other element ends a block. Options, whose end tags may be left out, are silent by the list around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark optgroup option q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
PROSE = frozenset("p li dt dd td th blockquote pre figcaption caption".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RIGHTS = re.compile(r"(?i)(©|\(c\) *[0-9]|copyright\b|all rights reserved)")
# Elements, and words in class, id or role, that speak for boilerplate or for an article.
ASIDE = frozenset("nav footer aside menu dialog".split())
ASIDE_WORDS = re.compile(
    r"(?i)(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!without[-_])(ads?|adverts?|advertisements?|sponsor(ed)?|promo(tion)?|banner|(site|page|main|top|global)?(nav|navbar|navigation|menu|footer)|breadcrumbs?|sidebar|"
    r"widget|related|recommend(ed|ations)?|share|sharing|social|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|(user|reader)?comments?(list|form|section|area|box|thread|wrapper|body|text|content)?|respond|replies|disqus|pagination|pager|toolbar|complementary|contentinfo|search)(?![a-z])"
)
ARTICLE = frozenset(("article", "main"))
HUMP = re.compile("(?<=[a-z])(?=[A-Z])")
ARTICLE_WORDS = re.compile(r"(?i)(?<![a-z])(article|main|content|entry|post|story|body)(?![a-z])")


@dataclass
class Block:
    parent: int
    aside: bool
    article: bool
    mark: int
    tag: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class Reader(HTMLParser):
    """Blocks of text with what is known of the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[tuple[Block, str, bool]] = []
        self.open: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        self.depths: Counter[str] = Counter()
        self.hiding: list[tuple[str, int]] = []
        self.hidden: Counter[str] = Counter()
        self.outer: dict[int, int] = {}  # each marked element and the marked one around it
        self.forms: set[int] = set()
        self.elements = 0
        self.code = self.link = False
        self.block: Block | None = None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CODE:
            self.code = True
        elif tag in SILENT:
            self.hiding.append((tag, len(self.texts)))
            self.hidden[tag] += 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.link = any(name == "href" for name, _ in attrs)
        elif tag not in INLINE:
            self.block = None
            if tag in VOID:
                return
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and self.open[-1][0] == tag:
                self.open.pop()
                self.depths[tag] -= 1
            _, _, aside, article, mark = self.open[-1]
            words = HUMP.sub("-", " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
            aside = aside or tag in ASIDE or tag == "header" and not article
            article = article or tag in ARTICLE or bool(words and ARTICLE_WORDS.search(words))
            self.elements += 1
            named = bool(words and ASIDE_WORDS.search(words) and tag not in ("body", "html"))
            if tag == "form" and not named:
                self.forms.add(self.elements)
            if tag == "form" or named:
                self.outer[self.elements] = mark
                mark = self.elements
            self.open.append((tag, self.elements, aside, article, mark))
            self.depths[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in CODE:
            self.code = False
        elif tag in SILENT:
            while self.hidden[tag]:
                opened, start = self.hiding.pop()
                self.hidden[opened] -= 1
                if opened == tag:
                    del self.texts[start:]
                    break
        elif tag == "a":
            self.link = False
        elif tag not in INLINE:
            self.block = None
            while self.depths[tag]:
                closed = self.open.pop()[0]
                self.depths[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.code:
            return
        if self.block is None:
            if not data.strip():
                return
            tag, _, aside, article, mark = self.open[-1]
            self.block = Block(self.open[-2][1] if len(self.open) > 1 else 0, aside, article, mark, tag)
        self.texts.append((self.block, data, self.link))

    def blocks(self) -> list[Block]:
        """The blocks that hold visible text, in page order."""
        found = {id(block): block for block, _, _ in self.texts}
        for block, data, link in self.texts:
            block.parts.append(data)
            block.linked += link * len(data)
        for block in found.values():
            block.text = " ".join("".join(block.parts).split())
        return [block for block in found.values() if block.text]


def judge_marks(blocks: list[Block], outer: dict[int, int], forms: set[int]) -> None:
    """Count blocks below a marked element as boilerplate, unless that element wraps the page."""
    held: Counter[int] = Counter()
    for block in blocks:
        held[block.mark] += max(0, len(block.text) - block.linked)
    total = sum(held.values())
    for mark in sorted(outer, reverse=True):  # inner elements have higher numbers
        held[outer[mark]] += held[mark]
    large = {mark for mark in outer if 2 * held[mark] > total}

    def free(allowed: set[int]) -> set[int]:
        """Marked elements that are allowed, with all marked ones around them."""
        found = {0}
        for mark in sorted(outer):
            if mark in allowed and outer[mark] in found:
                found.add(mark)
        return found

    wrapping = free(large)
    mark = next((b.mark for b in blocks if (b.article or b.tag == "h1") and not b.aside and b.mark in wrapping), 0)
    wrappers = large & forms
    while mark:
        wrappers.add(mark)
        mark = outer[mark]
    clean = free(wrappers)
    for block in blocks:
        block.aside = block.aside or block.mark not in clean


def content_odds(block: Block, long: float) -> float:
    """How much more it costs to call the block boilerplate than to call it content; ``long`` characters speak for content."""
    size = len(block.text)
    linked = block.linked / max(size, 1) > 0.5
    odds = min(2.0, size / long) - 1.0 - 4.0 * linked - 3.0 * bool(RIGHTS.match(block.text))
    return odds - 12.0 * block.aside + 5.0 * block.article + 1.0 * (block.tag in PROSE and not linked) + 0.5 * (block.tag in HEADINGS)


def cut(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source's side of a smallest cut.

    Each node above zero sends what it can to the nearest nodes below zero. Once it reaches none of them, no later
    flow can pass through what it does reach: that is its side of the cut, and it is not searched again. So time
    grows with the number of nodes as long as flows stay near, as on pages they do.
    """
    room: list[dict[int, float]] = [{} for _ in odds]
    for (a, b), weight in edges.items():
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left = list(odds)  # above zero: what the source can still send; below: what the sink can still take
    inside = [False] * len(odds)
    for source in range(len(odds)):
        while left[source] > 1e-9 and not inside[source]:
            came, queue, end = {source: -1}, deque((source,)), -1
            while queue and end < 0:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came and not inside[j]:
                        came[j] = i
                        if left[j] < -1e-9:
                            end = j
                            break
                        queue.append(j)
            if end < 0:
                for i in came:
                    inside[i] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(left[source], -left[end], *(room[a][b] for a, b in steps))
            left[source] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return inside


def extract(html: str | None, near: float = 0.5, sibling: float = 1.0) -> str:
    reader = Reader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks()
    judge_marks(blocks, reader.outer, reader.forms)
    longest = max((len(block.text) - block.linked for block in blocks if not block.aside), default=0)
    long = min(60.0, max(longest, 1) / 2)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = near
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0.0) + sibling
        last[block.parent] = i
    kept = cut([content_odds(block, long) for block in blocks], edges)
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


@F.pandas_udf(StringType())
def _extracted(html: pd.Series) -> pd.Series:
    return html.map(extract)


def main_text(html: str | Column) -> Column:
    """The main text of the pages in column ``html``."""
    return _extracted(F.coalesce(html, F.lit("")))
