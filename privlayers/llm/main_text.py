"""Main text of web pages: a minimum cut separates content from boilerplate."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never have content, and those whose text is never shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "script style noscript template head title svg iframe object textarea select button annotation annotation-xml".split()
)
# What a page's head can hold; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that don't start a block of their own: parts of a sentence, formulas, and what is hidden within one.
FORMULA = frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms"
    " mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
INLINE = FORMULA | (HIDDEN - {"head", "title"}) | frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends these open elements first.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " main menu nav ol p pre section table ul".split()
)
SCOPES = frozenset("article aside div footer form header main nav section td th table ul ol body".split())

BOILERPLATE = frozenset("nav footer aside form menu dialog header".split())
CONTENT = frozenset("article main".split())
# Words in an element's class, id or role that tell boilerplate from content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header login menu nav navbar navigation newsletter notice notices popup promo promotion"
    " related reply replies response responses share sharing sidebar signup social sponsor sponsored subscribe subscription widget"
    " complementary contentinfo search toolbar discussion masthead teaser alert modal overlay".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Capacities: what it costs to part a block from the label that its features speak
# for, and to give two related blocks different labels.
CERTAIN, LIKELY, NEXT_TO, SAME_PARENT = 1000, 6, 2, 3
# The same for names: one made of telling words only, one that holds such a word among
# others, and a form, which can also be wrapped around a whole page.
NAMED, HINTED, IN_FORM = 14, 5, 2
# Names that only tell how an element is laid out, as in "has-sidebar" or "entry-header".
LAYOUT_WORDS, STATE_WORDS = frozenset(["header", "sidebar"]), frozenset("has is no with without".split())


class _Blocks(HTMLParser):
    """Blocks of a page in order: [text pieces, characters in links, parent, path]."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # name, number, evidence, leads elsewhere
        self.made = 0
        self.hidden = self.links = 0
        self.blocks: list[list] = []
        self.fresh = True

    def _evidence(self, tag: str, attrs: list) -> int:
        """Below 0 for boilerplate, above 0 for content, 0 if nothing is known."""
        above = self.open[-1][2]
        if tag in ("body", "html"):
            return above
        named = 0
        for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split():
            parts = set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower()))
            telling = parts & BOILERPLATE_WORDS
            if parts & STATE_WORDS or telling == {"header"} and above > 0:
                continue
            if telling and parts == telling:
                named = -NAMED
            elif telling and not (parts & CONTENT_WORDS and telling <= LAYOUT_WORDS):
                named = min(named, -HINTED)
            elif not telling and parts & CONTENT_WORDS and named == 0:
                named = NAMED
        if tag == "header" and above > 0:
            return above  # an article's own heading
        if tag in CONTENT:
            # A whole page can be in a wrapper, but articles among comments or in an aside are not its text.
            return -NAMED if named == -NAMED else above if tag == "article" and above <= -NAMED else CERTAIN
        if tag == "form":
            return min(named, above, -HINTED if above > 0 else -IN_FORM)
        if tag in BOILERPLATE:
            return -CERTAIN
        if named < 0:
            return min(named, above)
        return named if named and -NAMED < above <= 0 else above

    def _close(self, at: int) -> None:
        for name, _, _, leads in self.open[at:]:
            self.hidden -= name in HIDDEN
            self.links -= leads
            self.fresh |= name not in INLINE
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        ends = CLOSES.get(tag, ("p",) if tag in CLOSES_P else ())
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ends:
                self._close(at)
                break
            if self.open[at][0] in SCOPES:
                break
        if tag == "body":
            self._close(1)
        self.fresh |= tag not in INLINE
        if tag == "br" and self.blocks and not self.fresh:
            self.blocks[-1][0].append(" ")
        if tag not in VOID:
            self.made += 1
            leads = tag == "a" and any(name == "href" for name, _ in attrs)  # others only name a place
            self.open.append((tag, self.made, self._evidence(tag, attrs), leads))
            self.hidden += tag in HIDDEN
            self.links += leads

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.hidden:
            return
        if self.fresh:
            if data.isspace():
                return
            parent = next(n for name, n, _, _ in reversed(self.open) if name not in INLINE and name != "p")
            self.blocks.append([[], 0, parent, self.open[-1][2]])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][1] += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[tuple[str, float, int, int]]:
    """(text, share of it in links, number of the parent element, evidence) of every
    block of text that a page shows, in order; white space is one space."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = []
    for pieces, linked, parent, evidence in parser.blocks:
        raw = "".join(pieces)
        text = " ".join(raw.split())
        if text:
            found.append((text, linked / len(raw), parent, evidence))
    return found


def minimum_cut(gain: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Labels of nodes at least cost: ``-gain`` (if negative) for True, ``gain`` for
    False, and an edge's capacity (node, node, capacity) if its nodes differ.

    Maximum flow from a source, tied to nodes of positive gain, to a sink, tied to the
    others, by shortest levels; nodes that the source still reaches are True."""
    n = len(gain)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[int] = []
    at: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, forth: int, back: int) -> None:
        at[a].append(len(to))
        at[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, g in enumerate(gain):
        if g > 0:
            link(source, i, g, 0)
        elif g < 0:
            link(i, sink, -g, 0)
    for a, b, capacity in edges:
        link(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in at[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, a = [], source
            while tried[a] < len(at[a]):
                e = at[a][tried[a]]
                if room[e] and level[to[e]] == level[a] + 1:
                    break
                tried[a] += 1
            if tried[a] < len(at[a]):
                path.append(e)
                a = to[e]
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty if it has none.

    Elements speak for content or boilerplate. Their names do too, but can be outweighed
    by the text: long blocks with few links count as content. Short ones do only on pages without
    any other content. Neighbouring blocks and those of one parent tend to the same label."""
    blocks = page_blocks(html or "")
    gain, edges, last = [], [], {}
    speaks = lambda text, linked, _, evidence: evidence > 0 or evidence == 0 and linked < 0.5 and text.count(" ") >= 9
    short = -1 if any(speaks(*block) for block in blocks) else LIKELY
    for i, (text, linked, parent, evidence) in enumerate(blocks):
        spaces = text.count(" ")
        looks = -LIKELY if linked >= 0.5 else 2 * LIKELY if spaces >= 39 else LIKELY if spaces >= 9 else short
        gain.append(evidence if abs(evidence) == CERTAIN else evidence + looks)
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    kept = minimum_cut(gain, edges)
    return "\n".join(block[0] for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text_col``, the page's main text.

    Null and empty pages give an empty text. Other columns stay as they are, but for
    an older ``text_col``, which is replaced."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col), F.lit("")))).drop(html_col)
