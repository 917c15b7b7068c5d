"""A small document tree of a web page's block elements, and features of its nodes."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split())
# Annotations repeat a formula in another notation, which browsers do not show.
_HIDDEN = frozenset("""annotation annotation-xml button canvas datalist head iframe noscript object option script select style
    svg template textarea title""".split())
# What may stand in a head; anything else ends one that was left open.
_IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts while one of these is open ends it, unless the second kind lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# What the words in tag names, classes, ids and roles say about a block.
_TOPICS = (
    "article body content entry main post story text",
    "breadcrumb breadcrumbs links menu nav navbar navigation pagination tabs toc",
    "banner footer head header masthead copyright legal",
    "aside sidebar side rail widget widgets related recommended more trending",
    "ad ads advert advertisement promo sponsor sponsored sponsoring banner",
    "comment comments discussion disqus replies reply respond review reviews",
    "form login newsletter search signup subscribe subscription",
    "alert consent cookie cookies modal notice popup privacy warning",
    "share sharing social tags meta author byline date",
)
_TOPIC_OF: dict[str, tuple[int, ...]] = {}
for _number, _names in enumerate(_TOPICS):
    for _name in _names.split():
        _TOPIC_OF[_name] = (*_TOPIC_OF.get(_name, ()), _number)
_TOKEN = re.compile(r"[A-Z]?[a-z]+")
_SENTENCE = re.compile(r"[.,;!?]")
# Marks main text in training pages.
MARK = "data-main-text"


class Page(HTMLParser):
    """Blocks in page order: parent, tag, topics and text; `texts` holds (block, text) runs between block borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.topics, self.marked = [-1], ["html"], [frozenset()], [False]
        self.texts: list[tuple[int, str]] = []
        self.links = [0]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden: list[str] = []
        self.in_link = False
        self.run: list[str] = []
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.texts.append((self.open[-1][1], text))
            self.run = []

    def _close(self, down_to: int) -> None:
        self._end_run()
        del self.open[down_to:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.hidden == ["head"] and tag not in _IN_HEAD:
            self.hidden.clear()
        if self.hidden:
            if tag not in _VOID:
                self.hidden.append(tag)
            return
        if tag in _HIDDEN:
            self.hidden.append(tag)
        elif tag in ("br", "mtd"):
            self.run.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in _BLOCKS and tag not in ("html", "hr"):
            self._end_run()
            ends, walls = _ENDS.get(tag, ((), ()))
            for at in range(len(self.open) - 1, 0, -1):
                name = self.open[at][0]
                if name == "p" or name in ends:
                    self._close(at)
                elif name in walls or name in ("div", "section", "article", "td", "li") and not ends:
                    break
            names = [tag, *(value for key, value in attrs if value and key in ("class", "id", "role"))]
            tokens = [x.lower() for name in names for x in _TOKEN.findall(name)]
            self.parent.append(self.open[-1][1])
            self.tag.append(tag)
            self.topics.append(frozenset(n for x in tokens for n in _TOPIC_OF.get(x, ())) if tag != "body" else frozenset())
            self.marked.append(any(key == MARK for key, _ in attrs))
            self.links.append(0)
            self.open.append((tag, len(self.parent) - 1))
        elif tag == "hr":
            self._end_run()

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
        elif tag == "a":
            self.in_link = False
        elif tag in _BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    self._close(at)
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.run.append(data)
            if self.in_link:
                self.links[self.open[-1][1]] += len(data)


N_FEATURES = 17 + len(_TOPICS)


def node_features(page: Page) -> list[tuple]:
    """One row per block: densities of its subtree, its place, its siblings and its topics.

    A topic counts 2 on the block itself and 1 if an enclosing block has it.
    """
    count = len(page.parent)
    own, marks, blocks, links = [0] * count, [0] * count, [1] * count, list(page.links)
    before, sofar = [0] * count, 0
    starts = iter(page.texts)
    for block, text in starts:
        own[block] += len(text)
        marks[block] += len(_SENTENCE.findall(text))
    total, children = list(own), [0] * count
    for i in range(count - 1, 0, -1):
        up = page.parent[i]
        total[up] += total[i]
        marks[up] += marks[i]
        blocks[up] += blocks[i]
        links[up] += links[i]
        children[up] += 1
    for i in range(count):
        before[i] = sofar
        sofar += own[i]
    depth, place, inherited = [0] * count, [0] * count, [frozenset()] * count
    reached = [0] * count
    rows = []
    whole = max(1, total[0])
    for i in range(count):
        up = page.parent[i]
        if i:
            depth[i] = depth[up] + 1
            place[i], reached[up] = reached[up], reached[up] + 1
            inherited[i] = inherited[up] | page.topics[up]
        size, siblings, tag = total[i], children[up] if i else 1, page.tag[i]
        topics, above = page.topics[i], inherited[i]
        rows.append((
            depth[i], log1p(own[i]), log1p(size), size / whole, log1p(size / blocks[i]), min(1.0, links[i] / max(1, size)),
            100 * marks[i] / max(1, size), blocks[i], children[i], place[i], siblings, log1p((total[up] if i else size) / siblings),
            size / max(1, total[up] if i else size), before[i] / whole,
            float(tag[0] == "h" and tag[1:].isdigit()), float(tag == "p"), float(tag in ("li", "td", "dd", "dt")),
            *[2.0 if n in topics else 1.0 if n in above else 0.0 for n in range(len(_TOPICS))]))
    return rows
