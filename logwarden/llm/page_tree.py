"""Web pages as trees of blocks, with what tells an article from the rest of a page about each.

Only blocks are nodes. Text belongs to the innermost one; inline markup leaves no trace but how much of
the text is in links. A document's nodes are in page order, so the nodes below one follow it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

#: Block elements by what they are used for.
BLOCKS = {
    "html": "page", "body": "page", "div": "div", "section": "section", "article": "article", "main": "main",
    "nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "p": "p",
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"), "heading"),
    **dict.fromkeys(("ul", "ol", "dl", "menu", "dir"), "list"), **dict.fromkeys(("li", "dt", "dd"), "item"),
    **dict.fromkeys(("table", "thead", "tbody", "tfoot", "tr", "caption"), "table"),
    **dict.fromkeys(("form", "fieldset", "legend"), "form"), "dialog": "dialog",
    **dict.fromkeys(("blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "center"), "quote"),
}
KINDS = tuple(dict.fromkeys(BLOCKS.values()))
#: Elements that show no text of the page.
HIDDEN = frozenset(("script", "style", "noscript", "template", "head", "title", "textarea", "select", "button",
                    "iframe", "object", "svg", "canvas", "audio", "video", "datalist"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Open elements that end where another one begins.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "tbody": ("tr", "thead", "tbody"),
            "tfoot": ("tr", "tbody"), "body": ("head",)}
#: Words in the attributes class, id and role, by what they say that a block is for.
PURPOSES = {
    "article": ("article", "story", "post", "entry"),
    "content": ("content", "text", "body", "main"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo"),
    "notice": ("cookie", "consent", "alert", "notice", "message", "modal", "popup", "banner"),
    "menu": ("menu", "nav", "navbar", "navigation", "breadcrumb", "toolbar"),
    "frame": ("header", "top", "footer", "bottom", "contentinfo"),
    "aside": ("sidebar", "widget", "related", "links", "author"),
    "share": ("share", "social", "tags"),
    "comments": ("comment", "comments", "reply"),
    "form": ("form", "search", "newsletter", "subscribe"),
}
_BIT = {word: 1 << k for k, words in enumerate(PURPOSES.values()) for word in words}
#: White space as HTML has it.
SPACE = re.compile(r"[ \t-\r]+")
NUMBERS = ("chars", "words", "marks", "links")
FEATURES = (*KINDS, *[f"named {w}" for w in PURPOSES], *[f"in {w}" for w in PURPOSES], *[f"below {k}" for k in KINDS], *[f"child of {k}" for k in KINDS],
            "log chars", "log words", "marks a char", "share in links", "share of page", "share before", "log blocks",
            "chars a block", "depth", "place", "siblings", "own share",
            "share of parent", "links around", "blocks around", "marks around")


class PageTree(HTMLParser):
    """The blocks of a page (nodes) and its texts, each with the node that it belongs to."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.kinds: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []  # behind the last node below each
        self.words: list[int] = []
        self.marked: list[str | None] = []  # the attribute data-main, which labels pages to learn from
        self.numbers: list[list[int]] = []
        self.texts: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, bool]] = []  # tag, innermost node, whether it is hidden
        self._count: Counter[str] = Counter()
        self._run: list[str] = []
        self._node("html", ())
        self._open.append(("html", 0, False))
        self.feed(html)
        self.close()
        self._flush()
        while self._open:
            self._pop()

    def _node(self, tag: str, attributes) -> int:
        parent = self._open[-1][1] if self._open else -1
        words, marked = 0, None
        for name, value in attributes:
            if name in ("class", "id", "role"):
                for word in re.findall("[a-z]+", (value or "").lower()):
                    words |= _BIT.get(word, 0)
            elif name == "data-main":
                marked = value
        self.kinds.append(KINDS.index(BLOCKS[tag]))
        self.parents.append(parent)
        self.ends.append(0)
        self.words.append(words)
        self.marked.append(marked)
        self.numbers.append([0, 0, 0, 0])
        return len(self.kinds) - 1

    def _flush(self) -> None:
        """The text since the last edge of a block is one block of text."""
        text = SPACE.sub(" ", "".join(self._run)).strip(" ")
        self._run.clear()
        if text:
            node = self._open[-1][1]
            self.texts.append((node, text))
            numbers = self.numbers[node]
            numbers[0] += len(text)
            numbers[1] += text.count(" ") + 1
            numbers[2] += text.count(".") + text.count(",") + text.count("?") + text.count("!")

    def _pop(self) -> str:
        tag, node, _ = self._open.pop()
        self._count[tag] -= 1
        if tag in BLOCKS:
            self.ends[node] = len(self.kinds)
        return tag

    def _close(self, tag: str) -> None:
        if self._count[tag]:
            self._flush()
            while self._pop() != tag:
                pass

    def handle_starttag(self, tag: str, attributes) -> None:
        if tag in VOID:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self._run.append("\n")
            return
        if tag == "html":
            return
        if tag in BLOCKS:
            if tag != "tr" or self._count["table"]:
                for other in ENDED_BY.get(tag, ()):
                    if not (other in ("li", "dt", "dd") and self._inner_list(other)):
                        self._close(other)
            self._close("p")
            self._flush()
            self._open.append((tag, self._node(tag, attributes), self._open[-1][2]))
        else:
            if tag in ("td", "th"):
                self._run.append(" ")
            self._open.append((tag, self._open[-1][1], self._open[-1][2] or tag in HIDDEN))
        self._count[tag] += 1

    def _inner_list(self, item: str) -> bool:
        """Whether a list was opened inside the open item."""
        for tag, _, _ in reversed(self._open):
            if tag == item:
                return False
            if BLOCKS.get(tag) == "list":
                return True
        return True

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            if tag not in ("html", "body"):  # what comes behind the body still belongs to the page
                self._close(tag)
        elif self._count[tag]:
            # Inline elements end inside their block only.
            for k in range(len(self._open) - 1, -1, -1):
                if self._open[k][0] == tag:
                    del self._open[k]
                    self._count[tag] -= 1
                    break
                if self._open[k][0] in BLOCKS:
                    break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            if self._count["a"]:
                self.numbers[self._open[-1][1]][3] += len(data)


def features(pages: list[PageTree]) -> np.ndarray:
    """One row for each node of the pages, one after the other; columns as in ``FEATURES``."""
    sizes = np.array([len(p.kinds) for p in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    kind = np.concatenate([p.kinds for p in pages])
    parent = np.concatenate([p.parents for p in pages]) + first
    end = np.concatenate([p.ends for p in pages]) + first
    node = np.arange(len(kind))
    root = node == first
    parent[root] = node[root]
    own = np.concatenate([p.numbers for p in pages]).astype(float)
    words = np.concatenate([np.array(p.words, np.uint64) for p in pages])
    has = (words[:, None] >> np.arange(len(PURPOSES), dtype=np.uint64)) & np.uint64(1) == 1
    kinds = kind[:, None] == np.arange(len(KINDS))
    depth, above, below = np.zeros(len(kind)), np.zeros_like(has), np.zeros_like(kinds)
    at = np.where(root, -1, parent)
    while (up := np.flatnonzero(at >= 0)).size:
        depth[up] += 1
        above[up] |= has[at[up]]
        below[up] |= kinds[at[up]]
        at[up] = np.where(root[at[up]], -1, parent[at[up]])
    before = np.vstack([np.zeros(4), np.cumsum(own, 0)])
    chars, count, marks, links = (before[end] - before[node]).T
    page = np.maximum(chars[first], 1)
    blocks = end - node
    order = np.lexsort((node, parent))
    heads = np.flatnonzero(np.concatenate([[True], parent[order][1:] != parent[order][:-1]]))
    siblings = np.diff(np.append(heads, len(order)))
    place, family = np.empty(len(kind)), np.empty(len(kind))
    place[order] = np.arange(len(order)) - np.repeat(heads, siblings)
    family[order] = np.repeat(siblings, siblings)
    some = np.maximum(chars, 1)
    return np.column_stack([
        kinds, has, above, below, kinds[parent] & ~root[:, None], np.log1p(chars), np.log1p(count), marks / some, np.minimum(links / some, 1), chars / page,
        (before[node, 0] - before[first, 0]) / page, np.log(blocks), chars / blocks, depth, place / family, family, own[:, 0] / some,
        chars / some[parent], np.minimum(links / some, 1)[parent], np.log(blocks)[parent], (marks / some)[parent]])
