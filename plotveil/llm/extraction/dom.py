"""Parse HTML pages into trees of block elements and text runs, stored in flat arrays.

The parser accepts any input, runs in linear time and does not recurse. It inserts implied end
tags, ignores unmatched ones, and closes any elements still open at the end of the page.
"""

import enum
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np

from plotveil.llm.arrays import counts_to_offsets
from plotveil.llm.extraction.hints import BOILERPLATE, LANDMARK, extract_hints


class NodeKind(enum.IntEnum):
    """The structural type of a node, independent of its semantic role."""

    TEXT = 0
    INLINE = 1
    PARAGRAPH = 2
    HEADING = 3
    ITEM = 4
    LIST = 5
    CONTAINER = 6


# The HTML elements that start a new block.
_BLOCK_TAGS_BY_KIND = {
    NodeKind.PARAGRAPH: "p pre blockquote figcaption caption address summary legend",
    NodeKind.HEADING: "h1 h2 h3 h4 h5 h6",
    NodeKind.ITEM: "li dt dd td th",
    NodeKind.LIST: "ul ol dl menu table thead tbody tfoot tr",
    NodeKind.CONTAINER: "div section article main nav header footer aside form fieldset figure details"
    " dialog center hgroup search hr",
}
_BLOCK_KIND_BY_TAG = {
    name: int(kind)
    for kind, names in _BLOCK_TAGS_BY_KIND.items()
    for name in names.split()
}
# Void elements and document-level elements.
_SKIPPED_TAGS = set(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_MARKUP = re.compile(
    r"<(?:!(?=--).*?(?:--!?>|\Z)"
    r"|[!?][^>]*+>?"
    rf"|({_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{32,};?")
_INFORMATIVE_HINTS = int(LANDMARK | BOILERPLATE)


class _OpenElement(NamedTuple):
    """An entry on the open-element stack. Inline elements without hints use their parent's node."""

    name: str
    node: int
    in_link: bool
    nearest_block: int


class _ForestBuilder:
    """Parses pages one at a time, appending their nodes to a single list."""

    def __init__(self):
        self.nodes: list[tuple[int, int, int, int]] = []
        self.ends: dict[int, int] = {}
        self.parts: dict[int, list[str]] = {}
        self.blocks: dict[int, int] = {}
        self.link_chars: Counter[int] = Counter()
        self._open: list[_OpenElement] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._run: int | None = None

    def add_page(self, page: str) -> None:
        root = len(self.nodes)
        self.nodes.append((root, 0, NodeKind.CONTAINER, 0))
        self._push("", root, False, 0)
        tokens = iter(_MARKUP.split(_OVERLONG_CHAR_REF.sub("\ufffd", page)))
        self._text(next(tokens))
        for _, slash, tag, attributes, text in batched(tokens, 5):
            if tag and (tag := tag.lower()) not in _SKIPPED_TAGS:
                if tag == "br":
                    self._text(" ")
                elif slash:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text:
                self._text(text)
        self._close_from(0)
        self._run = None

    def _add_node(self, kind: int, hints: int) -> int:
        parent = self._open[-1].node
        self.nodes.append((parent, self.nodes[parent][1] + 1, kind, hints))
        return len(self.nodes) - 1

    def _push(self, tag: str, node: int, in_link: bool, nearest_block: int) -> None:
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, in_link, nearest_block))

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            closed = self._open.pop()
            self._places[closed.name].pop()
            self.ends[closed.node] = len(self.nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        hints = extract_hints(tag, attributes)
        top = self._open[-1]
        if tag in _BLOCK_KIND_BY_TAG:
            self._run = None
            while self._open[top.nearest_block].name in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(top.nearest_block)
                top = self._open[-1]
            if tag != "hr":
                node = self._add_node(_BLOCK_KIND_BY_TAG[tag], hints)
                self._push(tag, node, top.in_link, len(self._open))
        elif tag == "a" or not attributes.endswith("/"):
            node = (
                self._add_node(NodeKind.INLINE, hints)
                if hints & _INFORMATIVE_HINTS
                else top.node
            )
            self._push(tag, node, top.in_link or tag == "a", top.nearest_block)

    def _end_tag(self, tag: str) -> None:
        is_block = tag in _BLOCK_KIND_BY_TAG
        stack_indices = self._places.get(tag)
        if is_block:
            self._run = None
        if stack_indices and (
            is_block or stack_indices[-1] > self._open[-1].nearest_block
        ):
            self._close_from(stack_indices[-1])

    def _text(self, raw_text: str) -> None:
        text = html.unescape(raw_text)
        top = self._open[-1]
        run = self._run
        if run is None and (not text or text.isspace()):
            return
        if run is None or self.nodes[run][0] != top.node:
            self._run = self._add_node(NodeKind.TEXT, 0)
            self.parts[self._run] = []
            self.blocks[self._run] = self._run if run is None else self.blocks[run]
        self.parts[self._run].append(text)
        if top.in_link:
            self.link_chars[self._run] += len(text.strip())


def _fill_array(array: np.ndarray, values_by_index: dict[int, int]) -> np.ndarray:
    array[list(values_by_index)] = list(values_by_index.values())
    return array


class Forest:
    """The DOM nodes of a batch of pages in document order. Node `i`'s subtree is `[i, end[i])`.

    A page's root is its own parent. `text` and `block` have one entry per text run; runs with the
    same `block` belong on the same output line.
    """

    def __init__(self, pages: Iterable[str]):
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page)
        self.parent, self.depth, self.kind, self.hints = (
            np.array(builder.nodes, int).reshape(-1, 4).T
        )
        self.text = {run: "".join(parts) for run, parts in builder.parts.items()}
        self.block = builder.blocks
        self.end = _fill_array(np.arange(1, len(self) + 1), builder.ends)
        lengths = {run: len(text.strip()) for run, text in self.text.items()}
        self.chars = _fill_array(np.zeros(len(self), int), lengths)
        self.link_chars = _fill_array(np.zeros(len(self), int), builder.link_chars)

    @classmethod
    def of_outline(cls, depth: np.ndarray, *columns: np.ndarray) -> "Forest":
        """Build a forest without text from each node's depth, kind, hints and character counts."""
        forest, ancestors = cls([]), []
        forest.depth, forest.kind, forest.hints, forest.chars, forest.link_chars = (
            depth,
            *columns,
        )
        forest.parent, forest.end = np.arange(len(depth)), np.full(
            len(depth), len(depth)
        )
        for node, node_depth in enumerate(depth.tolist()):
            while len(ancestors) > node_depth:
                forest.end[ancestors.pop()] = node
            forest.parent[node] = ancestors[-1] if ancestors else node
            ancestors.append(node)
        return forest

    @cached_property
    def roots(self) -> np.ndarray:
        """The root node of each page."""
        return np.flatnonzero(self.depth == 0)

    @cached_property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def __len__(self) -> int:
        return len(self.parent)

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` over each node and its descendants."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def children_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(self))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(self)), self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def page_max(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of `values` over its page."""
        return np.maximum.reduceat(values, self.roots)[self.page]

    def line(self, runs: Iterable[int]) -> str:
        """Concatenate text runs from one block, trimming and collapsing whitespace."""
        return " ".join("".join(map(self.text.get, runs)).split())
