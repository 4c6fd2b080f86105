"""Augment the training data with synthetic variants of labelled pages that mimic other sites.

Labels derived from a page's markup always agree with that markup, so a model trained on them alone
would overfit to individual tokens. A variant keeps the labels of the article and the boilerplate,
but randomises their layout and hints. Boilerplate tokens are added to the article and its
ancestors, boilerplate loses its tokens or moves into the article, and unknown tokens are added to
both. This forces the model to weigh tokens against shape and position.
"""

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plotveil.llm.extraction.dom import Forest, NodeKind
from plotveil.llm.extraction.hints import BOILERPLATE, Hint
from plotveil.llm.extraction.labels import MIN_MENU_LINKS

_MAX_BLOCKS = 10
_MAX_BOILERPLATE_SUBTREES = 4
_MAX_SUBTREE_NODES = 32
_BOILERPLATE_HINTS = [hint for hint in BOILERPLATE if hint != Hint.HIDDEN]


class _Node(NamedTuple):
    depth: int
    kind: int
    hints: int
    chars: int = 0
    link_chars: int = 0
    is_main: bool = False


# A subtree in document order, with its root at depth 0.
_Subtree = list[_Node]


def _wrap_subtrees(
    subtrees: list[_Subtree], hints: int = 0, kind: int = NodeKind.CONTAINER
) -> _Subtree:
    descendants = (
        node._replace(depth=node.depth + 1) for subtree in subtrees for node in subtree
    )
    return [_Node(0, kind, hints), *descendants]


def _replace_node_fields(subtree: _Subtree, **changes: int) -> _Subtree:
    return [node._replace(**changes) for node in subtree]


def _with_root_hints(subtree: _Subtree, hints: int) -> _Subtree:
    return [subtree[0]._replace(hints=hints), *subtree[1:]]


def _decompose_pages(
    forest: Forest, is_main: np.ndarray
) -> Iterator[tuple[list[_Subtree], ...]]:
    """Yield each page's article blocks and its maximal subtrees that contain no main text."""
    columns = (
        forest.depth,
        forest.kind,
        forest.hints,
        forest.chars,
        forest.link_chars,
        is_main,
    )
    rows = np.column_stack(columns)
    n_main = forest.subtree_sum(is_main)
    for root in forest.roots:
        blocks, boilerplate, node = [], [], root + 1
        while node < forest.end[root]:
            if n_main[node] and forest.kind[node] == NodeKind.CONTAINER:
                node += 1
                continue
            subtree_rows = rows[
                node : min(forest.end[node], node + _MAX_SUBTREE_NODES)
            ].tolist()
            subtree = [
                _Node(depth - subtree_rows[0][0], *rest)
                for depth, *rest in subtree_rows
            ]
            (blocks if n_main[node] else boilerplate).append(subtree)
            node = forest.end[node]
        yield blocks, boilerplate


class _VariantGenerator:
    """Generates variants of one page deterministically, seeding the RNG from the page itself."""

    def __init__(self, blocks: list[_Subtree], boilerplate: list[_Subtree]):
        self._blocks = blocks
        self._furniture = boilerplate
        self._chance = random.Random(repr((blocks, boilerplate)))

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _token(self) -> int:
        return self._chance.choice(_BOILERPLATE_HINTS)

    def _no_token(self) -> int:
        return self._chance.choice([0, Hint.UNKNOWN])

    def _list(self, n_items: int, is_linked: bool) -> _Subtree:
        """Build a list of short items, labelled as main text unless it is a menu."""
        is_main = not is_linked or n_items < MIN_MENU_LINKS
        max_length = self._chance.choice([8, 80])
        sizes = (self._chance.randint(1, max_length) for _ in range(n_items))
        texts = (
            [_Node(0, NodeKind.TEXT, 0, size, size * is_linked, is_main)]
            for size in sizes
        )
        items = [_wrap_subtrees([text], kind=NodeKind.ITEM) for text in texts]
        return _wrap_subtrees(items, self._no_token(), NodeKind.LIST)

    def _replies(self, hints: int) -> _Subtree:
        """Build a comment section from copies of article blocks, labelled as non-main text."""
        sampled_blocks = self._chance.choices(
            self._blocks, k=self._chance.randint(1, 4)
        )
        replies = [
            _replace_node_fields(block, is_main=False) for block in sampled_blocks
        ]
        if self._sometimes(0.2):
            replies = [
                [_Node(0, NodeKind.TEXT, 0, sum(node.chars for node in replies[0]))]
            ]
        elif self._sometimes(0.3):
            replies = [_wrap_subtrees([reply], self._no_token()) for reply in replies]
        return _wrap_subtrees(replies, hints)

    def _rival(self, landmark: int) -> _Subtree:
        """Build a hard negative: a teaser or reply that is marked up like the real article."""
        if self._sometimes(0.5):
            return self._replies(landmark | self._token())
        return _wrap_subtrees([self._replies(landmark)], self._token())

    def _grouped(self, blocks: list[_Subtree]) -> list[_Subtree]:
        """Wrap the blocks after the lead in one or two containers, or wrap only a middle range."""
        start, end = sorted(self._chance.sample(range(1, len(blocks)), 2))
        strategy = self._chance.randrange(3)
        hints = self._no_token()
        if strategy == 0:
            return [
                blocks[0],
                _wrap_subtrees(blocks[1:end], hints),
                _wrap_subtrees(blocks[end:], hints),
            ]
        if strategy == 1:
            n_leading = (2 if len(blocks) > 7 else 1) if hints else start
            return [*blocks[:n_leading], _wrap_subtrees(blocks[n_leading:], hints)]
        return [
            *blocks[:start],
            _wrap_subtrees(blocks[start:end], hints),
            *blocks[end:],
        ]

    def _article(self, hints: int) -> _Subtree:
        blocks = self._blocks[: self._chance.randint(2, _MAX_BLOCKS)]
        blocks = [
            _with_root_hints(block, block[0].hints | self._no_token())
            for block in blocks
        ]
        if len(blocks) > 2 and self._sometimes(0.3):
            blocks = self._grouped(blocks)
        elif len(blocks) > 1 and self._sometimes(0.4):
            blocks.append(self._replies(Hint.UNKNOWN))
        if self._sometimes(0.4):
            list_block = self._list(self._chance.randint(1, 7), self._sometimes(0.7))
            index = self._chance.randint(1, len(blocks)) - list_block[-1].is_main
            blocks.insert(
                index,
                _wrap_subtrees([list_block]) if self._sometimes(0.2) else list_block,
            )
        if self._sometimes(0.3):
            blocks.insert(
                self._chance.randint(0, len(blocks)), self._replies(self._token())
            )
        return _wrap_subtrees(blocks, hints)

    def variant(self) -> _Subtree:
        """Generate the next random variant of the page."""
        landmark = self._chance.choice(
            [Hint.ARTICLE, Hint.ARTICLE, Hint.MAIN, Hint.CONTENT]
        )
        n_boilerplate = min(len(self._furniture), _MAX_BOILERPLATE_SUBTREES)
        sections = self._chance.sample(self._furniture, n_boilerplate)
        sections = [
            (
                _with_root_hints(section, self._no_token())
                if self._sometimes(0.3)
                else section
            )
            for section in sections
        ]
        is_misleading = self._sometimes(0.35)
        article = self._article(landmark | self._token() * is_misleading)
        if not is_misleading and self._sometimes(0.4):
            sections.append(self._rival(self._chance.choice([landmark, Hint.CONTENT])))
        if self._sometimes(0.2):
            article = _wrap_subtrees(
                [article], Hint.MAIN if landmark == Hint.ARTICLE else Hint.UNKNOWN
            )
        sections.insert(self._chance.randint(0, len(sections)), article)
        if self._sometimes(0.4):
            sections = [
                _wrap_subtrees(
                    sections, self._token() if self._sometimes(0.7) else Hint.UNKNOWN
                )
            ]
        return _wrap_subtrees(sections)


def generate_variants(
    forest: Forest, is_main: np.ndarray, n_per_page: int
) -> tuple[Forest, np.ndarray]:
    """Return `n_per_page` variants of each page that has main text, and their main-text labels."""
    generators = (
        _VariantGenerator(blocks, boilerplate)
        for blocks, boilerplate in _decompose_pages(forest, is_main)
        if blocks
    )
    nodes = [
        node
        for generator in generators
        for _ in range(n_per_page)
        for node in generator.variant()
    ]
    *columns, is_main = np.array(nodes, int).reshape(-1, len(_Node._fields)).T
    return Forest.of_outline(*columns), is_main
