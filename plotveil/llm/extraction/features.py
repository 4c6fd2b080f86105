"""Compute features for each DOM node from its subtree, attribute tokens, depth and siblings."""

import numpy as np

from plotveil.llm.extraction.dom import Forest, NodeKind
from plotveil.llm.extraction.hints import BOILERPLATE, LANDMARK, Hint

_PROSE_RICH_THRESHOLD = 0.3
# Features from this index onward describe shape and position rather than markup hints.
FIRST_SHAPE_FEATURE = 15


def count_prose_chars(forest: Forest) -> np.ndarray:
    """Count non-link characters per container, attributing text to its innermost container."""
    containers = forest.nearest(forest.kind == NodeKind.CONTAINER)
    return np.bincount(
        containers, np.maximum(forest.chars - forest.link_chars, 0), len(forest)
    )


def landmark_rank(hints: np.ndarray) -> np.ndarray:
    """Return 3 for an article, 2 for a main region, 1 for a token such as `content`, else 0."""
    return np.frexp(hints & LANDMARK)[1]


def _markup_features(
    forest: Forest, hints: np.ndarray, chars: np.ndarray
) -> list[np.ndarray]:
    """Compute features for the hints on a node and its ancestors, and for their reliability."""
    is_boilerplate = hints & BOILERPLATE != 0
    rank = landmark_rank(hints)
    nearest_hinted = forest.nearest(is_boilerplate | (rank > 0))
    nearest_boilerplate = forest.nearest(is_boilerplate)
    # Real boilerplate covers only part of a page. A node with a boilerplate hint that contains all
    # of the page's text is just a layout wrapper.
    chars_outside = np.where(
        is_boilerplate, chars[forest.roots[forest.page]] - chars, -1
    )[nearest_boilerplate]
    effective_rank = np.where(chars_outside > 0, 0, rank)
    is_hidden = hints & Hint.HIDDEN != 0
    return [
        np.where(rank > 0, rank, -1 * is_boilerplate)[nearest_hinted],
        is_boilerplate[nearest_hinted],
        is_hidden[forest.nearest(is_hidden)],
        np.sign(chars_outside),
        forest.subtree_sum(rank == forest.page_max(rank).clip(1)) > 0,
        forest.subtree_sum(effective_rank) > 0,
        (forest.page_max(effective_rank) - rank + (chars_outside > 0))[nearest_hinted],
        forest.page_max(rank),
    ]


def _section_features(
    forest: Forest, hints: np.ndarray, chars: np.ndarray
) -> list[np.ndarray]:
    """Compute features for a node's enclosing list and enclosing trailing container.

    A trailing container has only the `UNKNOWN` hint and follows all of its sibling paragraphs.
    """
    is_list = forest.kind == NodeKind.LIST
    nearest_group = forest.nearest(is_list | (forest.kind == NodeKind.CONTAINER))

    is_paragraph = (forest.kind == NodeKind.PARAGRAPH) & (chars > 0)
    last_paragraph = np.zeros(len(forest), int)
    np.maximum.at(
        last_paragraph, forest.parent[is_paragraph], np.flatnonzero(is_paragraph)
    )
    n_sibling_paragraphs = forest.children_sum(is_paragraph)[forest.parent]
    is_trailing = (
        (hints == Hint.UNKNOWN)
        & (forest.kind == NodeKind.CONTAINER)
        & (n_sibling_paragraphs > 0)
    )
    is_trailing &= np.arange(len(forest)) > last_paragraph[forest.parent]
    nearest_trailing = forest.nearest(is_trailing | (hints & LANDMARK != 0))
    return [
        forest.subtree_sum(forest.link_chars > 0)[nearest_group],
        (forest.subtree_sum(forest.link_chars) / np.maximum(chars, 1))[nearest_group],
        is_list[nearest_group],
        is_trailing[nearest_trailing],
        (is_trailing * n_sibling_paragraphs)[nearest_trailing],
        (is_trailing * forest.subtree_sum(is_paragraph))[nearest_trailing],
        (is_trailing * chars / (chars[forest.parent] + 1))[nearest_trailing],
    ]


def node_features(forest: Forest, hint_mask: Hint = ~Hint(0)) -> np.ndarray:
    """Build the (n_features, n_nodes) feature matrix, using only the hints in `hint_mask`."""
    hints = forest.hints & hint_mask
    parent = forest.parent
    is_boilerplate = (hints & BOILERPLATE != 0) & (hints & LANDMARK == 0)
    nearest_hinted = forest.nearest(hints & (LANDMARK | BOILERPLATE) != 0)

    chars = forest.subtree_sum(forest.chars)
    root = forest.roots[forest.page]
    n_nodes = forest.end - np.arange(len(forest))
    link_density = forest.subtree_sum(forest.link_chars) / (chars + 1)
    page_share = chars / (chars[root] + 1)
    chars_before = np.cumsum(forest.chars) - forest.chars
    n_siblings = np.maximum(forest.children_sum(np.ones(len(forest))), 1)[parent]

    prose_chars = count_prose_chars(forest) * np.where(
        is_boilerplate[nearest_hinted], 0.1, 1
    )
    prose_share = prose_chars / (forest.page_max(prose_chars) + 1)
    container = forest.nearest((forest.kind == NodeKind.CONTAINER) | is_boilerplate)
    prose_container = forest.nearest(
        (prose_share > _PROSE_RICH_THRESHOLD) | is_boilerplate
    )
    n_paragraphs = forest.children_sum(forest.kind == NodeKind.PARAGRAPH)

    return np.array(
        [
            *_markup_features(forest, hints, chars),
            *_section_features(forest, hints, chars),
            # Subtree size and density.
            forest.kind,
            chars,
            chars / n_nodes,
            link_density,
            page_share,
            forest.subtree_sum(prose_share > _PROSE_RICH_THRESHOLD) > 0,
            # Depth and position.
            forest.depth,
            forest.depth - forest.depth[container],
            (chars_before - chars_before[root]) / (chars[root] + 1),
            # Siblings and enclosing containers.
            n_siblings,
            chars / (chars[parent] + 1),
            chars[parent] / n_siblings,
            link_density[parent[parent]],
            link_density[container],
            n_paragraphs[container],
            prose_share[container],
            prose_share[prose_container],
        ],
        np.float32,
    )
