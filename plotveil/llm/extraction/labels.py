"""Label text runs as main text for training, using either ground truth or the page's markup."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np

from plotveil.llm.extraction.dom import Forest, NodeKind
from plotveil.llm.extraction.features import landmark_rank, count_prose_chars
from plotveil.llm.extraction.hints import BOILERPLATE

# Weight of a node's text when scoring it as the article, indexed by landmark rank.
_LANDMARK_CONFIDENCE = np.array([0.15, 0.35, 0.5, 1.0])
_BOILERPLATE_CONFIDENCE = 0.01
MIN_MENU_LINKS = 3


def label_from_markup(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the text runs marked up as each page's article, and the label confidence.

    The article is the landmark with the most non-boilerplate text, falling back to the container
    with the most prose. Boilerplate and link lists nested inside it are excluded.
    """
    nodes = np.arange(len(forest))
    chars = forest.subtree_sum(forest.chars)
    is_menu = forest.subtree_sum(forest.link_chars > 0) >= MIN_MENU_LINKS
    is_menu &= (forest.subtree_sum(forest.link_chars) > 0.8 * chars) & (
        forest.depth > 0
    )
    is_boilerplate = (forest.hints & BOILERPLATE != 0) | is_menu
    nearest_boilerplate = forest.nearest(is_boilerplate)
    boilerplate_chars = (
        np.bincount(nearest_boilerplate, forest.chars, len(forest)).astype(int)
        * is_boilerplate
    )
    clean_chars = chars - forest.subtree_sum(boilerplate_chars) + boilerplate_chars

    rank = landmark_rank(forest.hints)
    confidence = _LANDMARK_CONFIDENCE[rank] * np.where(
        is_boilerplate[nearest_boilerplate], _BOILERPLATE_CONFIDENCE, 1
    )
    score = confidence * np.where(rank > 0, clean_chars, count_prose_chars(forest))
    article = forest.page_max(np.where(score == forest.page_max(score), nodes, 0))
    in_article = (
        (article <= nodes)
        & (nodes < forest.end[article])
        & (nearest_boilerplate <= article)
    )
    return (
        in_article & (forest.kind == NodeKind.TEXT),
        _LANDMARK_CONFIDENCE[rank[article]],
    )


def label_from_ground_truth(forest: Forest, true_texts: Sequence[str]) -> np.ndarray:
    """Return a mask of the text runs whose block matches a line of the page's ground truth.

    Each block is compared both in full and with its inline boilerplate removed.
    """
    is_boilerplate = (forest.hints & BOILERPLATE != 0) & (
        forest.kind == NodeKind.INLINE
    )
    in_boilerplate = is_boilerplate[forest.nearest(is_boilerplate)]
    true_lines = [
        {" ".join(line.split()) for line in text.split("\n")} for text in true_texts
    ]
    is_main = np.zeros(len(forest), bool)
    for block, block_runs in groupby(forest.text, forest.block.get):
        block_runs = list(block_runs)
        for runs in (
            block_runs,
            [run for run in block_runs if not in_boilerplate[run]],
        ):
            is_main[runs] |= forest.line(runs) in true_lines[forest.page[block]]
    return is_main
