"""Split texts into fragments so that equal windows always fall in fragments with the same anchor.

A *window* is any substring of `min_length` bytes, and its *anchor* is the smallest hash among its
k-grams (a minimizer; Roberts et al., 2004). A *fragment* is a run of consecutive windows with the
same anchor. Every window belongs to exactly one fragment.

At level 0, k is at most 32 bytes. It grows with each level until it covers the whole window, so
fewer and fewer distinct windows share an anchor.
"""

from typing import NamedTuple

import numpy as np

from plotveil.llm.arrays import (
    changes,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
    splitmix64,
)

# Cap the fragment length, since a periodic text has the same anchor throughout.
MAX_WINDOWS = 128
_MAX_ANCHOR_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Fragments(NamedTuple):
    """Fragment `i` covers `n_windows[i]` windows of text `text[i]`, starting at byte `start[i]`.

    It can contain duplicate windows only if `repeats_anchor[i]` is set.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    repeats_anchor: np.ndarray


def _anchor_length(min_length: int, level: int) -> int:
    base_length = min(_MAX_ANCHOR_BYTES, max(min_length // 2, 1))
    return min_length - (min_length - base_length) // 4**level


def _compute_anchors(
    data: np.ndarray, min_length: int, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every window's anchor, and the indices of the windows that end with their anchor.

    The rolling hashes and then the sliding minima are computed by doubling the width they cover.
    Each level uses a different hash function.
    """
    hashes, hash_width = data.astype(np.uint64), 1
    while step := min(hash_width, _anchor_length(min_length, level) - hash_width):
        factor = np.uint64(pow(_HASH_MULTIPLIER + 8 * level, hash_width, 2**64))
        hashes = hashes[:-step] * factor + hashes[step:]
        hash_width += step
    minima = hashes = splitmix64(hashes)
    n_hashes = min_length - hash_width + 1
    n_covered = 1
    while n_covered < n_hashes:
        step = min(n_covered, n_hashes - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return minima, np.flatnonzero(minima == hashes[n_hashes - 1 :])


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, min_length: int, level: int = 0
) -> Fragments:
    """Split concatenated texts into fragments, in order. No window crosses a text boundary."""
    n_positions = max(len(data) - min_length + 1, 0)
    empty = np.zeros(0, np.int64)
    blocks = [(empty, empty, empty)]
    for start_index in range(0, n_positions, _WINDOWS_PER_BATCH):
        block = data[start_index : start_index + _WINDOWS_PER_BATCH + min_length - 1]
        anchors, anchor_hits = _compute_anchors(block, min_length, level)
        is_run_start = changes(anchors)
        texts_in_block = slice(
            *np.searchsorted(offsets, [start_index, start_index + len(anchors)])
        )
        is_run_start[offsets[texts_in_block] - start_index] = True
        starts = np.flatnonzero(is_run_start)
        blocks.append(
            (
                start_index + starts,
                anchors[starts].view(np.int64),
                start_index + anchor_hits,
            )
        )
    starts, anchors, anchor_hits = map(np.concatenate, zip(*blocks, strict=True))
    text_indices = np.searchsorted(offsets, starts, "right") - 1

    # Merge runs across block boundaries, clip them to their text, and split those over MAX_WINDOWS.
    start_index, _ = find_runs(changes(anchors, text_indices))
    starts = starts[start_index]
    anchors = anchors[start_index]
    text_indices = text_indices[start_index]
    ends = np.minimum(
        np.append(starts, n_positions)[1:], offsets[text_indices + 1] - min_length + 1
    )
    n_fragments = -(-np.maximum(ends - starts, 0) // MAX_WINDOWS)
    run_indices = counts_to_parent_indices(n_fragments)
    starts = starts[run_indices] + MAX_WINDOWS * concat_ranges(0, n_fragments)
    text_indices = text_indices[run_indices]
    ends = np.minimum(ends[run_indices], starts + MAX_WINDOWS)
    # Equal windows contain their anchor the same number of times, so a new occurrence of the anchor
    # must enter the sliding window between them.
    repeats_anchor = np.searchsorted(anchor_hits, starts, "right") < np.searchsorted(
        anchor_hits, ends
    )
    return Fragments(
        text_indices,
        starts - offsets[text_indices],
        ends - starts,
        anchors[run_indices],
        repeats_anchor,
    )
