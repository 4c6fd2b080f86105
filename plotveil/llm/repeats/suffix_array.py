"""Find the maximal repeats in a shard using the LCP interval tree of an enhanced suffix array.

Suffixes are sorted and stored with the longest common prefix (LCP) length of each adjacent pair
and the byte preceding each suffix. Suffixes that share a prefix form an interval, and intervals
nest like suffix tree nodes, so a single stack-based scan visits them all. An interval's prefix is
right-maximal; if its preceding bytes also differ, it is a maximal repeat. See
Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plotveil.llm.arrays import (
    changes,
    counts_to_parent_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
    splitmix64,
)

# Sentinel for a left context that never matches another, including another sentinel.
MIXED_LEFT_BYTES = -1
_STEP_BYTES = 7
_BUCKET_SAMPLES = 3
_MEMBERS_PER_BATCH = 1 << 19
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * min(n, _STEP_BYTES)) for n in range(9)], np.uint64
)
_BYTE_PLACE_VALUES = np.array([256**n for n in range(1, 8)], np.uint64)


class LcpIntervals(NamedTuple):
    """Rank ranges `[first, end)`, each covering all suffixes that share a `length`-byte prefix.

    Intervals are stored in post-order: each one follows all intervals nested inside it.
    """

    first: np.ndarray
    end: np.ndarray
    length: np.ndarray

    def lowest(self, values: np.ndarray) -> np.ndarray:
        """Return the rank of each interval's minimum value. Values must be non-negative integers."""
        keys = np.append(values * len(values) + np.arange(len(values)), 0)
        bounds = np.column_stack((self.first, self.end)).ravel()
        return np.minimum.reduceat(keys, bounds)[::2] % len(values)

    def members(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (ranks, interval indices) covering every rank of every interval."""
        sizes = self.end - self.first
        for chunk in slice_by_weight(sizes, _MEMBERS_PER_BATCH):
            yield concat_ranges(
                self.first[chunk], sizes[chunk]
            ), chunk.start + counts_to_parent_indices(sizes[chunk])

    def children(self, representatives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like `members`, but collapse each nested interval to its rank in `representatives`."""
        innermost = np.full(self.end.max(initial=0), -1)
        parents = np.full(len(self.end), -1)
        for interval in reversed(range(len(self.end))):
            span = innermost[self.first[interval] : self.end[interval]]
            parents[interval], span[:] = span[0], interval
        ranks = np.append(np.arange(len(innermost)), representatives)
        interval_indices = np.append(innermost, parents)
        return ranks[interval_indices >= 0], interval_indices[interval_indices >= 0]


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view with one big-endian uint64 per byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def find_candidate_buckets(
    data: np.ndarray, starts: np.ndarray, left_bytes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate suffixes and their buckets, in ascending bucket order.

    Suffixes with the same first `min_length` bytes share a bucket. A bucket whose `left_bytes` are
    all equal cannot start a maximal repeat and is dropped, which prunes the interior of long repeats.
    """
    hashes = np.zeros(len(starts), np.uint64)
    windows = _uint64_view(data)
    for offset in np.linspace(
        0, max(min_length - _STEP_BYTES, 0), _BUCKET_SAMPLES, dtype=int
    ):
        sample = windows[starts + offset] & _PREFIX_MASKS[min(min_length, _STEP_BYTES)]
        hashes = splitmix64(hashes + sample)
    # Packing the suffix index into the low bits and sorting is several times faster than argsort.
    index_bits = len(starts).bit_length()
    keys = np.sort(
        (hashes >> index_bits << index_bits).view(np.int64) | np.arange(len(starts))
    )
    suffixes = keys & (1 << index_bits) - 1
    buckets = keys >> index_bits
    bucket_starts, sizes = find_runs(changes(buckets))
    min_left, max_left = (
        f.reduceat(left_bytes[suffixes], bucket_starts)
        for f in (np.minimum, np.maximum)
    )
    is_left_diverse = np.repeat(
        (min_left != max_left) | (min_left == MIXED_LEFT_BYTES), sizes
    )
    return suffixes[is_left_diverse], buckets[is_left_diverse]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `data[start:end]` within ascending `buckets`; return the sort order and the LCP array.

    `lcp[i]` is the common prefix length of ranks `i` and `i - 1`, or -1 at the start of a bucket.
    Ties are resolved seven bytes at a time.
    """
    windows = _uint64_view(data)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), -1)
    ranks = order.copy()
    is_group_start = changes(buckets)
    depth = 0
    while len(ranks):
        suffixes = order[ranks]
        positions = starts[suffixes] + depth
        # A key's last byte holds its valid byte count, so end-of-suffix sorts before a zero byte.
        n_bytes = np.minimum(ends[suffixes] - positions, 8)
        keys = windows[positions] & _PREFIX_MASKS[n_bytes] | n_bytes.astype(np.uint64)

        group_ids = np.cumsum(is_group_start)
        is_unsorted = np.zeros(group_ids[-1] + 1, bool)
        is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
        to_sort = np.flatnonzero(is_unsorted[group_ids])
        sorted_indices = to_sort[np.lexsort((keys[to_sort], group_ids[to_sort]))]
        order[ranks[to_sort]], keys[to_sort] = (
            suffixes[sorted_indices],
            keys[sorted_indices],
        )

        n_bytes = (keys & 255).astype(np.int64)
        splits = np.flatnonzero(
            ((keys[1:] != keys[:-1]) | (n_bytes[1:] < 8)) & ~is_group_start[1:]
        )
        n_unmatched = np.searchsorted(
            _BYTE_PLACE_VALUES, keys[splits] ^ keys[splits + 1], "right"
        )
        lcp[ranks[splits + 1]] = depth + np.minimum(
            _STEP_BYTES - n_unmatched, n_bytes[splits]
        )
        is_group_start[splits + 1] = True
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        ranks = ranks[still_tied]
        is_group_start = is_group_start[still_tied]
        depth = depth + _STEP_BYTES
    return order, lcp


def find_maximal_intervals(
    lcp: np.ndarray, left_bytes: np.ndarray, min_length: int
) -> LcpIntervals:
    """Return the intervals with an LCP of at least `min_length` and differing `left_bytes`."""
    lcp_with_previous = np.append(np.where(lcp < min_length, -1, lcp), -1)
    ranks = np.flatnonzero((lcp_with_previous[:-1] >= 0) | (lcp_with_previous[1:] >= 0))
    lcp_with_next = lcp_with_previous[ranks + 1]

    # Each stack entry is an open interval: [LCP length, first rank, left context so far].
    intervals, stack = [], [[-1, 0, MIXED_LEFT_BYTES]]
    for rank, context, next_lcp in zip(
        ranks.tolist(), left_bytes[ranks].tolist(), lcp_with_next.tolist(), strict=True
    ):
        first = rank
        while next_lcp < stack[-1][0]:
            length, first, previous_context = stack.pop()
            if context != previous_context:
                context = MIXED_LEFT_BYTES
            if context == MIXED_LEFT_BYTES:
                intervals.append((first, rank + 1, length))
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, first, context])
        elif context != stack[-1][2]:
            stack[-1][2] = MIXED_LEFT_BYTES
    return LcpIntervals(*np.array(intervals, np.int64).reshape(-1, 3).T)
