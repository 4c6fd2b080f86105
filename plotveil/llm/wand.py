"""An inverted index that uses block-max WAND to find all entries reaching a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. The search is
vectorized across queries, so that each step of the algorithm is one NumPy operation. Impacts are
integers, so scores and their upper bounds are exact regardless of summation order.
"""

import numpy as np

from plotveil.llm.arrays import (
    changes,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from plotveil.llm.words import Vocabulary

BLOCK_POSTINGS = 16


class InvertedIndex:
    """Postings sorted by term and entry, with the maximum impact per term and per block."""

    def __init__(self, hashes: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        """Build the index from parallel arrays of term hashes, entry ids and integer impacts."""
        self.vocabulary = Vocabulary(hashes)
        order = np.lexsort((entries, hashes))
        starts, sizes = find_runs(changes(hashes[order]))
        self._entries = entries[order]
        self._impacts = impacts[order].astype(np.int64)
        self._past_all = int(entries.max(initial=0)) + 1
        self._keys = self._key(counts_to_parent_indices(sizes), self._entries)
        self._offsets = counts_to_offsets(sizes)
        self._term_max = np.maximum.reduceat(self._impacts, starts)

        is_block_start = concat_ranges(0, sizes) % BLOCK_POSTINGS == 0
        block_starts, block_sizes = find_runs(is_block_start)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = block_starts + block_sizes - 1
        self._block_keys = self._keys[self._block_last]

    def _key(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return terms * (self._past_all + 1) + entries

    def _block_bounds(
        self, terms: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's block-max impact at the pivot and the block's exclusive end entry."""
        blocks = np.searchsorted(self._block_keys, self._key(terms, pivots))
        last_postings = self._block_last.take(blocks, mode="clip")
        has_block = (blocks < len(self._block_keys)) & (
            last_postings < self._offsets[terms + 1]
        )
        return (
            np.where(has_block, self._block_max.take(blocks, mode="clip"), 0),
            np.where(has_block, self._entries[last_postings] + 1, self._past_all),
        )

    def _impacts_at(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        keys = self._key(terms, entries)
        positions = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[positions] == keys, self._impacts[positions], 0)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows for all scores at or above a positive `threshold`.

        The input has one row per distinct term of each query, with term ids from `vocabulary`.
        """
        hits = [np.zeros((0, 3), np.int64)]
        cursors = self._offsets[terms]
        while len(cursors):
            order = np.argsort(
                self._key(queries, self._entries[cursors]), kind="stable"
            )
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            current_entries = self._entries[cursors]
            starts, sizes = find_runs(changes(queries))
            query_indices = counts_to_parent_indices(sizes)

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            prefix_sums = counts_to_offsets(self._term_max[terms])
            reaches_threshold = (
                prefix_sums[1:] - prefix_sums[starts][query_indices] >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, current_entries, self._past_all), starts
            )
            is_active = (pivots < self._past_all)[query_indices]
            is_past_pivot = current_entries > pivots[query_indices]
            leading = np.flatnonzero(is_active & ~is_past_pivot)
            leading_queries = query_indices[leading]
            leading_terms = terms[leading]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            block_max, block_end = self._block_bounds(
                leading_terms, pivots[leading_queries]
            )
            is_candidate = (
                np.bincount(leading_queries, block_max, len(starts)) >= threshold
            )
            should_score = is_candidate[leading_queries]
            impacts = self._impacts_at(
                leading_terms[should_score], pivots[leading_queries[should_score]]
            )
            scores = np.bincount(
                leading_queries[should_score], impacts, len(starts)
            ).astype(np.int64)
            hits.append(
                np.column_stack((queries[starts], pivots, scores))[scores >= threshold]
            )

            # Otherwise skip ahead: nothing can match before a block boundary or the next cursor.
            targets = np.minimum.reduceat(
                np.where(is_past_pivot, current_entries, self._past_all), starts
            )
            np.minimum.at(targets, leading_queries, block_end)
            targets = np.where(is_candidate, pivots + 1, targets)
            cursors[leading] = np.searchsorted(
                self._keys, self._key(leading_terms, targets[leading_queries])
            )
            is_active &= cursors < self._offsets[terms + 1]
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
        return np.concatenate(hits)
