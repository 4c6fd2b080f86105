"""Find the non-first occurrences of maximal repeats among candidate fragments.

Fragments are partitioned by anchor, and a *shard* is a bounded batch of complete anchor groups. One
suffix array is built over a shard's distinct fragments, and its maximal repeats are then expanded
to all duplicates of those fragments.

A hot anchor is salted across several shards, each scanned independently. A window that comes first
in one of those shards may still have an earlier occurrence in another, so it is *undecided*. Such
windows are split into fragments at the next level and scanned again. Each level therefore leaves
one copy of a passage per shard, and its longer anchors separate windows that shared only the start
or end of the passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plotveil.llm.arrays import (
    changes,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_bytes,
    slice_by_weight,
    concat_ranges,
    find_runs,
    unpack_bytes,
)
from plotveil.llm.repeats.candidates import RepeatSearch
from plotveil.llm.repeats.fragments import MAX_WINDOWS, split_into_fragments
from plotveil.llm.repeats.suffix_array import (
    MIXED_LEFT_BYTES,
    LcpIntervals,
    find_maximal_intervals,
    find_candidate_buckets,
    sort_suffixes,
)

LOCATION_COLUMNS = ["id", "version", "start"]
LOCATION_FIELDS = "id long, version long, start long"
LATER, UNDECIDED = "later", "undecided"


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into about `target_rows` rows each, never splitting a key."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts, sizes = find_runs(changes(batch[key].to_numpy(False)))
        for key_slice in slice_by_weight(sizes[:-1], target_rows):
            yield batch[starts[key_slice.start] : starts[key_slice.stop]]
        remainder = [batch[starts[-1] :]]
    yield from remainder


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into runs. Return each run's first span index and end."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = starts[order[1:]] > max_ends[:-1]
    return order[is_run_start], max_ends[np.roll(is_run_start, -1)]


class _Shard:
    """The fragments of one shard, deduplicated by location and sorted in corpus order.

    A *position* is a fragment's row index times `_stride`, plus a byte offset into the fragment.
    """

    def __init__(self, fragments: pa.RecordBatch, min_length: int):
        ids, versions, starts = (
            fragments[name].to_numpy() for name in LOCATION_COLUMNS
        )
        order = np.lexsort((starts, versions, ids))
        self._fragments = fragments.take(
            order[changes(ids[order], versions[order], starts[order])]
        )
        self._min_length = min_length
        self._stride = MAX_WINDOWS + min_length

    def later_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and lengths of each repeat's non-first occurrences.

        Occurrences nested in a longer non-first occurrence are omitted. In periodic texts and
        near-duplicate clusters, they outnumber the rest a hundred to one.
        """
        min_length = self._min_length
        encoded = self._fragments["bytes"].dictionary_encode()
        row_codes = encoded.indices.to_numpy()
        rows_by_code = np.argsort(row_codes, kind="stable")
        n_copies = np.bincount(row_codes)
        code_starts = counts_to_offsets(n_copies)[:-1]

        data, offsets = unpack_bytes(encoded.dictionary)
        sizes = np.diff(offsets)
        code, offset = counts_to_parent_indices(sizes - min_length + 1), concat_ranges(
            0, sizes - min_length + 1
        )
        suffixes = offsets[code] + offset
        left_bytes = np.where(
            offset > 0, data[suffixes - 1].astype(np.int16), MIXED_LEFT_BYTES
        )
        candidates, buckets = find_candidate_buckets(
            data, suffixes, left_bytes, min_length
        )
        order, lcp = sort_suffixes(
            data, suffixes[candidates], offsets[code[candidates] + 1], buckets
        )
        code, offset, left_bytes = (
            column[candidates[order]] for column in (code, offset, left_bytes)
        )

        # A duplicated fragment is itself a repeat, unless an interval already covers all of it.
        max_lcp = np.maximum(lcp, np.append(lcp[1:], -1))
        leaves = np.flatnonzero(
            (offset == 0) & (n_copies[code] > 1) & (sizes[code] > max_lcp)
        )
        leaf_intervals = leaves, leaves + 1, sizes[code[leaves]]
        intervals = LcpIntervals(
            *map(
                np.append,
                leaf_intervals,
                find_maximal_intervals(lcp, left_bytes, min_length),
            )
        )

        first_positions = self._stride * rows_by_code[code_starts[code]] + offset
        earliest_ranks = intervals.lowest(first_positions)
        ranks, interval_ids = intervals.children(earliest_ranks)
        child_codes = code[ranks]
        lengths = intervals.length[interval_ids]
        counts = np.where(lengths == sizes[child_codes], n_copies[child_codes], 1)
        positions = self._stride * rows_by_code[
            concat_ranges(code_starts[child_codes], counts)
        ] + offset[ranks].repeat(counts)
        is_later = positions != first_positions[earliest_ranks[interval_ids]].repeat(
            counts
        )
        return positions[is_later], lengths.repeat(counts)[is_later]

    def _findings(
        self, finding_type: str, positions: np.ndarray, lengths: np.ndarray
    ) -> dict:
        rows, offsets = np.divmod(positions, self._stride)
        locations = self._fragments.select(LOCATION_COLUMNS).take(rows)
        return {
            "finding": pa.repeat(finding_type, len(rows)),
            "id": locations["id"],
            "version": locations["version"],
            "start": locations["start"].to_numpy() + offsets,
            "length": lengths,
            "anchor": pa.nulls(len(rows), pa.int64()),
            "bytes": pa.nulls(len(rows), pa.binary()),
        }

    def spans(self, positions: np.ndarray, lengths: np.ndarray) -> dict:
        """Merge the output of `later_occurrences` into spans within each fragment."""
        first_spans, ends = merge_spans(positions, positions + lengths)
        return self._findings(
            LATER, positions[first_spans], ends - positions[first_spans]
        )

    def undecided(self, positions: np.ndarray, lengths: np.ndarray, level: int) -> dict:
        """Return the hot-anchor windows outside all later occurrences, as fragments at `level`."""
        overlap, (data, offsets) = self._min_length - 1, unpack_bytes(
            self._fragments["bytes"]
        )
        hot_rows = np.flatnonzero(self._fragments["crowded"])
        is_undecided = np.zeros(len(self._fragments) * self._stride, bool)
        is_undecided[
            concat_ranges(hot_rows * self._stride, np.diff(offsets)[hot_rows] - overlap)
        ] = True
        first_spans, ends = merge_spans(positions, positions + lengths - overlap)
        is_undecided[
            concat_ranges(positions[first_spans], ends - positions[first_spans])
        ] = False

        starts, n_windows = find_runs(changes(is_undecided))
        starts, sizes = (
            starts[is_undecided[starts]],
            n_windows[is_undecided[starts]] + overlap,
        )
        data = data[
            concat_ranges(
                offsets[starts // self._stride] + starts % self._stride, sizes
            )
        ]
        fragments = split_into_fragments(
            data, counts_to_offsets(sizes), self._min_length, level
        )
        lengths = fragments.n_windows + overlap
        content = data[
            concat_ranges(
                counts_to_offsets(sizes)[fragments.text] + fragments.start, lengths
            )
        ]
        findings = self._findings(
            UNDECIDED, starts[fragments.text] + fragments.start, lengths
        )
        return findings | {
            "anchor": fragments.anchor,
            "bytes": pack_bytes(content, counts_to_offsets(lengths)),
        }


def scan_shards(fragments: DataFrame, search: RepeatSearch, level: int) -> DataFrame:
    """Return the location and `length` of each `finding`: `LATER` span or `UNDECIDED` fragment."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", search.shard_fragments):
            shard = _Shard(batch, search.min_length)
            occurrences = shard.later_occurrences()
            yield pa.record_batch(shard.spans(*occurrences))
            if batch["crowded"].true_count:
                yield pa.record_batch(shard.undecided(*occurrences, level + 1))

    schema = (
        f"finding string, {LOCATION_FIELDS}, length long, anchor long, bytes binary"
    )
    return (
        fragments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(scan_partition, schema)
    )
