"""List all maximal repeats in a corpus, with all their occurrences.

A maximal repeat starts with a left-diverse window: one whose occurrences differ in their preceding
byte. The suffixes starting at such a window form a *branch* of the corpus's LCP interval tree,
which is built top-down from there, one chunk of bytes (the `stretch` column) per pass. The distinct
chunks of a branch are sorted and scanned with a stack to find the repeats that end within them.
Suffixes that are still tied and still left-diverse form a branch in the next pass.

Chunks are deduplicated before they are grouped by branch. If a branch has too many distinct chunks,
each is truncated just after its first mismatch with a pivot chunk, as in quicksort partitioning.
This bounds the number of distinct chunks, and the remaining bytes are compared in smaller branches.
Nulls and duplicate rows are handled as in `removal`.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.functions.ids import content_hash
from plotveil.llm.arrays import changes, unpack_bytes
from plotveil.llm.frames import (
    IDENTITY_COLUMNS,
    NULL_ID,
    materialize_and_cleanup,
    materialize_splits_and_cleanup,
)
from plotveil.llm.repeats.candidates import (
    RepeatSearch,
    find_candidate_fragments,
    prepare_texts,
)
from plotveil.llm.repeats.shards import (
    LOCATION_COLUMNS,
    LOCATION_FIELDS,
    rebatch_by_key,
)
from plotveil.llm.repeats.suffix_array import (
    MIXED_LEFT_BYTES,
    LcpIntervals,
    find_maximal_intervals,
    sort_suffixes,
)
from plotveil.operators.joins import keep_matching, lookup_join, union_all
from plotveil.storage import (
    materialize_with_metrics,
    materialize_with_cleanup,
    drop_scratch_tables,
)

_MIN_CHUNK_BYTES = 1 << 8
_MAX_CHUNK_BYTES = 1 << 16
_CHUNK_GROWTH_FACTOR = 8


def _preceding_byte(data_column: str, offset_column: str) -> Column:
    byte = F.conv(F.hex(F.substring(data_column, offset_column, 1)), 16, 10).cast("int")
    return (
        F.when(F.col(offset_column) > 0, byte).otherwise(MIXED_LEFT_BYTES).alias("left")
    )


def _common_preceding_byte() -> Column:
    return (
        F.when(F.min("left") == F.max("left"), F.min("left"))
        .otherwise(MIXED_LEFT_BYTES)
        .alias("left")
    )


def _build_initial_branches(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the location and `branch` of each suffix whose window may start a maximal repeat."""
    fragments, _ = find_candidate_fragments(texts, search)
    fragments = fragments.select(
        *LOCATION_COLUMNS, "bytes", content_hash("bytes").alias("kind")
    )
    fragments = materialize_and_cleanup(fragments.distinct())
    offsets = F.explode(F.sequence(F.lit(0), F.length("bytes") - search.min_length))
    window_hash = F.xxhash64(
        F.substring("bytes", F.col("offset") + 1, search.min_length)
    )
    windows = (
        fragments.groupBy("kind", "bytes")
        .count()
        .withColumn("offset", offsets)
        .select(
            "kind",
            "count",
            "offset",
            window_hash.alias("window"),
            _preceding_byte("bytes", "offset"),
        )
    )
    window_stats = windows.groupBy("window").agg(
        F.sum("count").alias("n"), _common_preceding_byte()
    )
    starts = keep_matching(
        windows,
        window_stats.filter(f"n > 1 AND left = {MIXED_LEFT_BYTES}"),
        "window",
        True,
    )
    starts = starts.groupBy("kind").agg(
        F.collect_list(F.struct("offset", "window")).alias("own")
    )
    suffixes = lookup_join(fragments.drop("bytes"), starts, "kind").select(
        *LOCATION_COLUMNS, F.inline("own")
    )
    start = F.expr("start + offset AS start")
    branch = content_hash("window").alias("branch")
    return suffixes.select(*IDENTITY_COLUMNS, start, branch, F.lit(0).alias("depth"))


def _with_next_chunks(suffixes: DataFrame, texts: DataFrame, n_bytes: int) -> DataFrame:
    """Add the preceding byte (`left`), next chunk (`stretch`) and remaining length (`ahead`)."""
    suffix_list = F.collect_list(F.struct("start", "branch", "depth")).alias("own")
    joined = texts.join(
        suffixes.groupBy(IDENTITY_COLUMNS).agg(suffix_list), IDENTITY_COLUMNS
    )
    return joined.select(*IDENTITY_COLUMNS, "text", F.inline("own")).select(
        *LOCATION_COLUMNS,
        "branch",
        "depth",
        _preceding_byte("text", "start"),
        F.expr(f"substring(text, start + depth + 1, {n_bytes}) AS stretch"),
        F.expr("length(text) - start - depth AS ahead"),
    )


def _truncate_hot_branches(suffixes: DataFrame, search: RepeatSearch) -> DataFrame:
    @F.arrow_udf("binary")
    def truncate_chunks(chunks: pa.Array, pivots: pa.Array) -> pa.Array:
        def truncate_after_mismatch(chunk: bytes, pivot: bytes | None) -> bytes:
            if pivot is None:
                return chunk
            return chunk[: len(os.path.commonprefix([chunk, pivot])) + 1]

        return pa.array(
            map(truncate_after_mismatch, chunks.to_pylist(), pivots.to_pylist()),
            "binary",
        )

    pivot = F.min_by(F.substring("stretch", 1, _MIN_CHUNK_BYTES), F.xxhash64("stretch"))
    weight = F.sum(F.ceil(F.length("stretch") / _MIN_CHUNK_BYTES)).alias("weight")
    branches = suffixes.select("branch", "stretch").distinct().groupBy("branch")
    hot_branches = branches.agg(pivot.alias("pivot"), weight).filter(
        f"weight > {search.shard_fragments}"
    )
    hot_branches, n_hot_branches = materialize_with_metrics(
        hot_branches.drop("weight"), "count(1)"
    )
    if not n_hot_branches:
        return suffixes
    suffixes = lookup_join(suffixes, hot_branches, "branch", "left")
    return suffixes.withColumn("stretch", truncate_chunks("stretch", "pivot")).drop(
        "pivot"
    )


def _scan_chunks(chunks: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeats that each distinct chunk (`kind`) belongs to, and any branch it starts."""
    data, offsets = unpack_bytes(chunks["stretch"])
    branch_ids = np.cumsum(changes(chunks["branch"].to_numpy(False)))
    order, lcp = sort_suffixes(data, offsets[:-1], offsets[1:], branch_ids)
    sorted_chunks = chunks.drop_columns("stretch").take(order)
    depths, left_bytes, counts, has_more = (
        sorted_chunks[name].to_numpy(False)
        for name in ("depth", "left", "n", "goes_on")
    )
    lengths = depths + np.diff(offsets)[order]
    lcp = np.where(lcp < 0, -1, depths + lcp)

    # A duplicated chunk forms its own interval, unless a wider interval covers its full length.
    is_leaf = (
        (lengths > np.maximum(lcp, np.append(lcp[1:], -1)))
        & (counts > 1)
        & (left_bytes == MIXED_LEFT_BYTES)
    )
    leaves = np.flatnonzero(is_leaf & (has_more | (lengths >= min_length)))
    inner_intervals = find_maximal_intervals(lcp, left_bytes, min_length)
    intervals = LcpIntervals(
        *map(np.append, (leaves, leaves + 1, lengths[leaves]), inner_intervals)
    )
    is_branch = np.append(has_more[leaves], np.zeros(len(inner_intervals.first), bool))

    corpus_order = np.lexsort(
        [column.to_numpy() for column in reversed(sorted_chunks["first"].flatten())]
    )
    earliest_ranks = intervals.lowest(np.argsort(corpus_order))
    for ranks, interval_ids in intervals.members():
        yield pa.record_batch(
            {
                "kind": sorted_chunks["kind"].take(ranks),
                "finding": np.where(is_branch[interval_ids], "branch", "repeat"),
                "length": intervals.length[interval_ids],
                "first": sorted_chunks["first"].take(earliest_ranks[interval_ids]),
            }
        )


def _findings(suffixes: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return one row per suffix and repeat it starts, plus one if it continues in a new branch."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in rebatch_by_key(batches, "branch", search.shard_fragments):
            yield from _scan_chunks(chunks, search.min_length)

    suffixes = _truncate_hot_branches(suffixes, search)
    chunk_hash = content_hash(F.struct("branch", "stretch"))
    start = F.col("start").cast("long")
    suffixes = suffixes.withColumns({"kind": chunk_hash, "start": start})
    chunks = suffixes.groupBy("kind", "branch", "depth", "stretch").agg(
        F.count("*").alias("n"),
        F.min(F.struct(*LOCATION_COLUMNS)).alias("first"),
        F.expr("any(ahead > length(stretch)) AS goes_on"),
        _common_preceding_byte(),
    )
    schema = (
        f"kind binary, finding string, length long, first struct<{LOCATION_FIELDS}>"
    )
    findings = (
        chunks.repartition("branch")
        .sortWithinPartitions("branch")
        .mapInArrow(scan_partition, schema)
    )
    return suffixes.select(*LOCATION_COLUMNS, "kind").join(findings, "kind")


def _find_occurrences(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    suffixes = materialize_and_cleanup(_build_initial_branches(texts, search))
    repeats = []
    n_bytes = _MIN_CHUNK_BYTES
    texts = materialize_and_cleanup(
        keep_matching(texts, suffixes, IDENTITY_COLUMNS).distinct()
    )
    while not repeats or not suffixes.isEmpty():
        with_chunks = materialize_and_cleanup(
            _with_next_chunks(suffixes, texts, n_bytes)
        )
        findings = materialize_splits_and_cleanup(
            _findings(with_chunks, search), "finding"
        )
        drop_scratch_tables(with_chunks)
        repeats.append(findings["repeat"])
        suffixes = findings["branch"].selectExpr(
            *LOCATION_COLUMNS, "kind AS branch", "length AS depth"
        )
        n_bytes = min(n_bytes * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)
    return union_all(repeats).drop("kind", "finding")


def find_repeat_groups(
    documents: DataFrame,
    search: RepeatSearch = RepeatSearch(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per repeat occurrence: `group_id`, `length`, the id, `start` and `is_first`.

    A maximal repeat is a string that occurs at least twice, possibly overlapping, and cannot be
    extended on either side by the same byte in all its occurrences. All of them are listed, so a
    periodic run of n periods produces about n repeats and n^2 / 2 rows. Repeat removal does not
    enumerate them and avoids this cost.
    """
    texts = prepare_texts(documents, id_column, text_column)
    return materialize_with_cleanup(
        texts.sparkSession, lambda: _find_occurrences(texts, search)
    ).select(
        F.md5(F.to_json(F.struct("first", "length"))).alias("group_id"),
        "length",
        F.nullif("id", F.lit(NULL_ID)).alias(id_column),
        "start",
        (F.struct(*LOCATION_COLUMNS) == F.col("first")).alias("is_first"),
    )
