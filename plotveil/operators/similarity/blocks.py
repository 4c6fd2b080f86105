"""Finds one match per set at loose thresholds, where prefixes include even the commonest tokens.

Sets are hash-partitioned into blocks of bounded size, and are the *hosts* of their block. A *probe*
is a set that still needs a match. It is sent to a block, where its overlaps with the hosts are
counted within one task, so neither postings nor candidate pairs are shuffled. Nearly every probe
finds a match in its own block, and only the rest are sent to the remaining blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import drop_matching
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.storage import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
    ship_library,
)

TOKENS_PER_BLOCK = 1_000_000

# A set's id and family take about as much space as four tokens.
_VOLUME_EXPR = "sum(size(tokens) + 4)"

# Maximum volume of the replicated probes in one pass, as a multiple of the hosts' volume.
_MAX_VISITS = 2

# Size of the first batch of hosts to probe. Batches double in size until every probe has a match.
_INITIAL_HOSTS = 16

# Approximate number of token matches that a task counts per batch.
_MATCHES_PER_STEP = 1_000_000

_PAIR_FIELDS = "set_a binary, set_b binary, shared int, total int"


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _count_overlaps(
    tokens: np.ndarray, sizes: np.ndarray, probes: np.ndarray, hosts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, host indices and their nonzero token overlaps, in batches of probes.

    `tokens` is the concatenation of all sets, dictionary-encoded as integers from 0.
    """
    starts = np.cumsum(sizes) - sizes
    host_tokens = tokens[_concat_ranges(starts[hosts], sizes[hosts])]
    postings = np.repeat(hosts, sizes[hosts])[np.argsort(host_tokens)]
    posting_counts = np.bincount(host_tokens, minlength=tokens.max() + 1)
    posting_offsets = np.cumsum(posting_counts) - posting_counts

    batch_ids = (
        np.cumsum(np.add.reduceat(posting_counts[tokens], starts)[probes])
        // _MATCHES_PER_STEP
    )
    for batch in np.split(probes, np.flatnonzero(np.diff(batch_ids)) + 1):
        probe_tokens = tokens[_concat_ranges(starts[batch], sizes[batch])]
        probe_idx = np.repeat(
            np.repeat(batch, sizes[batch]), posting_counts[probe_tokens]
        )
        host_idx = postings[
            _concat_ranges(posting_offsets[probe_tokens], posting_counts[probe_tokens])
        ]
        pair_keys, shared = np.unique(
            probe_idx * len(sizes) + host_idx, return_counts=True
        )
        yield *np.divmod(pair_keys, len(sizes)), shared


def _find_block_matches(block: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Match each probe in the block to one similar host from another family, if there is one."""
    sets = block["tokens"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    tokens = sets.flatten().dictionary_encode().indices.to_numpy()
    family_ids = block["family"].combine_chunks().dictionary_encode().indices.to_numpy()
    probes, hosts = (
        np.flatnonzero(block[role].to_numpy()) for role in ("seeks", "hosts")
    )

    match_idx, overlap = np.zeros((2, len(sizes)), np.int64)
    n_hosts = _INITIAL_HOSTS
    while len(probes) and len(hosts):
        for a, b, shared in _count_overlaps(tokens, sizes, probes, hosts[:n_hosts]):
            is_match = threshold.are_near(shared, sizes[a] + sizes[b] - shared)
            is_match &= family_ids[a] != family_ids[b]
            matched, first_idx = np.unique(a[is_match], return_index=True)
            match_idx[matched], overlap[matched] = (
                b[is_match][first_idx],
                shared[is_match][first_idx],
            )
        probes = probes[overlap[probes] == 0]
        hosts = hosts[n_hosts:]
        n_hosts = 2 * n_hosts

    a = np.flatnonzero(overlap)
    b, shared = match_idx[a], overlap[a]
    return pa.table(
        {
            "set_a": block["set_id"].take(a),
            "set_b": block["set_id"].take(b),
            "shared": pa.array(shared, pa.int32()),
            "total": pa.array(sizes[a] + sizes[b] - shared, pa.int32()),
        }
    )


def _search_blocks(
    df: DataFrame, n_blocks: int, threshold: JaccardThreshold
) -> DataFrame:
    """Run `_find_block_matches` per block, with each row offset from its own block by `ahead`."""
    blocked_df = df.selectExpr(
        f"pmod(pmod(xxhash64(set_id), {n_blocks}) + ahead, {n_blocks}) AS block",
        "coalesce(string(family), hex(set_id)) AS family",
        *("set_id", "tokens", "seeks", "hosts"),
    )
    return blocked_df.groupBy("block").applyInArrow(
        lambda block: _find_block_matches(block, threshold), _PAIR_FIELDS
    )


def partners(
    sets: DataFrame, threshold: JaccardThreshold, settled: str
) -> tuple[list[DataFrame], bool]:
    """Return matches for the sets outside the `settled` family, and whether the search completed.

    In a complete search, every such set that has a match gets one. Each pass replicates the probes
    to as many further blocks as `_MAX_VISITS` allows. The search stops early if the next pass
    cannot complete it and the previous pass did not halve the volume of the probes.
    """
    ship_library(sets.sparkSession)
    sets, volume = materialize_with_metrics(
        sets.select("set_id", "family", "tokens"), _VOLUME_EXPR
    )
    n_blocks = max(1, math.ceil(volume / TOKENS_PER_BLOCK))
    hosts = sets.selectExpr("*", "0 AS ahead", "true AS hosts", "false AS seeks")
    needs_match = ~F.col("family").eqNullSafe(settled)
    matches = [
        materialize(
            _search_blocks(hosts.withColumn("seeks", needs_match), n_blocks, threshold)
        )
    ]

    probes = sets.filter(needs_match)
    prev_volume = volume
    n_searched = 1
    while n_searched < n_blocks:
        matched_ids = matches[-1].selectExpr("set_a AS set_id")
        prev_probes = probes
        probes, probe_volume = materialize_with_metrics(
            drop_matching(prev_probes, matched_ids, "set_id"), _VOLUME_EXPR
        )
        drop_scratch_tables(prev_probes)
        end_offset = min(
            n_blocks, n_searched + _MAX_VISITS * volume // max(probe_volume, 1)
        )
        if end_offset < n_blocks and 2 * probe_volume > prev_volume:
            break
        if probe_volume:
            offset_expr = f"explode(sequence({n_searched}, {end_offset - 1})) AS ahead"
            replicas = probes.selectExpr(
                "*", offset_expr, "false AS hosts", "true AS seeks"
            )
            matches.append(
                materialize(
                    _search_blocks(hosts.unionByName(replicas), n_blocks, threshold)
                )
            )
        prev_volume, n_searched = probe_volume, end_offset
    drop_scratch_tables(sets, probes)
    return matches, n_searched == n_blocks
