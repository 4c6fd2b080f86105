"""Group near-duplicate documents by exact, tiled comparison of SimHash fingerprints.

A *tile* is a bounded array of distinct fingerprints with the same popcount. Each pair of tiles is
compared with a vectorised XOR and bit count in NumPy. Tile pairs whose popcounts differ by more
than the Hamming radius cannot contain a match and are never generated.

Popcount pruning alone would still leave a third of all pairs, so tiles are built within LSH buckets
(the `cell` column). The 64 bits are split into `radius + 1` bands, and each band's value is hashed
to a bucket. Matching fingerprints agree on at least one band, so there are no false negatives. The
number of buckets scales with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotveil.llm.frames import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    named,
    unnest_row,
    to_utf8_bytes,
    nest_row,
)
from plotveil.operators.graphs import connected_components
from plotveil.operators.joins import lookup_join
from plotveil.storage import materialize, materialize_with_metrics

HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_TILE_KEY = ["cell", "ones", "part"]


@dataclass(frozen=True)
class SimHash:
    """SimHash config. Texts match if their fingerprints differ in at most `radius` bits.

    `shingle_words` is the number of words per shingle. `tile_rows` and `cell_rows` are target tile
    and bucket sizes; they affect performance only, never the result.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_rows: int = 1024
    cell_rows: int = 4096

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tile_rows, self.cell_rows) < 1
            or not 0 <= self.radius < 64
        ):
            raise ValueError(
                f"sizes must be positive and the radius between 0 and 63: {self}"
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a long column.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, counting duplicates. A text with fewer
    than `shingle_words` words is a single shingle, and null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            "int64",
        )

    return simhash(to_utf8_bytes(text_column))


def _build_tiles(fingerprints: DataFrame, n_rows: int, config: SimHash) -> DataFrame:
    """Bucket each fingerprint once per band and collect tiles, salting skewed buckets by `part`."""
    n_bands = config.radius + 1
    n_buckets = max(1, math.ceil(n_rows / config.cell_rows))
    buckets = []
    for band in range(n_bands):
        low = 64 * band // n_bands
        high = 64 * (band + 1) // n_bands
        band_value = F.shiftleft(
            F.shiftrightunsigned("fingerprint", low), 64 - (high - low)
        )
        buckets.append(
            F.pmod(F.xxhash64(band_value), F.lit(n_buckets)) * n_bands + band
        )
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*buckets)).alias("cell"),
    )
    n_parts = F.ceil(F.count("*") / config.tile_rows).alias("n_parts")
    skewed_keys = bucketed.groupBy("cell", "ones").agg(n_parts).filter("n_parts > 1")
    return (
        lookup_join(bucketed, skewed_keys, ["cell", "ones"], "left")
        .withColumn(
            "part", F.expr("pmod(xxhash64(fingerprint, cell), coalesce(n_parts, 1))")
        )
        .groupBy(*_TILE_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the `left` and `right` tiles of each same-bucket pair with popcounts within `radius`.

    Pairs are generated from keys only and then joined to their tiles, which distributes the pairs
    of a skewed bucket across the cluster.
    """
    keys = tiles.select("cell", "ones", F.struct(*_TILE_KEY).alias("tile"))
    probe_keys = keys.withColumn(
        "ones", F.explode(F.sequence("ones", F.col("ones") + radius))
    )
    pairs = (
        probe_keys.withColumnRenamed("tile", "a")
        .join(keys.withColumnRenamed("tile", "b"), ["cell", "ones"])
        .filter("a <= b")
    )
    pairs = lookup_join(
        pairs.select("a.*", "b"), tiles.withColumnRenamed("members", "left"), _TILE_KEY
    )
    pairs = lookup_join(
        pairs.select("b.*", "left"),
        tiles.withColumnRenamed("members", "right"),
        _TILE_KEY,
    )
    return pairs.select("left", "right")


def _spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, edges = np.unique(np.stack((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _find_edges(tile_pairs: DataFrame, radius: int) -> DataFrame:
    """Return enough edges to connect all fingerprints within Hamming distance `radius`."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["left"], batch["right"], strict=True):
                left, right = (tile.values.to_numpy() for tile in pair)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                i, j = np.divmod(np.flatnonzero(distances <= radius), len(right))
                if distances[i, j].any():
                    yield pa.record_batch(
                        list(_spanning_forest_edges(left[i], right[j])), ["a", "b"]
                    )

    return tile_pairs.mapInArrow(compare_tiles, "a long, b long")


def _assign_groups(fingerprinted: DataFrame, config: SimHash) -> DataFrame:
    """Materialize the rows and add `group`, the smallest fingerprint in each row's component."""
    fingerprinted, n_rows = materialize_with_metrics(fingerprinted, "count(1)")
    tiles = materialize(
        _build_tiles(fingerprinted.select("fingerprint").distinct(), n_rows, config)
    )
    edges = _find_edges(_build_tile_pairs(tiles, config.radius), config.radius)
    groups = connected_components(edges).toDF("fingerprint", "group")
    grouped = lookup_join(fingerprinted, groups, "fingerprint", "left")
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its group).

    Null and blank texts have fingerprint 0 and are matched like any other. Each row is a separate
    node, so duplicate rows are preserved and two texts with the same id may be in different groups.
    Rows with a null id still connect other rows, but `component_id` is null only if every id in
    the group is null. Other columns are not read, and empty input returns an empty DataFrame.
    """
    fingerprinted = documents.select(
        named(id_column).alias("id"),
        fingerprint(text_column, config.shingle_words).alias("fingerprint"),
    )
    grouped = _assign_groups(fingerprinted, config)
    component_ids = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return lookup_join(grouped, component_ids, "group").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def deduplicate_by_simhash(
    documents: DataFrame,
    config: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest integer id in each `find_near_duplicate_groups` group.

    Rows are returned unchanged. Null ids sort last. Ties are broken by a hash of the text and then
    by the other columns, so exactly one of several duplicate rows is kept.
    """
    key_cols = build_identity_columns(id_column, text_column)
    fingerprint_col = fingerprint(text_column, config.shingle_words).alias(
        "fingerprint"
    )
    grouped = _assign_groups(documents.select(*key_cols, fingerprint_col), config)
    canonical_keys = grouped.groupBy("group").agg(
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
    )
    # Spark also applies this window limit before the shuffle, so duplicates don't create a hot key.
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy("tie_break")
    )
    tie_break = F.xxhash64(
        F.to_json(F.col("row").withField(f"`{text_column}`", F.lit(0)))
    )
    rows = nest_row(documents, *key_cols).withColumn("tie_break", tie_break)
    distinct_rows = rows.withColumn("place", row_number).filter("place = 1")
    return unnest_row(
        distinct_rows.join(canonical_keys.select("first.*"), IDENTITY_COLUMNS)
    )
