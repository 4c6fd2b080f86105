"""Select the fragments of a corpus that may contain a repeat.

The first shuffle carries only anchors, not text. A fragment with a unique anchor shares no window
with any other fragment, which prunes most of a corpus. The bytes of the remaining fragments are
then extracted from the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    changes,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_bytes,
    concat_ranges,
    slice_by_bytes,
    unpack_bytes,
)
from plotveil.llm.frames import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    materialize_and_cleanup,
    to_utf8_bytes,
)
from plotveil.llm.repeats.fragments import split_into_fragments
from plotveil.operators.joins import flag_matching, lookup_join
from plotveil.storage import materialize_with_metrics

_FRAGMENTS_PER_BATCH = 1 << 13
_MAX_UNSKEWED_COPIES = 8


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeats of at least `min_length` bytes.

    A shard holds about `shard_fragments` fragments. An anchor with more than that is a hot key,
    flagged as `crowded`. This setting bounds task memory and does not affect results.
    """

    min_length: int = 100
    shard_fragments: int = 4096

    def __post_init__(self):
        if self.min_length < 1 or self.shard_fragments < 2:
            raise ValueError(
                f"a repeat needs a byte, and a shard two fragments: {self}"
            )


def prepare_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the `id`, `version` and UTF-8 `text` of each document.

    Later steps collect a document's fragments in one task and deduplicate repeated rows there.
    Heavily duplicated rows would skew that task, so they are deduplicated here instead, without
    shuffling the other texts.
    """
    texts = documents.select(
        *build_identity_columns(id_column, text_column),
        to_utf8_bytes(text_column).alias("text"),
    )
    hot_keys = (
        texts.groupBy(IDENTITY_COLUMNS)
        .count()
        .filter(F.col("count") > _MAX_UNSKEWED_COPIES)
    )
    hot_keys, n_hot_keys = materialize_with_metrics(hot_keys, "count(1)")
    if not n_hot_keys:
        return texts
    texts = flag_matching(
        texts, hot_keys, IDENTITY_COLUMNS, "frequent", are_distinct=True
    )
    return (
        texts.filter("NOT frequent")
        .union(texts.filter("frequent").distinct())
        .drop("frequent")
    )


def _build_anchor_rows(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each fragment's location and `anchor`, with a salt in `lane`.

    An anchor that occurs more than once in a batch slice is marked `repeated` right away. One of
    its fragments keeps salt 0 so that it can match fragments from other slices. The rest are
    salted to keep a frequent anchor from becoming a hot key.
    """

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], 1 << 23):
                fragments = split_into_fragments(
                    *unpack_bytes(batch["text"][row_slice]), min_length
                )
                versions = batch["version"][row_slice].to_numpy()[fragments.text]
                order = np.argsort(fragments.anchor)
                is_first = changes(fragments.anchor[order])
                salts = np.zeros(len(order), np.int32)
                is_repeated = np.ones(len(order), bool)
                duplicates = order[~is_first]
                salts[duplicates] = (
                    versions[duplicates] + (fragments.start[duplicates] >> 12)
                ).astype(np.int32) | 1
                is_repeated[order[is_first & np.roll(is_first, -1)]] = False
                yield pa.record_batch(
                    {
                        "anchor": fragments.anchor,
                        "lane": salts,
                        "repeated": is_repeated | fragments.repeats_anchor,
                        "version": versions,
                        "start": fragments.start.astype(np.int32),
                        "n_windows": fragments.n_windows.astype(np.int32),
                    }
                )

    schema = "anchor long, lane int, repeated boolean, version long, start int, n_windows int"
    return texts.select("version", "text").mapInArrow(emit_anchors, schema)


def _extract_fragment_bytes(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per entry in each text's `fragments` list, with that fragment's bytes."""
    for batch in batches:
        data, offsets = unpack_bytes(batch["text"])
        parent_indices = counts_to_parent_indices(
            batch["fragments"].value_lengths().to_numpy()
        )
        fragments = pa.RecordBatch.from_struct_array(batch["fragments"].flatten())
        for chunk_start in range(0, len(fragments), _FRAGMENTS_PER_BATCH):
            chunk = fragments.slice(chunk_start, _FRAGMENTS_PER_BATCH)
            text_indices = parent_indices[
                chunk_start : chunk_start + _FRAGMENTS_PER_BATCH
            ]
            lengths = chunk["n_windows"].to_numpy() + min_length - 1
            content = data[
                concat_ranges(
                    offsets[text_indices] + chunk["start"].to_numpy(), lengths
                )
            ]
            yield pa.record_batch(
                {
                    "anchor": chunk["anchor"],
                    "crowded": chunk["crowded"],
                    "id": batch["id"].take(text_indices),
                    "version": batch["version"].take(text_indices),
                    "start": chunk["start"],
                    "bytes": pack_bytes(content, counts_to_offsets(lengths)),
                }
            )


def _fetch_fragments(
    locations: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    fragments = F.collect_set(F.struct("anchor", "crowded", "start", "n_windows"))
    fragments_by_version = (
        locations.repartition("version")
        .groupBy("version")
        .agg(fragments.alias("fragments"))
    )
    return texts.join(fragments_by_version, "version").mapInArrow(
        lambda batches: _extract_fragment_bytes(batches, min_length),
        "anchor long, crowded boolean, id long, version long, start int, bytes binary",
    )


def split_hot_anchors(
    fragments: DataFrame, search: RepeatSearch
) -> tuple[DataFrame, bool]:
    """Salt each hot anchor into one new anchor per shard it needs, flagging its rows as `crowded`.

    Also return whether any hot anchor was found.
    """
    n_shards = F.ceil(F.count("*") / search.shard_fragments).alias("n_shards")
    hot_anchors = fragments.groupBy("anchor").agg(n_shards).filter("n_shards > 1")
    hot_anchors, n_hot_anchors = materialize_with_metrics(hot_anchors, "count(1)")
    salt = F.pmod(F.xxhash64("version", "start"), F.col("n_shards"))
    salted_anchor = F.when(salt.isNull(), F.col("anchor")).otherwise(
        F.xxhash64("anchor", salt)
    )
    salted = lookup_join(fragments, hot_anchors, "anchor", "left")
    salted = salted.withColumns(
        {"anchor": salted_anchor, "crowded": F.isnotnull("n_shards")}
    )
    return salted.drop("n_shards"), n_hot_anchors > 0


def find_candidate_fragments(
    texts: DataFrame, search: RepeatSearch
) -> tuple[DataFrame, bool]:
    """Return the fragments whose anchor repeats, and whether any anchor is hot.

    `texts` is the output of `prepare_texts`. Hot anchors are salted by `split_hot_anchors`. The
    result has the columns `anchor`, `crowded`, `id`, `version`, `start` and `bytes`.
    """
    min_length = search.min_length
    anchor_window = Window.partitionBy("anchor", "lane")
    locations = materialize_and_cleanup(
        _build_anchor_rows(texts, min_length)
        .withColumn("n", F.count("*").over(anchor_window))
        .filter("repeated OR n > 1")
        .select("anchor", "version", "start", "n_windows")
    )
    locations, has_hot_anchors = split_hot_anchors(locations, search)
    return _fetch_fragments(locations, texts, min_length), has_hot_anchors
