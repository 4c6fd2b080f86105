"""Remove all but the first occurrence of each maximal repeat in a corpus.

Texts are compared as UTF-8 bytes, null texts are treated as empty, and matches never cross a text
boundary. Matching is exact; hashes are only used for partitioning. Documents are ordered by integer
id with nulls last, and different texts with the same id are ordered by hash. Rows with the same id
and text count as one document and all get the same result. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_bytes,
    build_struct_array,
    slice_by_bytes,
    unpack_bytes,
)
from plotveil.llm.frames import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    materialize_and_cleanup,
    materialize_splits_and_cleanup,
    unnest_row,
    nest_row,
)
from plotveil.llm.repeats.candidates import (
    RepeatSearch,
    find_candidate_fragments,
    prepare_texts,
    split_hot_anchors,
)
from plotveil.llm.repeats.shards import LATER, UNDECIDED, merge_spans, scan_shards
from plotveil.operators.joins import union_all


def _find_spans_to_remove(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the `spans` of non-first occurrences for each document that has any."""
    (fragments, has_hot_anchors), spans = find_candidate_fragments(texts, search), []
    while has_hot_anchors:
        findings = materialize_splits_and_cleanup(
            scan_shards(fragments, search, level=len(spans)), "finding"
        )
        spans.append(findings[LATER])
        fragments, has_hot_anchors = split_hot_anchors(
            findings[UNDECIDED].drop("finding", "length"), search
        )
    spans = union_all([*spans, scan_shards(fragments, search, level=len(spans))])
    span_list = F.collect_list(F.struct("start", "length")).alias("spans")
    return materialize_and_cleanup(
        spans.repartition(*IDENTITY_COLUMNS).groupBy(IDENTITY_COLUMNS).agg(span_list)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    """Return each text without its spans (`kept`), and the merged spans that were `removed`."""
    data, offsets = unpack_bytes(texts)
    text_indices = counts_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    # Shift by the text index so that spans from adjacent texts are never merged.
    starts = starts + offsets[text_indices] + text_indices
    first_spans, ends = merge_spans(starts, starts + lengths)
    text_indices = text_indices[first_spans]
    starts = starts[first_spans] - text_indices
    ends = ends - text_indices
    for _ in range(3 if whole_characters else 0):
        starts += (starts < ends) & (data.take(starts, mode="clip") >> 6 == 0b10)
        ends_mid_text = (starts < ends) & (ends < offsets[text_indices + 1])
        ends -= ends_mid_text & (data.take(ends, mode="clip") >> 6 == 0b10)

    boundaries = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_spans = np.bincount(text_indices, minlength=len(texts))
    n_removed_before = counts_to_offsets(ends - starts)[counts_to_offsets(n_spans)]
    return build_struct_array(
        kept=pack_bytes(data[keep_mask], offsets - n_removed_before),
        removed=build_list_array(
            n_spans,
            build_struct_array(
                start=starts - offsets[text_indices], length=ends - starts
            ),
        ),
    )


def _with_span_removal(
    documents: DataFrame,
    search: RepeatSearch,
    id_column: str,
    text_column: str,
    whole_characters: bool,
) -> DataFrame:
    @F.arrow_udf("kept binary, removed array<struct<start: long, length: long>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts)
        return pa.concat_arrays(
            [_remove_spans(texts[s], spans[s], whole_characters) for s in slices]
        )

    spans = _find_spans_to_remove(
        prepare_texts(documents, id_column, text_column), search
    )
    rows = nest_row(documents, *build_identity_columns(id_column, text_column)).join(
        spans, IDENTITY_COLUMNS, "left"
    )
    text = F.coalesce(F.col("row").getField(text_column).cast("binary"), F.lit(b""))
    return rows.withColumn("cut", remove_spans_udf(text, "spans"))


def split_out_repeats(
    documents: DataFrame,
    search: RepeatSearch = RepeatSearch(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `kept`, the deduplicated bytes of each text, and `removed`, the spans that were dropped.

    A byte is removed if it lies in a window of `min_length` bytes that also starts earlier in the
    input. The earlier occurrence may be in the same text and may overlap the window. Each span has
    a `start` and a `length`. Existing `kept` and `removed` columns are overwritten.
    """
    rows = _with_span_removal(
        documents, search, id_column, text_column, whole_characters=False
    )
    return unnest_row(
        rows, {"kept": F.col("cut.kept"), "removed": F.col("cut.removed")}
    )


def remove_repeats(
    documents: DataFrame,
    search: RepeatSearch = RepeatSearch(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with the part that `split_out_repeats` keeps. Null texts stay null.

    Characters only partly covered by a repeat are kept, so the texts remain valid UTF-8.
    """
    rows = _with_span_removal(
        documents, search, id_column, text_column, whole_characters=True
    )
    has_text = F.col("row").getField(text_column).isNotNull()
    return unnest_row(
        rows, {text_column: F.when(has_text, F.col("cut.kept").cast("string"))}
    )
