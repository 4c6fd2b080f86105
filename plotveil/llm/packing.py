"""Packs document pieces into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the remaining
lengths then finds the pieces that fill it best, and those pieces are removed. See Fleszar and
Hindi, "New heuristics for one-dimensional bin-packing", 2002.

Pieces of equal length are interchangeable, so planning only needs a count per length, regardless of
corpus size. The plan is global, so no capacity is wasted at partition boundaries. Spark ranks the
pieces within each length, and that rank determines each piece's sequence and offset.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.llm.frames import named, create_local_df, unnest_row, nest_row
from plotveil.operators.joins import flag_matching
from plotveil.storage import materialize, materialize_with_metrics

MAX_CAPACITY = 1 << 17
_LANES_PER_ROOT = 8
_MAX_UNSALTED_TIES = 1000
_SLOT_FIELDS = (
    "length long, first_rank long, end_rank long, per_sequence long,"
    " first_sequence long, first_offset long"
)


def find_best_fill(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that best fill `capacity`; `counts` must be longest first.

    Bit `s` of `reachable` is set if some subset of the pieces seen so far sums to `s`. The search
    stops at the first exact fill, which saves the short pieces for later sequences.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        # Binary splitting: groups of 1, 2, 4, ... pieces can sum to any number up to the count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, number of sequences) pairs that cover all pieces in `counts`.

    Removing pieces never enables a better fill, so each pattern repeats until its pieces run out.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = find_best_fill(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_FIELDS` rows, each mapping a rank range of one length to its sequences."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * n_sequences
            yield length, first_rank, assigned_counts[
                length
            ], per_sequence, first_sequence, offset
            offset += length * per_sequence
        first_sequence += n_sequences


def _salt_hot_keys(pieces: DataFrame) -> DataFrame:
    """Spread pieces with a hot key across extra lanes, using `position` as the salt."""
    group_columns = ["length", "key"]
    hot_keys = (
        pieces.groupBy(group_columns)
        .count()
        .filter(F.col("count") > _MAX_UNSALTED_TIES)
    )
    hot_keys, n_hot_keys = materialize_with_metrics(hot_keys, "count(1)")
    if not n_hot_keys:
        return pieces
    salted_lane = F.expr("if(crowded, n_lanes + pmod(position, n_lanes), lane)")
    return flag_matching(
        pieces, hot_keys, group_columns, "crowded", are_distinct=True
    ).withColumn("lane", salted_lane)


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add `rank`, a 0-based row number within each length.

    Lengths can be heavily skewed, especially towards the maximum. Each length is therefore hashed
    into buckets (lanes) that are ranked independently. Both the number and the size of the lanes
    grow with the square root of the piece count.
    """
    lane_counts = (
        (length, _LANES_PER_ROOT * math.isqrt(count))
        for length, count in counts.items()
    )
    lane_counts = create_local_df(
        pieces.sparkSession, lane_counts, "length long, n_lanes long"
    )
    lane = F.pmod(F.xxhash64("key"), "n_lanes")
    pieces = _salt_hot_keys(
        pieces.join(F.broadcast(lane_counts), "length").withColumn("lane", lane)
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        pieces.groupBy("length", "lane").count().withColumn("before", lane_offset)
    )
    rank_in_lane = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("key")) - 1
    )
    # A sort-merge join reuses the lanes' shuffle and sort. Broadcasting the pieces would defeat it.
    ranked_df = pieces.withColumn("rank", rank_in_lane).join(
        offsets_df.hint("merge"), ["length", "lane"]
    )
    return ranked_df.withColumn("rank", F.col("before") + F.col("rank"))


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, both 0-based and without gaps.

    No sequence exceeds `capacity`. Pieces of equal length are assigned by `key_columns`, so the
    result doesn't depend on partitioning. Pieces that also share a key, such as duplicate rows, are
    all assigned, in arbitrary order. Pieces whose length is null, below 1 or above the capacity get
    nulls. Existing columns with the output names are replaced, and empty input gives empty output.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be between 1 and {MAX_CAPACITY}")
    spark = pieces.sparkSession
    length = named(length_column).cast("long")
    pieces = materialize(pieces)
    file_metadata = pieces.metadataColumn("_metadata")
    pieces = nest_row(
        pieces,
        F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
        F.struct(*map(named, key_columns)).alias("key"),
        F.xxhash64(file_metadata["file_name"], file_metadata["row_index"]).alias(
            "position"
        ),
    )
    # Collects one count per length, and the plan has a few rows for each. Invalid lengths are 0.
    counts = dict(pieces.groupBy("length").count().collect())
    slots_df = create_local_df(
        spark, _plan_slots(counts | {0: 0}, capacity), _SLOT_FIELDS
    )
    slots_df = slots_df.withColumnRenamed("length", "slot_length")

    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return unnest_row(
        _rank_within_length(pieces, counts).join(
            F.broadcast(slots_df), join_condition, "left"
        ),
        {
            "sequence_id": F.expr(
                "first_sequence + (rank - first_rank) div per_sequence"
            ),
            "offset": F.expr(
                "first_offset + (rank - first_rank) % per_sequence * length"
            ),
        },
    )


def assemble_sequences(packed_df: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per training sequence.

    Returns `sequence_id`, the concatenated `ids`, and each piece's document id (`doc_ids`) and
    start offset (`offsets`). Pieces with no assigned sequence are dropped.
    """
    pieces = F.collect_list(F.struct("offset", named(id_column).alias("id"), "ids"))
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sort_array(pieces).alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
