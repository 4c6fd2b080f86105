"""Prunes sets that cannot be similar to any other set, without pairwise comparisons.

Each set's tokens are hash-partitioned into parts. By the pigeonhole principle, two sets with fewer
differing tokens than parts have at least one identical part (Arasu, Ganti and Kaushik, "Efficient
Exact Set-Similarity Joins", 2006), plus one more for each additional part.

At a strict threshold most parts contain many tokens and are unique. However, a long text also has
a few parts with only one or two common words, which are bound to recur in a large corpus. The
filter therefore uses extra parts and requires correspondingly more of them to be shared.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import keep_matching
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import Corpus
from plotveil.storage import materialize, drop_scratch_tables

# Above this distance, parts contain so few tokens that nearly every set shares one.
_MAX_USEFUL_DISTANCE = 0.15

# With this multiple of the required part count, similar sets match on over a fifth of their parts.
_PART_COUNT_HEADROOM = Fraction(5, 4)

# Maximum size of the candidate bitmap in 64-bit words, regardless of the number of candidates.
_BITMAP_WORDS = 1 << 18


def _with_part_counts(
    df: DataFrame, threshold: JaccardThreshold, headroom: Fraction = Fraction(1)
) -> DataFrame:
    """Repeat each row for every `n_parts` its potential matches require, usually one or two values.

    The smaller set of a pair determines the part count. Its required count times `headroom` is
    rounded up to three significant bits, so that sets of similar size use the same value.
    """

    def required_parts(size: str) -> str:
        scaled = f"{threshold.parts_needed(size)} * {headroom.numerator}"
        return f"(({scaled} - 1) DIV {headroom.denominator} + 1)"

    def round_up(value: str) -> str:
        return f"{value} + pmod(-{value}, shiftleft(1L, greatest(0, int(log2({value})) - 2)))"

    min_parts = required_parts(threshold.min_partner_size("size(tokens)"))
    max_parts = required_parts("size(tokens)")
    exploded = df.selectExpr(
        "*", f"explode(sequence({min_parts}, {round_up(max_parts)})) AS n_parts"
    )
    return exploded.filter(f"n_parts = {round_up('n_parts')}")


def _part_hash_sums(tokens_column: str, n_parts_column: str) -> Column:
    """Sum the token hashes in each part, wrapping on overflow. The UDF avoids a group-by shuffle."""

    @F.arrow_udf("array<bigint>")
    def part_sums(sets: pa.Array, part_counts: pa.Array) -> pa.Array:
        sizes = sets.value_lengths().to_numpy()
        flat_tokens = sets.flatten().to_numpy()
        part_counts = part_counts.to_numpy()
        offsets = np.append(0, np.cumsum(part_counts))
        sums = np.zeros(offsets[-1], np.int64)
        np.add.at(
            sums,
            flat_tokens % np.repeat(part_counts, sizes)
            + np.repeat(offsets[:-1], sizes),
            flat_tokens,
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), sums)

    return part_sums(tokens_column, n_parts_column)


def parts(corpus: Corpus, threshold: JaccardThreshold) -> DataFrame:
    """Return a `part` hash for each part of each row, with the hashed `set_id` as `holder`.

    A similar set with the same number of parts matches on at least `quorum` of them.
    """
    max_required_parts = f"n_parts * {_PART_COUNT_HEADROOM.denominator} DIV {_PART_COUNT_HEADROOM.numerator}"
    min_matches = f"n_parts + 1 - least({max_required_parts}, {threshold.parts_needed('size(tokens)')})"
    return (
        _with_part_counts(corpus.rows, threshold, _PART_COUNT_HEADROOM)
        .selectExpr(
            "xxhash64(set_id) AS holder",
            f"{min_matches} AS quorum",
            "n_parts",
            "tokens",
        )
        .select(
            "holder",
            "quorum",
            "n_parts",
            _part_hash_sums("tokens", "n_parts").alias("sums"),
        )
        .selectExpr(
            "holder", "quorum", "n_parts", "posexplode_outer(sums) AS (number, sum)"
        )
        .selectExpr("holder", "quorum", "xxhash64(n_parts, number, sum) AS part")
    )


def explode_part_hashes(df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Explode each row into one row per part of its `tokens`, adding the hash as `part`.

    The hashes are not compatible with those from `parts`. No aggregation is needed, so this also
    works on streaming DataFrames.
    """
    padded_tokens = "concat(tokens, sequence(0L, n_parts - 1))"
    tokens_by_part = f"sort_array(transform({padded_tokens}, token -> struct(pmod(token, n_parts) number, token)))"
    is_boundary = "get(dealt, n - 1).number IS DISTINCT FROM get(dealt, n).number"
    part_indices = "sequence(borders[number], borders[number + 1] - 1)"
    part_hash = f"aggregate({part_indices}, bigint(n_parts), (so_far, n) -> xxhash64(so_far, dealt[n]))"
    return (
        _with_part_counts(df, threshold)
        .selectExpr("*", f"{tokens_by_part} AS dealt")
        .selectExpr(
            "*", f"filter(sequence(0, size(dealt)), n -> {is_boundary}) AS borders"
        )
        .selectExpr(
            "*",
            f"transform(sequence(0, int(n_parts) - 1), number -> {part_hash}) AS parts",
        )
        .select(*df.columns, F.explode_outer("parts").alias("part"))
    )


def _filter_by_ids(corpus: Corpus, id_hashes: DataFrame) -> DataFrame:
    """Return the corpus rows whose hashed `set_id` is in `id_hashes`, which must be distinct.

    A broadcast bitmap drops most non-matching rows before their tokens are shuffled.
    """
    word_index = F.expr(f"pmod(shiftright(holder, 6), {_BITMAP_WORDS})")
    bit_mask = "shiftleft(1L, int(holder & 63))"
    bitmap = id_hashes.groupBy(word_index.alias("word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    prefiltered = (
        corpus.rows.withColumn("holder", F.xxhash64("set_id"))
        .withColumn("word", word_index)
        .join(F.broadcast(bitmap), "word")
        .filter(f"bits & {bit_mask} != 0")
    )
    return keep_matching(prefiltered, id_hashes, "holder", are_distinct=True).select(
        *corpus.rows.columns
    )


def filter_candidates(corpus: Corpus, threshold: JaccardThreshold) -> Corpus:
    """Return a subset of the corpus that includes every row whose set is similar to another set."""
    if threshold.max_distance > _MAX_USEFUL_DISTANCE:
        return corpus
    part_hashes = parts(corpus, threshold)
    part_flags = part_hashes.groupBy("part").agg(
        F.expr("min(holder) != max(holder) AS is_shared")
    )
    # Identical sets produce identical parts, so deduplicate them before counting.
    shared_parts = keep_matching(
        part_hashes, part_flags.filter("is_shared"), "part", are_distinct=True
    ).distinct()
    candidates = (
        shared_parts.groupBy("holder", "quorum").count().filter("count >= quorum")
    )
    id_hashes = materialize(candidates.select("holder").distinct())
    candidate_rows = materialize(_filter_by_ids(corpus, id_hashes))
    drop_scratch_tables(id_hashes)
    return Corpus(candidate_rows)
