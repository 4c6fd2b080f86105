"""Represents texts as sets of 64-bit token hashes and computes their exact pairwise overlap."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.functions.ids import content_hash
from plotveil.functions.text import has_tokens, tokenize_text
from plotveil.operators.joins import lookup_join
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.storage import materialize

SKETCH_COLUMNS = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")


def tokenize(
    df: DataFrame, id_column: str = "id", text_column: str = "text"
) -> DataFrame:
    """Return `id`, `set_id` and distinct hashed `tokens` for every row with at least one token."""
    hashes = F.transform(tokenize_text(text_column), lambda token: F.xxhash64(token))
    tokenized = df.filter(has_tokens(text_column)).select(
        F.col(id_column).alias("id"),
        F.sort_array(F.array_distinct(hashes)).alias("tokens"),
    )
    return tokenized.select("id", content_hash("tokens").alias("set_id"), "tokens")


@dataclass(frozen=True)
class Corpus:
    """Tokenized texts that can be reused across searches."""

    rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str = "id", text_column: str = "text"
    ) -> "Corpus":
        """Tokenize a DataFrame and materialize the result in scratch storage."""
        return cls(materialize(tokenize(df, id_column, text_column)))

    def members(self) -> DataFrame:
        """Return the distinct (`id`, `set_id`) rows."""
        return self.rows.select("id", "set_id").distinct()

    def owners(self, *extra_keys: str) -> DataFrame:
        """Return each `set_id`'s smallest id as `first_id`, and whether it has others as `copied`."""
        return self.rows.groupBy("set_id", *extra_keys).agg(
            F.expr("min(id) AS first_id"), F.expr("min(id) != max(id) AS copied")
        )

    def sets(self) -> DataFrame:
        """Return the distinct (`set_id`, `tokens`) rows."""
        return self.rows.select("set_id", "tokens").distinct()


def with_size_and_sketch(sets: DataFrame) -> DataFrame:
    """Add each set's `size` and a 256-bit sketch in which every token flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of tokens in which
    the sets differ (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    bit_mask = "shiftleft(1L, int(token & 63))"
    sketch_exprs = (
        f"reduce(tokens, 0L, (bits, token) -> if(token & 192 = {64 * word_index}, bits ^ {bit_mask}, bits))"
        f" AS {name}"
        for word_index, name in enumerate(SKETCH_COLUMNS)
    )
    return sets.selectExpr("*", "size(tokens) AS size", *sketch_exprs)


def verify(
    candidates: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep the similar (`set_a`, `set_b`) candidates, adding their `shared` and `total` token counts."""
    for side in "ab":
        side_tokens = sets.selectExpr(
            f"set_id AS set_{side}", f"tokens AS tokens_{side}"
        )
        candidates = lookup_join(candidates, side_tokens, f"set_{side}")
    return filter_similar_pairs(candidates, threshold)


def filter_similar_pairs(
    candidates: DataFrame, threshold: JaccardThreshold, *extra_columns: str
) -> DataFrame:
    """Like `verify`, for candidates that already have `tokens_a` and `tokens_b`."""
    # The explode blocks predicate pushdown into the join, which would compute the intersection twice.
    overlaps = candidates.selectExpr(
        "*", "explode(array(size(array_intersect(tokens_a, tokens_b)))) AS shared"
    )
    return overlaps.selectExpr(
        "set_a",
        "set_b",
        "shared",
        "size(tokens_a) + size(tokens_b) - shared AS total",
        *extra_columns,
    ).filter(threshold.admits("shared", "total"))
