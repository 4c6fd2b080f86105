"""MinHash signatures and LSH banding for approximate candidate generation.

The probability that two signatures match at a given position equals the Jaccard similarity of
their sets (Broder, "On the Resemblance and Containment of Documents", 1997).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.functions.binding import bind
from plotveil.functions.text import tokenize_text
from plotveil.operators.similarity.buckets import SET_COLUMNS

MINHASH_SEED = 1

# Unrelated texts match on about 10% of hashes, so about one band in a million collides at this width.
BAND_WIDTH = 6


def minhash_signature(
    text_column: Column | str, n_hashes: int = 10, seed: int = MINHASH_SEED
) -> Column:
    """Return the minimum of each of `n_hashes` independent hash functions over a text's tokens."""

    def compute_min_hashes(token_hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(n_hashes)),
            lambda i: F.array_min(
                F.transform(token_hashes, lambda token: F.xxhash64(i, token))
            ),
        )

    return bind(
        F.transform(
            tokenize_text(text_column), lambda token: F.xxhash64(F.lit(seed), token)
        ),
        compute_min_hashes,
    )


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a signature of `n_bands` bands with `width` hashes each."""

    n_bands: int
    width: int
    seed: int = MINHASH_SEED

    @classmethod
    def of(
        cls, width: int, max_distance: float, false_negative_rate: float, seed: int
    ) -> "Banding":
        """Choose the fewest bands that stay within `false_negative_rate` for pairs at `max_distance`."""
        band_mismatch_prob = 1 - (1 - max_distance) ** width
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(band_mismatch_prob)),
            width,
            seed,
        )

    def hashes(self, token_hashes: Column | str) -> Column:
        """Return one hash per band for a non-empty array of token hashes.

        Computing around a hundred hashes per token is much faster in NumPy than in SQL lambdas.
        """
        shape = (self.n_bands, self.width)
        multipliers = np.random.default_rng(self.seed).integers(0, 1 << 63, shape) | 1

        @F.arrow_udf("array<bigint>")
        def band_hashes(sets: pa.Array) -> pa.Array:
            sizes = sets.value_lengths().to_numpy()
            flat_tokens = sets.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            bands = np.zeros((len(sets), len(multipliers)), np.int64)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                bands[:, band] ^= np.minimum.reduceat(flat_tokens * multiplier, starts)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * len(multipliers)
            return pa.ListArray.from_arrays(offsets, bands.ravel())

        return band_hashes(token_hashes)


def build_band_postings(sets: DataFrame) -> DataFrame:
    """Build one posting per set and band, using each hash in `bands` as the bucket key."""
    return sets.selectExpr("*", "posexplode(bands) AS (band, bucket)").selectExpr(
        *SET_COLUMNS,
        "bucket",
        "bigint(NULL) AS parent",
        "0 AS skipped",
        "true AS indexed",
        "get(bands, band - 1) AS previous",
        "int(NULL) AS fan_out",
    )
