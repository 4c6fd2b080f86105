"""A two-state hidden Markov model that predicts which tokens of a comment should be hidden.

A text alternates between visible and hidden spans, and each state has its own word frequencies. A
word that indicates a spoiler therefore also raises the probability of its neighbours (Rabiner,
"A Tutorial on Hidden Markov Models and Selected Applications in Speech Recognition", 1989).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.functions.plain_text import labelled_tokens
from plotveil.models.word_odds import (
    TOTALS_SLOT,
    WORD_CHARACTERS,
    SlotCounts,
    count_slots,
    word_slot,
)


def _token_slot(token: Column) -> Column:
    return word_slot(F.regexp_replace(token, f"[^{WORD_CHARACTERS}]++", ""))


def train(comments: DataFrame) -> DataFrame:
    """Train a model on comments with markup. `TOTALS_SLOT` holds the number of hidden spans."""
    tokenized = comments.select(labelled_tokens("text").alias("tokens"))
    exploded = tokenized.select(
        "tokens", F.posexplode_outer("tokens").alias("pos", "own")
    )
    is_hidden = F.col("own.hidden")
    slot = _token_slot(F.col("own.token"))
    is_span_start = is_hidden & ~F.get("tokens", F.col("pos") - 1)["hidden"].eqNullSafe(
        True
    )
    slots = F.when(is_span_start, F.array(slot, F.lit(TOTALS_SLOT))).otherwise(
        F.array(slot)
    )
    return count_slots(
        exploded.select(is_hidden.alias("label"), F.explode(slots).alias("slot"))
    )


def _build_token_scorer(model: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF that maps a text's token slots to each token's probability of being hidden."""
    counts = SlotCounts.collect(model)
    n_hidden, n_visible = counts.word_totals()
    n_spans = counts.true[TOTALS_SLOT] + 1.0
    p_enter = n_spans / (n_visible + n_spans)
    p_exit = n_spans / (n_hidden + 1)
    word_odds = model.sparkSession.sparkContext.broadcast(counts.word_odds())

    def propagate_odds(
        emission_odds: np.ndarray, positions: np.ndarray, stops: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each token's odds given the tokens on one side, vectorized across texts."""
        prior_odds = np.empty(len(emission_odds))
        odds = np.full(len(positions), p_enter / p_exit)
        while (is_active := positions != stops).any():
            positions = positions[is_active]
            stops = stops[is_active]
            odds = odds[is_active]
            prior_odds[positions] = odds
            odds = odds * emission_odds[positions]
            odds = (odds * (1 - p_exit) + p_enter) / (odds * p_exit + 1 - p_enter)
            positions = positions + step
        return prior_odds

    @F.arrow_udf("array<double>")
    def score_tokens(slots: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(slots.value_lengths().to_numpy()))
        emission_odds = word_odds.value[slots.flatten().to_numpy()]
        forward_odds = propagate_odds(emission_odds, offsets[:-1], offsets[1:], 1)
        backward_odds = propagate_odds(
            emission_odds, offsets[1:] - 1, offsets[:-1] - 1, -1
        )
        odds = emission_odds * forward_odds * backward_odds * p_exit / p_enter
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), odds / (1 + odds)
        )

    return score_tokens


def tag_tokens(comments: DataFrame, model: DataFrame) -> DataFrame:
    """Return each `token` with its `id`, `pos`, true `hidden` label and predicted `probability`."""
    tokenized = comments.select("id", labelled_tokens("text").alias("tokens"))
    probabilities = _build_token_scorer(model)(F.transform("tokens.token", _token_slot))
    scored = tokenized.withColumn("chances", probabilities)
    # A non-outer explode would push down a filter for empty texts, rendering every text twice.
    exploded = scored.select("*", F.posexplode_outer("tokens").alias("pos", "own"))
    return exploded.filter("pos IS NOT NULL").selectExpr(
        "id", "pos", "own.token", "own.hidden", "chances[pos] AS probability"
    )
