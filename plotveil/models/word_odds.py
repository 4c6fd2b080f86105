"""Hashed word counts and per-word likelihood ratios for binary classification."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature hashing into this many slots bounds the model size regardless of vocabulary size.
N_SLOTS = 1 << 20

# An extra slot reserved for model-specific totals, such as example or span counts.
TOTALS_SLOT = N_SLOTS

WORD_CHARACTERS = r"\pL\pM\pN"

# Class-neutral pseudocount added to every word, so that rare words carry little weight.
_SMOOTHING_PSEUDOCOUNT = 10


def word_slot(word: Column) -> Column:
    """Hash a word to its slot index."""
    return F.hash(word).bitwiseAND(N_SLOTS - 1)


def count_slots(occurrences: DataFrame, *group_columns: str) -> DataFrame:
    """Count true (`n_true`) and false (`n_false`) labels per `slot` and `group_columns`."""
    return occurrences.groupBy(*group_columns, "slot").agg(
        F.count_if("label").alias("n_true"),
        F.count_if(~F.col("label")).alias("n_false"),
    )


@dataclass(frozen=True)
class SlotCounts:
    """The output of `count_slots` as one array per class, indexed by slot."""

    true: np.ndarray
    false: np.ndarray

    @classmethod
    def collect(cls, counts: DataFrame) -> "SlotCounts":
        """Sum the counts per slot and collect them to the driver (at most `N_SLOTS` + 1 rows)."""
        sums = counts.groupBy("slot").agg(F.sum("n_true"), F.sum("n_false")).toArrow()
        slots, *class_counts = (column.to_numpy() for column in sums.columns)
        return cls(
            *(
                np.bincount(slots, weights=n, minlength=N_SLOTS + 1)
                for n in class_counts
            )
        )

    def word_totals(self) -> tuple[float, float]:
        """Return the word totals of the true and false classes, each plus one to avoid zeros."""
        return self.true[:N_SLOTS].sum() + 1.0, self.false[:N_SLOTS].sum() + 1.0

    def word_odds(self) -> np.ndarray:
        """Return each word slot's smoothed ratio of true-class to false-class frequency."""
        n_true, n_false = self.word_totals()
        smoothing = _SMOOTHING_PSEUDOCOUNT / (n_true + n_false)
        odds = (self.true[:N_SLOTS] / n_true + smoothing) / (
            self.false[:N_SLOTS] / n_false + smoothing
        )
        return odds.astype(np.float32)
