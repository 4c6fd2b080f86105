"""Helpers for generating synthetic text and small test DataFrames."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plotveil.llm.frames import create_local_df

_SYLLABLES = "ba re mi to lu ka ven sor dil fa né go zu pra shi".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "s", "t")]
# Names of intermediate columns used by the operators.
INTERNAL_COLUMN_NAMES = (
    "row id version key result rank group cut lane place start spans origin".split()
)


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def documents(spark, rows):
    """Create a (`doc_id`, `text`) DataFrame from pairs, or from texts using their index as ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_df(spark, pairs, "doc_id long, text string")


def create_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def add_conflicting_columns(df, *extra_columns):
    """Add columns set to "mine" to test for name collisions.

    Covers every internal column name, one name that needs quoting, and `extra_columns`.
    """
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, "a.b", *extra_columns)
        }
    )


def conflicting_columns_preserved(rows):
    return all(
        row[name] == "mine" for row in rows for name in (*INTERNAL_COLUMN_NAMES, "a.b")
    )


def read_rows(directory, table_name):
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
