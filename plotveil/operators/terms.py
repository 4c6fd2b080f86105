"""Vocabularies and term counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.functions.text import term_frequencies, tokenize_text
from plotveil.operators.joins import lookup_join
from plotveil.operators.ordering import number_rows
from plotveil.storage import materialize

MAX_TERMS = 262_144

# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_SKETCH_GROUPS = 256


def fit_vocabulary(
    df: DataFrame, max_terms: int = MAX_TERMS, text_column: str = "text"
) -> DataFrame:
    """Build a vocabulary of the `max_terms` most frequent terms.

    Returns `term`, a zero-based `term_index`, the total count `n` and the document frequency
    `n_rows`. Ties are broken by ascending term. The long tail of rare terms is pruned before sorting.
    """
    # Emit each text's distinct tokens followed by all its tokens, to get both counts in one pass.
    exploded = (
        df.select(tokenize_text(text_column).alias("every"))
        .selectExpr("every", "array_distinct(every) AS once")
        .selectExpr(
            "size(once) AS n_once", "posexplode(concat(once, every)) AS (place, term)"
        )
    )
    counts = materialize(
        exploded.groupBy("term").agg(
            F.expr("count_if(place >= n_once) AS n"),
            F.expr("count_if(place < n_once) AS n_rows"),
        )
    )
    # T tokens have at most sqrt(2T) distinct frequencies, so this unpartitioned window stays small.
    histogram = counts.groupBy("n").count()
    n_more_frequent = F.sum("count").over(Window.orderBy(F.desc("n"))) - F.col("count")
    top_frequencies = histogram.withColumn("ahead", n_more_frequent).filter(
        F.col("ahead") < max_terms
    )
    candidates = counts.filter(F.col("n") >= top_frequencies.agg(F.min("n")).scalar())

    ranked = number_rows(candidates, F.desc("n"), "term").filter(
        F.col("seq") <= max_terms
    )
    return ranked.selectExpr("term", "int(seq - 1) AS term_index", "n", "n_rows")


def count_terms(
    df: DataFrame, vocabulary: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Return sparse term counts as `id`, `term_index` and `n`, ignoring out-of-vocabulary tokens."""
    counts = df.select("id", F.inline(term_frequencies(text_column)))
    # Materializing gives the vocabulary a known size, so the join can avoid shuffling the counts.
    indexed = lookup_join(
        counts, materialize(vocabulary.select("term", "term_index")), "term"
    )
    return indexed.select("id", "term_index", "n")


def frequent_terms(
    df: DataFrame, min_share: float = 0.001, text_column: str = "text"
) -> DataFrame:
    """Return each `term` making up at least `min_share` of all tokens, with its estimated count `n`.

    Runs in one pass with fixed-size sketches, so the vocabulary is never shuffled. A term's share
    is overestimated by less than a quarter of `min_share`, so terms within that margin below the
    threshold may be included.
    """
    # A sketch with k counters overestimates by at most 3.5 / k of the total token count.
    n_counters = round(16 / min_share)
    terms = df.select(
        F.pmod(F.spark_partition_id(), _SKETCH_GROUPS).alias("sketch_group"),
        F.explode(tokenize_text(text_column)).alias("term"),
    )
    partial_sketches = terms.groupBy("sketch_group").agg(
        F.expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Spark fails when combining zero sketches. A constant grouping key makes empty input yield no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n").alias("n_tokens"),
    )
    estimates = merged.selectExpr(
        "n_tokens", f"inline(approx_top_k_estimate(sketch, {n_counters})) AS (term, n)"
    )
    return estimates.filter(F.col("n") >= F.col("n_tokens") * min_share * 0.99).drop(
        "n_tokens"
    )
