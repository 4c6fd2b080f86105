"""Pipeline that converts raw documents into packed training sequences.

    toxicity filter -> near-duplicate removal -> substring dedup -> decontamination -> packing

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels`
and `benchmark` tables, and processes the full output of the previous stage. All stages except the
last preserve their input columns, regardless of name. Every stage processes texts of any length
without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil.llm.decontamination import drop_leaks, index_benchmark
from plotveil.llm.frames import materialize_and_cleanup
from plotveil.llm.packing import pack_sequences
from plotveil.llm.queries import (
    REPEAT_SEARCH,
    SEQUENCE_LENGTH,
    SIMHASH,
    table,
    build_training_pieces,
)
from plotveil.llm.repeats.removal import remove_repeats
from plotveil.llm.simhash import deduplicate_by_simhash
from plotveil.llm.toxicity import drop_toxic, fit_severity
from plotveil.sources.snapshot import repartition_for_parallelism
from plotveil.storage import drop_scratch_tables, ship_library


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`.

    Rows are scored independently, so null and duplicate ids have no effect. Null or empty text is
    scored like text with no in-vocabulary words. If there are no labels, no rows are dropped.
    """
    model = fit_severity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Null and blank texts form a single cluster. Null ids sort last, ties on id are broken by a
    hash, and exact duplicate rows are reduced to one.
    """
    ship_library(spark)
    return deduplicate_by_simhash(docs, SIMHASH)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages after their first occurrence and recompute `n_chars`.

    All documents are retained, even if their text becomes empty, and null text stays null.
    Documents are ordered by id, nulls last. Rows with the same id and text count as one document.
    """
    ship_library(spark)
    deduplicated_df = remove_repeats(docs, REPEAT_SEARCH)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents contaminated by an item from the benchmark in `sf_dir`.

    Rows are checked independently, so null and duplicate ids have no effect. Rows with null or
    empty text are retained.
    """
    return drop_leaks(docs, index_benchmark(table(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids`, `sequence_id` and `offset` in the sequence.

    Null or empty text yields one chunk containing only the end-of-document token. Rows with null
    ids and duplicate rows are also packed.
    """
    ship_library(spark)
    return pack_sequences(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeats),
    ("decontamination", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read back, so
    losing an executor only reruns that executor's tasks. Each intermediate output is deleted once
    the next one is written.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize_and_cleanup(
            stage(spark, repartition_for_parallelism(docs), sf_dir)
        )
        drop_scratch_tables(docs)
        docs = result_df
    return docs
