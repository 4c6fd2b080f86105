"""Queries that run each operator with production settings on a folder of Parquet tables.

Every query takes `(spark, folder)` and reads some of these tables, each stored as `NAME.parquet`:

    documents   doc_id, text            pages       page_id, url, html
    labels      doc_id, quality, toxic  embeddings  vec_id, embedding, label
    benchmark   item_id, text
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil.llm import clustering
from plotveil.llm.codebooks import (
    PivotedVectors,
    QuantiserConfig,
    compress,
    train_codebooks,
)
from plotveil.llm.decontamination import find_leaks, index_benchmark
from plotveil.llm.extraction.main_text import extract_main_text, fit_extractor
from plotveil.llm.frames import create_local_df, to_utf8_bytes
from plotveil.llm.language_model.scoring import score_texts
from plotveil.llm.language_model.training import SamplerConfig, fit_language_model
from plotveil.llm.lloyd import digest
from plotveil.llm.neighbours import Vectors, fit_hashing, find_nearest_neighbours
from plotveil.llm.packing import pack_sequences
from plotveil.llm.quality import fit_quality, score_quality
from plotveil.llm.repeats.candidates import RepeatSearch
from plotveil.llm.repeats.removal import split_out_repeats
from plotveil.llm.simhash import SimHash, find_near_duplicate_groups
from plotveil.llm.tokens import tokenize_into_pieces
from plotveil.llm.toxicity import fit_severity, score_severity
from plotveil.llm.url_filter import ALLOW, BLOCK, apply_url_rules, extract_page_aliases
from plotveil.llm.warc.archive import read_archive, write_archive
from plotveil.operators.joins import lookup_join
from plotveil.sources.snapshot import repartition_for_parallelism
from plotveil.storage import materialize, new_scratch_path, ship_library

SIMHASH = SimHash(shingle_words=3, radius=2)
SEQUENCE_LENGTH = 1024
END_OF_TEXT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
REPEAT_SEARCH = RepeatSearch(min_length=100)
N_NEIGHBOURS = 20
N_NEAREST_NEIGHBOURS = 20
CLUSTER_ENCODING = clustering.EncodingConfig(dimensions=64, scale=256)
N_CLUSTERS = 40
CLUSTER_SEED = 2
CLUSTER_ROUNDS = 5
SAMPLER = SamplerConfig(learns_contexts=True)
QUANTISER = QuantiserConfig(n_parts=4, n_entries=256, scale=1024)
CODEBOOK_ROUNDS = 4
# Each rule is (action, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder`, after shipping this library to the executors."""
    ship_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(
        table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(fold: int = 1, n_folds: int = 3) -> Column:
    """Return whether `doc_id` hashes to the fold held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, training on labels not `held_out`."""
    labels = table(spark, folder, "labels").filter(~_is_held_out())
    model = fit_quality(table(spark, folder, "documents"), labels)
    return score_quality(_load_documents(spark, folder), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "margin",
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity and whether it is rejected as `toxic`."""
    model = fit_severity(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )
    return score_severity(_load_documents(spark, folder), model).select(
        "doc_id", "toxic", "severity"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, folder), SIMHASH)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run `tokenize_into_pieces` with production settings.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        documents, tokenizer_path, END_OF_TEXT_ID, SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = build_training_pieces(_load_documents(spark, folder))
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with a model trained on the pages' markup."""
    pages = table(spark, folder, "pages")
    extracted = extract_main_text(
        repartition_for_parallelism(pages), fit_extractor(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of what remains."""
    deduplicated = split_out_repeats(_load_documents(spark, folder), REPEAT_SEARCH)
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    embeddings = table(spark, folder, "embeddings")
    vectors = Vectors.of(embeddings)
    queries = Vectors.of(embeddings.filter(F.col("vec_id") % N_NEAREST_NEIGHBOURS == 0))
    hashing = fit_hashing(vectors, N_NEIGHBOURS, n_queries=queries.count)
    neighbours = find_nearest_neighbours(vectors, queries, hashing, N_NEIGHBOURS)
    return neighbours.withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each page's record."""
    archive_path = new_scratch_path(spark, "archive")
    write_archive(table(spark, folder, "pages"), archive_path)
    records = read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document is `contaminated`, with its highest-scoring benchmark leak."""
    index = index_benchmark(table(spark, folder, "benchmark"))
    scored_leaks = F.transform(
        "leaks", lambda leak: F.struct(leak["score"], leak.alias("leak"))
    )
    return (
        find_leaks(_load_documents(spark, folder), index)
        .withColumn("plainest", F.array_max(scored_leaks)["leak"])
        .withColumn("n_items", F.size("leaks"))
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "n_items", "plainest.*")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, directly or through a URL alias."""
    pages = table(spark, folder, "pages")
    rules = create_local_df(spark, URL_RULES, "action string, host string, path string")
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_page_aliases(pages)
    ).drop("url")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to one of 40 clusters, with the inertia and a digest of the centroid."""
    embeddings = repartition_for_parallelism(table(spark, folder, "embeddings"))
    vectors = clustering.EncodedVectors.of(embeddings, CLUSTER_ENCODING)
    centroids = clustering.init_centroids(vectors, N_CLUSTERS, CLUSTER_SEED)
    centroids = clustering.refine_centroids(vectors, centroids, CLUSTER_ROUNDS)
    assignments = clustering.assign_clusters(vectors, centroids)
    cluster_stats = F.broadcast(clustering.describe_clusters(assignments, centroids))
    return assignments.join(cluster_stats, "cluster").selectExpr(
        "id AS vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on those not `held_out`."""
    documents = _load_documents(spark, folder)
    held_out = _is_held_out(fold=2, n_folds=7)
    model = fit_language_model(documents.filter(~held_out), SAMPLER)
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 4-byte code and error, its label's total error and a codebook digest."""
    embeddings = table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    vectors = PivotedVectors.of(repartition_for_parallelism(embeddings), QUANTISER)
    codebooks = train_codebooks(vectors, CODEBOOK_ROUNDS)
    encoded = materialize(compress(vectors, codebooks).drop("embedding"))
    # Wrap the label in a struct to make the join null-safe.
    encoded = encoded.withColumn("label", F.struct("label"))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest(codebooks)).alias("codebooks_sha256"),
    )
