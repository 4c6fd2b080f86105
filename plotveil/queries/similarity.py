"""Term count, MinHash and near-duplicate queries over the exported comments."""

from pyspark.sql import DataFrame, SparkSession

from plotveil.functions.text import has_tokens
from plotveil.operators import near_duplicates, terms
from plotveil.operators.joins import drop_matching
from plotveil.operators.similarity import minhash
from plotveil.operators.similarity.token_sets import Corpus
from plotveil.reports import datasets
from plotveil.sources.snapshot import Snapshot

_LOOSE_DISTANCE = 0.95
_SWEEP_PERCENTS = (5, 10, 20, 30)


def _load_exports(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).exports(spread=True)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent terms, indexed by descending frequency."""
    return terms.fit_vocabulary(_load_exports(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's sparse term counts over the `vocabulary`."""
    comments = _load_exports(spark, folder)
    return terms.count_terms(comments, terms.fit_vocabulary(comments))


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10-value MinHash signature for each distinct comment with at least one token."""
    comments = (
        _load_exports(spark, folder)
        .filter(has_tokens("text"))
        .select("id", "text")
        .distinct()
    )
    return comments.withColumn("signature", minhash.minhash_signature("text"))


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all comment pairs whose token sets have a Jaccard distance below 0.1."""
    return near_duplicates.find_similar_pairs(Corpus.of(_load_exports(spark, folder)))


def similar_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find comment pairs with a Jaccard distance below 0.3 using MinHash; may miss a few."""
    return near_duplicates.find_approximate_similar_pairs(
        Corpus.of(_load_exports(spark, folder))
    )


def pair_member_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids that appear in `similar_pairs` without enumerating the pairs."""
    return near_duplicates.find_near_duplicate_ids(
        Corpus.of(_load_exports(spark, folder))
    )


def near_dup_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments with a Jaccard similarity above 0.05 to another comment."""
    comments = _load_exports(spark, folder).select("id", "text")
    return near_duplicates.keep_near_duplicates(comments, _LOOSE_DISTANCE)


def dedup_near(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long documents that have no near-duplicate, with their distinct token counts."""
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.of(snapshot.table("documents", spread=True), id_column="doc_id")
    ids = snapshot.table("documents").selectExpr("doc_id AS id")
    retained_ids = drop_matching(
        ids, near_duplicates.find_near_duplicate_ids(corpus), "id"
    )
    token_counts = retained_ids.join(
        corpus.rows.selectExpr("id", "size(tokens) AS n_terms"), "id", "left"
    )
    return token_counts.selectExpr("id AS doc_id", "zeroifnull(n_terms) AS n_terms")


def near_dup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components of the similarity graph."""
    return near_duplicates.cluster_near_duplicates(
        Corpus.of(_load_exports(spark, folder))
    )


def near_dup_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report data lost to near-duplicate removal at distance thresholds of 5, 10, 20 and 30%."""
    return datasets.near_duplicate_costs(_load_exports(spark, folder), _SWEEP_PERCENTS)
