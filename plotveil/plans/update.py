"""Updates the collected corpus with newly downloaded dumps and writes a change log.

The *corpus* is all positives and eligible negatives, before sampling. Updates are not append-only:
a new duplicate text removes a stored comment, and a new post record can make one eligible.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.functions.ids import content_hash
from plotveil.operators import selection
from plotveil.operators.exact_duplicates import count_repeated_keys
from plotveil.operators.joins import flag_matching, lookup_join
from plotveil.operators.labels import with_label
from plotveil.plans.ingest import ingest
from plotveil.plans.run import Run
from plotveil.session import run_concurrently
from plotveil.sources import sinks
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.records import COMMENTS, POSTS
from plotveil.sources.typed import read_typed_records
from plotveil.storage import expand_glob, materialize, scratch_scope

UPDATE = "update"
CORPUS = "corpus"
CHANGES = "changes"


@dataclass(frozen=True)
class UpdateOptions:
    """Paths to the existing Parquet tables, the new dump directories and the allowlist file."""

    stored_comments: str
    stored_posts: str
    comments: str
    posts: str
    allowlist: str
    rules: selection.SelectionRules = selection.DEFAULT_RULES


@dataclass(frozen=True)
class CorpusUpdate:
    """The saved `corpus` (kept and added rows) and its `changes` (added and withdrawn rows).

    Both have all comment columns plus `change`.
    """

    corpus: DataFrame
    changes: DataFrame


def compute_corpus_changes(
    stored_comments: DataFrame,
    new_comments: DataFrame,
    stored_posts: DataFrame,
    new_posts: DataFrame,
    allowlist: DataFrame,
    rules: selection.SelectionRules = selection.DEFAULT_RULES,
) -> DataFrame:
    """Return the labelled comments in the previous or current corpus, with their `change` type.

    The sets of duplicate ids and clean posts only grow, so each is joined once, with a flag for
    previous membership. The comments need no more shuffles than when building a single corpus.
    """
    comments = stored_comments.selectExpr("*", "false AS is_new").unionByName(
        new_comments.selectExpr("*", "true AS is_new")
    )
    keyed = materialize(
        comments.select("id", content_hash("text").alias("text_key"), "is_new")
    )
    current = count_repeated_keys(keyed)
    previous = count_repeated_keys(keyed.filter("NOT is_new"))
    duplicate_ids = flag_matching(
        current.select("id"), previous, "id", "was_repeated", are_distinct=True
    )
    current, previous = (
        selection.select_clean_post_ids(posts, allowlist, rules).toDF("post_id")
        for posts in (stored_posts.unionByName(new_posts), stored_posts)
    )
    clean_post_ids = flag_matching(
        current, previous, "post_id", "was_clean", are_distinct=True
    )

    joined = lookup_join(
        selection.select_candidates(comments, allowlist, rules),
        materialize(clean_post_ids),
        "post_id",
    )
    joined = lookup_join(joined, materialize(duplicate_ids), "id", "left")
    is_eligible = F.isnull("was_repeated")
    was_eligible = F.expr("NOT is_new AND was_clean AND was_repeated IS NOT TRUE")
    change = (
        F.when(is_eligible & was_eligible, "kept")
        .when(is_eligible, "added")
        .otherwise("withdrawn")
    )
    return joined.filter(is_eligible | was_eligible).select(
        *schemas.COMMENT.names, change.alias("change")
    )


def update_corpus(run: Run, options: UpdateOptions) -> CorpusUpdate:
    """Atomically write the corpus and its change log as the run's `update` stage.

    Inputs and earlier runs' outputs are never modified, even if this run is interrupted.
    """
    spark = run.spark
    allowlist = read_allowlist(spark, options.allowlist)
    patterns = (
        options.stored_comments,
        options.stored_posts,
        options.comments,
        options.posts,
    )
    input_paths = [expand_glob(spark, pattern) for pattern in patterns]
    run.pin_options(UPDATE, options, list(chain(*input_paths)))
    stored_comment_paths, stored_post_paths, comment_dump_paths, post_dump_paths = (
        input_paths
    )

    def write(path: str) -> None:
        new_comments, new_posts = run_concurrently(
            spark,
            lambda: ingest(run, COMMENTS, comment_dump_paths).records,
            lambda: ingest(run, POSTS, post_dump_paths).records,
        )
        stored_comments = with_label(
            read_typed_records(spark, COMMENTS, stored_comment_paths)
        )
        stored_posts = read_typed_records(spark, POSTS, stored_post_paths)
        diff_df = materialize(
            compute_corpus_changes(
                stored_comments,
                new_comments,
                stored_posts,
                new_posts,
                allowlist,
                options.rules,
            )
        )
        sinks.parquet(diff_df.filter("change != 'withdrawn'")).save(f"{path}/{CORPUS}")
        sinks.parquet(diff_df.filter("change != 'kept'")).save(f"{path}/{CHANGES}")

    with scratch_scope(spark):
        stage_dir = run.stage(UPDATE, write)
    reader = spark.read.schema(f"{schemas.COMMENT.toDDL()}, change string")
    return CorpusUpdate(
        reader.parquet(f"{stage_dir}/{CORPUS}"),
        reader.parquet(f"{stage_dir}/{CHANGES}"),
    )
