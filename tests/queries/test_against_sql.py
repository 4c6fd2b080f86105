"""Check that every query with a SQL equivalent exactly matches the result of that SQL in DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from plotveil.queries import (
    activity,
    activity_sql,
    datasets,
    datasets_sql,
    formats,
    formats_sql,
    jobs,
    jobs_sql,
    markup,
    markup_sql,
    selection,
    selection_sql,
    similarity,
    similarity_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support.duck import assert_matches_sql

SQL_BY_QUERY = {
    jobs.job_duplicate_ids: jobs_sql.DUPLICATE_IDS,
    jobs.job_statistics: jobs_sql.MONTHLY_REPORTS,
    jobs.job_positives: jobs_sql.POSITIVES,
    jobs.job_negatives: jobs_sql.NEGATIVES,
    jobs.job_collect_all: jobs_sql.COLLECTION_SUMMARY,
    jobs.job_dataset: jobs_sql.DEFAULT_EXAMPLES,
    jobs.job_dataset_token_temporal: jobs_sql.TAGGED_TEMPORAL_EXAMPLES,
    jobs.job_dataset_deduplicated: jobs_sql.DEDUPLICATED_EXAMPLES,
    jobs.job_dumps_to_dataset: jobs_sql.EXAMPLES_FROM_DUMPS,
    jobs.job_update_corpus: jobs_sql.CORPUS_CHANGES,
    markup.spoiler_spans: markup_sql.SPANS,
    markup.label_spoilers: markup_sql.SPAN_MEASURES,
    markup.render_plain_text: markup_sql.PLAIN_TEXTS,
    markup.render_token_text: markup_sql.TAGGED_TEXTS,
    markup.token_labels: markup_sql.LABELLED_TOKENS,
    markup.tag_spoilers: markup_sql.TAGGED_HTML,
    markup.unwrap_tags: markup_sql.UNWRAPPED_HTML,
    markup.html_example_modes: markup_sql.HTML_IN_ALL_MODES,
    markup.notation_trend: markup_sql.NOTATIONS_BY_MONTH,
    markup.top_topics: markup_sql.TOP_TOPICS,
    markup.spoiler_terms: markup_sql.HIDDEN_TERMS,
    selection.dedup_exact: selection_sql.WITHOUT_DUPLICATE_TEXTS,
    selection.dedup_exact_keep_first: selection_sql.FIRST_OCCURRENCES,
    selection.clean_post_ids: selection_sql.CLEAN_POST_IDS,
    selection.negative_pool: selection_sql.NEGATIVE_POOL,
    selection.sampling_plan: selection_sql.SAMPLING_PLAN,
    selection.balanced_sample: selection_sql.BALANCED_SAMPLE,
    selection.balanced_sample_exact: selection_sql.EXACTLY_BALANCED_SAMPLE,
    selection.filter_funnel: selection_sql.FILTER_FUNNEL,
    selection.allowlist_review: selection_sql.ALLOWLIST_STATUS,
    selection.post_flag_spoiler_rates: selection_sql.POST_FLAG_RATES,
    selection.repeated_texts: selection_sql.DUPLICATE_TEXTS,
    selection.author_activity: selection_sql.AUTHOR_ACTIVITY,
    activity.monthly_counts: activity_sql.MONTHLY_COUNTS,
    activity.monthly_community_counts: activity_sql.COMMUNITY_ACTIVITY,
    activity.community_counts: activity_sql.COMMUNITY_COUNTS,
    activity.top_communities_per_month: activity_sql.TOP_COMMUNITIES,
    activity.top_community_set: activity_sql.LEADING_COMMUNITIES,
    activity.pivot_top_with_others: activity_sql.WIDE_REPORT_LINES,
    activity.community_ranking: activity_sql.RANKING,
    activity.community_ranking_for_month: activity_sql.RANKING_IN_JUNE_2018,
    activity.community_spoiler_trend: activity_sql.SPOILER_TREND,
    activity.thread_depths: activity_sql.THREAD_DEPTHS,
    activity.spoiler_reply_distance: activity_sql.REPLIES_TO_SPOILERS,
    similarity.vocabulary: similarity_sql.VOCABULARY,
    similarity.term_counts: similarity_sql.TERM_COUNTS,
    similarity.similar_pairs: similarity_sql.SIMILAR_PAIRS,
    similarity.pair_member_ids: similarity_sql.IDS_IN_PAIRS,
    similarity.near_dup_members: similarity_sql.LOOSELY_SIMILAR_COMMENTS,
    similarity.dedup_near: similarity_sql.DOCUMENTS_WITHOUT_NEAR_DUPLICATES,
    similarity.near_dup_clusters: similarity_sql.CLUSTERS,
    similarity.near_dup_threshold_sweep: similarity_sql.COSTS_BY_THRESHOLD,
    datasets.split_random: datasets_sql.RANDOM_SPLITS,
    datasets.split_temporal: datasets_sql.TEMPORAL_SPLITS,
    datasets.order_chronological: datasets_sql.CHRONOLOGICAL_ORDER,
    datasets.label_drift: datasets_sql.LABEL_DRIFT,
    datasets.class_profile: datasets_sql.CLASS_PROFILE,
    datasets.split_balance: datasets_sql.SPLIT_BALANCE,
    streams.incremental_ingest: streams_sql.INGESTED_RECORDS,
    streams.stream_monthly_counts: streams_sql.MONTHLY_COUNTS,
    streams.stream_top_communities: streams_sql.TOP_COMMUNITIES,
    streams.stream_spoiler_bursts: streams_sql.SLIDING_WEEKS,
    streams.stream_positives: streams_sql.DISTINCT_POSITIVES,
    streams.stream_comment_post_join: streams_sql.SPOILER_DELAYS,
    streams.stream_dedup_exact: streams_sql.UNIQUE_COMMENTS,
    streams.stream_near_duplicates: streams_sql.NEIGHBOUR_COUNTS,
    formats.scan_comments: formats_sql.COMMENTS_BY_FILE,
    formats.scan_posts: formats_sql.POSTS_BY_FILE,
    formats.scan_allowlist: formats_sql.LISTED_COMMUNITIES,
    formats.union_inputs: formats_sql.MERGED_EXPORTS,
    formats.scan_exported: formats_sql.EXPORTS_WITHOUT_ROLE,
    formats.sink_jsonl: formats_sql.COMMENTS_WITH_LABEL,
    formats.sink_csv: formats_sql.MONTHLY_TOTALS,
    formats.sink_wide_csv: formats_sql.LEADER_COUNTS,
    formats.sink_splits: formats_sql.SPLIT_EXAMPLES,
    steps.normalize_comments: steps_sql.COMMENTS_BY_LINE,
    steps.normalize_posts: steps_sql.POSTS_BY_LINE,
    steps.decode_ids: steps_sql.DECODED_IDS,
    steps.parent_links: steps_sql.PARENT_LINKS,
    steps.strip_nul: steps_sql.TEXTS_WITHOUT_NUL,
    steps.json_fields: steps_sql.OPTIONAL_POST_FIELDS,
    steps.parse_timestamps: steps_sql.CREATION_INSTANTS,
    steps.text_fingerprint: steps_sql.FINGERPRINTS,
    steps.month_bucket: steps_sql.MONTHS,
    steps.tokenize: steps_sql.TOKENS,
    steps.duplicate_ids: steps_sql.DUPLICATE_IDS,
    steps.filter_label: steps_sql.POSITIVES,
    steps.filter_allowlist: steps_sql.IN_ALLOWLISTED_COMMUNITIES,
    steps.filter_bots: steps_sql.WITHOUT_BOTS,
    steps.filter_link_only: steps_sql.WITHOUT_BARE_LINKS,
    steps.filter_undistinguished: steps_sql.UNDISTINGUISHED,
    steps.filter_min_score: steps_sql.WITH_MIN_SCORE,
    steps.filter_tombstones: steps_sql.WITHOUT_TOMBSTONES,
    steps.filter_month: steps_sql.IN_JUNE_2018,
    steps.filter_nonempty_tokens: steps_sql.WITH_TOKENS,
    steps.filter_post_flags: steps_sql.UNFLAGGED_POSTS,
    steps.filter_title_keyword: steps_sql.POSTS_WITHOUT_WARNING,
    steps.join_clean_posts: steps_sql.UNDER_CLEAN_POSTS,
    steps.project_examples: steps_sql.UNRENDERED_EXAMPLES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def compare(query, snapshot_dir):
        return assert_matches_sql(
            query(spark, snapshot_dir), SQL_BY_QUERY[query], snapshot_dir
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["query"], params["snapshot"]) for params in selected_params]
    if "TEST_DATA_DIR" not in os.environ:
        cases = [
            (query, snapshot)
            for query, snapshot in cases
            if snapshot != "sample_snapshot"
        ]
    thread_pool = ThreadPoolExecutor(4)
    yield {
        (query, snapshot): thread_pool.submit(
            compare, query, request.getfixturevalue(snapshot)
        )
        for query, snapshot in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "snapshot", ["sample_snapshot", "odd_snapshot", "empty_snapshot"]
)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, snapshot):
    request.getfixturevalue(snapshot)
    n_rows = comparisons[query, snapshot].result()
    assert n_rows > 0 or snapshot == "empty_snapshot"
