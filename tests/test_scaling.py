"""Scalability tests: scan pruning, shuffle size and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plotveil import storage
from plotveil.operators import graphs, joins, near_duplicates
from plotveil.operators.similarity import buckets, prefix_filter, screen, search
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.similarity.token_sets import Corpus
from plotveil.plans.collect import NEGATIVES, POSITIVES, CollectOptions, collect
from plotveil.plans.run import Run
from plotveil.queries import activity, datasets, markup, selection, steps
from plotveil.streaming.duplicates import NearDuplicates
from tests.support.forum import (
    make_comment,
    make_comment_line,
    ids,
    parse_utc_timestamp,
    make_post,
    to_sorted_tuples,
    write_forum,
    write_lines,
    write_snapshot,
)


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def stored(monkeypatch):
    """Record the `plan`, `path` and `n_rows` of each scratch table written during the test."""
    tables, original_store = [], storage._store

    def store_spy(df, path):
        table = original_store(df, path)
        plan = df._jdf.queryExecution().executedPlan().toString()
        tables.append(SimpleNamespace(plan=plan, path=path, n_rows=table.count()))
        return table

    monkeypatch.setattr(storage, "_store", store_spy)
    return tables


def _get_shuffled_columns(plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize(
    "query",
    [
        activity.top_communities_per_month,
        activity.community_spoiler_trend,
        selection.sampling_plan,
        selection.filter_funnel,
        selection.repeated_texts,
        selection.author_activity,
    ],
)
def test_reports_run_in_jvm_without_shuffling_text(spark, odd_snapshot, explain, query):
    plan = explain(query(spark, odd_snapshot))
    assert "subreddit" in _get_shuffled_columns(
        plan
    ) and "text" not in _get_shuffled_columns(plan)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|permalink", plan)


def test_allowlist_filters_comments_before_shuffle(spark, tmp_path, configure, capsys):
    rows = [make_comment(n, f"pair {n // 2}") for n in range(40_000)] + [
        make_comment(-1)
    ]
    rows += [
        make_comment(-2, "copied"),
        make_comment(-3, "copied", subreddit="unlisted"),
    ]
    snapshot = write_snapshot(
        tmp_path,
        forum_comments=rows,
        forum_posts=[make_post(n) for n in range(40_000)],
        allowlist=[{"line_no": 1, "line": "books"}],
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    pool_df = selection.negative_pool(spark, snapshot)
    pool_df.explain()
    # The nodes printed before the first FileScan form the path from the root to the comments scan.
    plan_prefix = capsys.readouterr().out.partition("FileScan")[0]
    nodes = re.findall(r"(Exchange|Broadcast)\w* \S*?[(\[](\w+)#", plan_prefix)
    assert nodes == [
        ("Exchange", "post_id"),
        ("Exchange", "id"),
        ("Broadcast", "subreddit"),
    ]
    assert ids(pool_df) == [-1]


@pytest.mark.parametrize(
    "query", [datasets.order_chronological, datasets.order_shuffled]
)
def test_only_heavily_duplicated_rows_use_fixed_partition_count(
    spark, odd_snapshot, stored, query
):
    query(spark, odd_snapshot)
    plan = stored[0].plan
    assert plan.count("REPARTITION_BY_NUM") == 1
    child_plan = plan.partition("REPARTITION_BY_NUM")[2].partition("Exchange")[0]
    assert re.search(r"Filter \(_times#\w+ > 100000\)", child_plan)


def test_span_extraction_does_not_shuffle(spark, odd_snapshot, explain):
    plan = explain(markup.spoiler_spans(spark, odd_snapshot))
    assert (
        "Exchange" not in plan and "ReadSchema: struct<id:bigint,text:string>" in plan
    )


def test_month_filter_is_pushed_down_to_scan(spark, odd_snapshot, explain):
    plan = explain(steps.filter_month(spark, odd_snapshot))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created.*LessThan\(created", plan
    )


def test_monthly_export_prunes_partitions_but_deduplicates_across_months(
    spark, tmp_path, stored
):
    inputs = write_forum(tmp_path)
    january_ts = int(parse_utc_timestamp("2019-01-01").timestamp())
    duplicate = make_comment_line(60, body="**So** >!end 1!<", created_utc=january_ts)
    write_lines(
        tmp_path / "comments/RC_2019-01",
        [duplicate, make_comment_line(61, body=">!late!<")],
    )
    options = CollectOptions(*inputs, (POSITIVES, NEGATIVES), export_month="2018-06")
    collection = collect(Run.temporary(spark), options)
    assert ids(collection.exported(POSITIVES)) == [*range(2, 11), 61]
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 2018-06", stored[0].plan)
    records_path = collection.run.path("comments/records")
    assert storage.list_names(spark, records_path) == [
        "month=2018-06",
        "month=2018-07",
        "month=2019-01",
    ]
    assert ids(spark.read.parquet(f"{records_path}/month=2019-01")) == [60]


def test_dump_lines_are_parsed_once_when_filtered(spark, odd_snapshot, explain):
    plan = explain(
        steps.normalize_comments(spark, odd_snapshot).filter("score > 3 AND id > 1")
    )
    assert plan.count("from_json(StructField(objects,ArrayType(StructType") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, odd_snapshot, explain):
    plan = explain(activity.top_communities_per_month(spark, odd_snapshot))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize("join", [joins.keep_matching, joins.drop_matching])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, explain, join
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    keys_df = spark.range(0, 90_000, 2).toDF("key")
    totals_df = join(df, keys_df, "key").groupBy("key").agg(F.sum("id"))
    totals_df.collect()
    assert "SortMergeJoin(skew=true)" in explain(totals_df)


def test_templated_texts_need_few_comparisons_per_row(spark, monkeypatch):
    candidate_counts = []
    original_verify = search.verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(search, "verify", verify_spy)
    # With 58 shared tokens, a pair is a near duplicate if it has at most 6 unshared tokens in total.
    template = "transform(sequence(1, 58), n -> 'form' || n)"
    unique_tokens = "transform(sequence(0, id % 6), n -> id || '-' || n)"
    df = spark.range(6000).selectExpr(
        "id", f"concat_ws(' ', {template}, {unique_tokens}) AS text"
    )
    assert near_duplicates.find_near_duplicate_ids(Corpus.of(df)).count() == 5000
    assert sum(candidate_counts) < 6000 * 100


def _generate_near_duplicates(spark, size):
    """Generate texts that differ in one of 61 tokens, so every pair is a near duplicate."""
    template = "transform(sequence(1, 60), n -> 'form' || n)"
    return spark.range(size).selectExpr("id", f"concat_ws(' ', {template}, id) AS text")


def _generate_unrelated_texts(spark, size, n_tokens):
    """Generate texts with tokens sampled from a Zipf-like distribution."""
    token_expr = "int(pow(100000, pmod(xxhash64(id, n), 100000) / 100000))"
    text_expr = f"concat_ws(' ', transform(sequence(1, {n_tokens}), n -> {token_expr}))"
    return spark.range(-size, 0).selectExpr("id", f"{text_expr} AS text")


def test_screen_rejects_long_texts_sharing_only_frequent_tokens(spark):
    texts_df = _generate_unrelated_texts(spark, 2000, 2000)
    duplicates_df = texts_df.filter("id % 100 = 0").selectExpr(
        "explode(sequence(100, 140)) AS id", "text"
    )
    corpus = Corpus.of(
        texts_df.union(duplicates_df).union(_generate_near_duplicates(spark, 5))
    )
    assert ids(screen.filter_candidates(corpus, JaccardThreshold(0.1)).rows) == list(
        range(5)
    )


def test_verifying_cluster_candidates_does_not_shuffle_other_texts(spark, monkeypatch):
    token_set_counts = []
    original_verify = search.verify

    def verify_spy(candidates, token_sets, threshold):
        token_set_counts.append(token_sets.count())
        return original_verify(candidates, token_sets, threshold)

    monkeypatch.setattr(search, "verify", verify_spy)
    tokens = "transform(sequence(1, 40), n -> (id DIV 2) || '-' || n)"
    paired_df = spark.range(2000, 4000).selectExpr(
        "id", f"concat_ws(' ', {tokens}, id) AS text"
    )
    corpus = Corpus.of(paired_df.union(_generate_near_duplicates(spark, 1500)))
    assert ids(near_duplicates.find_near_duplicate_ids(corpus)) == [
        *range(1500),
        *range(2000, 4000),
    ]
    assert set(token_set_counts[:-1]) == {1500} and token_set_counts[-1] == 3500


def test_neighbour_count_storage_scales_linearly_with_cluster_size(
    spark, stored, monkeypatch
):
    # Force the large-corpus code path for both sizes.
    monkeypatch.setattr(buckets, "SMALL_WORK", 0)
    monkeypatch.setattr(prefix_filter, "POSTING_COST", 1)
    rows_written = []
    for size in (150, 600):
        counts_df = near_duplicates.count_neighbours_by_threshold(
            Corpus.of(_generate_near_duplicates(spark, size)), (2, 5)
        )
        assert to_sorted_tuples(counts_df) == [
            (doc_id, 5, size - 1) for doc_id in range(size)
        ]
        rows_written.append(sum(table.n_rows for table in stored) - sum(rows_written))
    assert rows_written[1] < 4.1 * rows_written[0]


def test_stream_does_not_materialize_near_duplicate_pairs(spark, stored, tmp_path):
    df = _generate_near_duplicates(spark, 400)
    job = NearDuplicates(spark, f"{tmp_path}/job")
    df.write.parquet(f"{tmp_path}/landing")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/landing")
    job.start(stream_df).awaitTermination()
    assert to_sorted_tuples(job.result()) == [
        (doc_id, 399, int(doc_id == 0)) for doc_id in range(400)
    ]
    n_log_rows = spark.read.parquet(job.log.folder, recursiveFileLookup=True).count()
    assert max(n_log_rows, *(table.n_rows for table in stored)) < 400 * 20


def test_loose_threshold_resolves_most_texts_without_postings(spark, monkeypatch):
    posting_counts = []
    original_measure = search.Buckets.measure

    def measure_spy(postings, threshold):
        posting_counts.append(postings.count())
        return original_measure(postings, threshold)

    monkeypatch.setattr(search.Buckets, "measure", measure_spy)
    # Sample 20 tokens per text from a Zipf-like distribution.
    tokens = "transform(sequence(1, 20), n -> int(pow(5000, pmod(xxhash64(id, n), 1000) / 1000)))"
    df = spark.range(3000).selectExpr("id", f"concat_ws(' ', {tokens}) AS text")
    assert near_duplicates.find_near_duplicate_ids(Corpus.of(df), 0.95).count() == 3000
    assert sum(posting_counts) < 3000


def test_loose_threshold_prunes_near_misses_without_shuffling_pairs(
    spark, stored, monkeypatch
):
    candidate_counts = []
    original_verify = search.verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(search, "verify", verify_spy)
    # Each text encodes 12 points on a line modulo 31. Two lines share at most one point, which just
    # misses the threshold. Only the last, shorter text matches any others: the 31 lines through its
    # first point.
    points = "transform(sequence(0, 11), x -> x || '-' || (id DIV 31 * x + id) % 31)"
    text_expr = f"if(id < 961, concat_ws(' ', {points}), '0-0 end')"
    df = spark.range(962).selectExpr("id", f"{text_expr} AS text")
    assert ids(near_duplicates.find_near_duplicate_ids(Corpus.of(df), 0.95)) == list(
        range(0, 962, 31)
    )
    assert sum(candidate_counts) + sum(table.n_rows for table in stored) < 962 * 4


def test_connected_components_drops_intermediate_tables(spark, stored):
    cycle_df = spark.range(64).selectExpr("id * 27 % 64", "(id + 1) * 27 % 64")
    assert to_sorted_tuples(graphs.connected_components(cycle_df)) == [
        (node_id, 0) for node_id in range(64)
    ]
    assert (
        [storage.exists(spark, table.path) for table in stored].count(True)
        == 1
        < len(stored)
    )
