"""Check that streaming jobs are correct after every batch, including late data and restarts."""

import json
import lzma
import os
import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from plotveil import schemas
from plotveil.sources.dumps import stream_dump_files, stream_dump_lines
from plotveil.sources.records import COMMENTS
from plotveil.streaming.counts import MonthlyCounts, SpoilerBursts, TopCommunities
from plotveil.streaming.duplicates import NearDuplicates, UniqueComments
from plotveil.streaming.ingest import IncrementalIngest
from plotveil.streaming.job import BatchLog, CompactedTable, await_queries
from plotveil.streaming.selection import PositivesExport, SpoilerDelays
from tests.support import brute_force
from tests.support.forum import (
    make_comment,
    make_comment_line,
    ids,
    parse_utc_timestamp,
    make_post,
    table,
    to_sorted_tuples,
    write_lines,
)


class StreamSource:
    """A Parquet landing directory and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, *rows):
        batch_df = table(self.stream.sparkSession, rows, self.stream.schema)
        batch_df.coalesce(1).write.mode("append").parquet(self.folder)
        return self.stream


@pytest.fixture
def landing(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamSource(spark, tmp_path / "landing", schemas.COMMENT)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def _positive_comment(comment_id, text=None, **overrides):
    return make_comment(comment_id, text, contains_spoiler=True, **overrides)


def _run(job, *streams):
    await_queries(job.start(*streams))
    return job.result()


def _simulate_crash(job, *streams, after_commit=True):
    """Fail a micro-batch after its tables are written, but before Spark marks it as committed."""
    original_commit = BatchLog.commit

    def failing_commit(log, batch_id, write):
        def write_and_fail(path):
            write(path)
            raise InterruptedError

        original_commit(log, batch_id, write if after_commit else write_and_fail)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchLog, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            await_queries(job.start(*streams))


def test_each_dump_is_ingested_exactly_once_regardless_of_file_age(
    spark, tmp_path, folder
):
    job = IncrementalIngest(spark, folder, COMMENTS)
    write_lines(
        tmp_path / "dumps/RC_2", [make_comment_line(1), make_comment_line(1), "cut off"]
    )
    file_stream = stream_dump_files(spark, f"{tmp_path}/dumps")
    _simulate_crash(job, file_stream)
    assert ids(_run(job, file_stream)) == ids(_run(job, file_stream)) == [1, 1]
    os.utime(write_lines(tmp_path / "dumps/RC_1", [make_comment_line(2)]), (1e9, 1e9))
    assert to_sorted_tuples(_run(job, file_stream), "file_name", "id") == [
        ("RC_1", 2),
        ("RC_2", 1),
        ("RC_2", 1),
    ]
    assert to_sorted_tuples(job.rejects()) == [("RC_2", "cut off", "invalid_json")]


def test_dumps_are_deduplicated_by_name_across_directories(spark, tmp_path, folder):
    def write_and_ingest(**files):
        for path, comment_id in files.items():
            write_lines(tmp_path / "dumps" / path, [make_comment_line(comment_id)])
        file_stream = stream_dump_files(spark, f"{tmp_path}/dumps")
        return to_sorted_tuples(
            _run(IncrementalIngest(spark, folder, COMMENTS), file_stream),
            "file_name",
            "id",
        )

    initial_rows = write_and_ingest(
        **{"RC_1": 1, "again/RC_1": 1, "file_name=RC_2/part-0": 2}
    )
    assert initial_rows == [("RC_1", 1), ("RC_2", 2)]
    duplicates = {"retry/RC_1": 1, "retry/file_name=RC_2/part-0": 2}
    new_parts = {"file_name=RC_2/part-1": 3, "file_name=RC_3/part-0": 4}
    assert write_and_ingest(**duplicates, **new_parts) == [
        *initial_rows,
        ("RC_2", 3),
        ("RC_3", 4),
    ]


def test_new_dump_is_read_once_and_duplicate_is_not_read(spark, tmp_path, folder):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    lines = [
        make_comment_line(comment_id, body="word " * 200)
        for comment_id in range(1, 2001)
    ]
    dump_path, _ = (
        write_lines(tmp_path / "dumps" / subdir / "RC_1", lines)
        for subdir in ("a", "b")
    )
    file_stream = stream_dump_files(spark, f"{tmp_path}/dumps")
    bytes_before = get_bytes_read()
    result_df = _run(IncrementalIngest(spark, folder, COMMENTS), file_stream)
    assert 1 <= (get_bytes_read() - bytes_before) / os.path.getsize(dump_path) < 1.2
    assert result_df.count() == len(lines)


def test_glob_characters_in_dump_paths_are_treated_literally(spark, tmp_path, folder):
    paths = ["a/RC_*", "a/RC_?", "a/RC_1", "try [2]/RC_{3,4} 50%+#"]
    for comment_id, path in enumerate(paths, 1):
        write_lines(tmp_path / "dumps" / path, [make_comment_line(comment_id)])
    file_stream = stream_dump_files(spark, f"{tmp_path}/dumps")
    actual = to_sorted_tuples(
        _run(IncrementalIngest(spark, folder, COMMENTS), file_stream), "id", "file_name"
    )
    assert actual == list(enumerate(map(os.path.basename, paths), 1))


def test_late_dump_with_unsupported_compression_fails_line_stream(
    spark, tmp_path, folder
):
    write_lines(tmp_path / "dumps/RC_1", [make_comment_line(1)])
    writer = stream_dump_lines(spark, f"{tmp_path}/dumps").writeStream.trigger(
        availableNow=True
    )
    (tmp_path / "dumps/RC_2.xz").write_bytes(
        lzma.compress(make_comment_line(2).encode())
    )
    with pytest.raises(StreamingQueryException, match="unpack these dumps.*RC_2.xz"):
        await_queries(writer.format("noop").start(checkpointLocation=folder))


def test_late_dump_with_unsupported_compression_is_rejected_before_commit(
    spark, tmp_path, folder
):
    job = IncrementalIngest(spark, folder, COMMENTS)
    write_lines(tmp_path / "dumps/RC_1", [make_comment_line(1)])
    file_stream = stream_dump_files(spark, f"{tmp_path}/dumps")
    compressed_path = tmp_path / "dumps/RC_2.xz"
    compressed_path.write_bytes(lzma.compress(make_comment_line(2).encode()))
    with pytest.raises(StreamingQueryException, match="unpack these dumps.*RC_2.xz"):
        _run(job, file_stream)
    assert job.result().isEmpty() and job.rejects().isEmpty()

    compressed_path.unlink()
    write_lines(tmp_path / "dumps/RC_2", [make_comment_line(2)])
    assert ids(_run(job, file_stream)) == [1, 2]


@pytest.mark.parametrize("after_commit", [True, False])
def test_counts_recover_from_crash_and_include_late_rows(
    spark, landing, folder, after_commit
):
    job = MonthlyCounts(spark, folder)
    stream = landing.deliver(
        _positive_comment(1), make_comment(2, created=parse_utc_timestamp("2019-06-01"))
    )
    _simulate_crash(job, stream, after_commit=after_commit)
    assert job.result().count() == (2 if after_commit else 0)
    counts_df = _run(job, landing.deliver(make_comment(3)))
    assert to_sorted_tuples(counts_df) == [("2018-06", 2, 1), ("2019-06", 1, 0)]


def test_running_job_results_are_readable_from_another_instance(spark, landing, folder):
    query = MonthlyCounts(spark, folder).start(
        landing.stream, interval="100 milliseconds"
    )
    try:
        for number in (1, 2):
            landing.deliver(make_comment(number))
            # The first call can return based on a file listing taken just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert to_sorted_tuples(MonthlyCounts(spark, folder).result()) == [
                ("2018-06", number, 0)
            ]
    finally:
        query.stop()


def test_late_comment_can_promote_unranked_community(spark, landing, folder):
    job = TopCommunities(spark, folder)
    positives = [
        _positive_comment(comment_id, subreddit=name)
        for comment_id, name in enumerate("abcdef")
    ]
    ranking_df = _run(job, landing.deliver(*positives))
    assert to_sorted_tuples(ranking_df, "rank", "subreddit") == list(
        enumerate("abcde", 1)
    )
    ranking_df = _run(
        job,
        landing.deliver(
            positives[1], positives[1], _positive_comment(9, subreddit="f")
        ),
    )
    assert to_sorted_tuples(ranking_df, "rank", "subreddit") == list(
        enumerate("fabcd", 1)
    )


def test_weekly_window_appears_on_first_positive_and_counts_earlier_comments(
    spark, landing, folder
):
    job = SpoilerBursts(spark, folder)
    assert _run(
        job, landing.deliver(make_comment(1, created=parse_utc_timestamp("2018-06-20")))
    ).isEmpty()
    windows = to_sorted_tuples(
        _run(job, landing.deliver(_positive_comment(2))), "window_start", "n_comments"
    )
    assert [(start.day, n) for start, n in windows] == [
        (d, 1 + (d >= 14)) for d in range(9, 16)
    ]


def test_positives_export_deduplicates_redeliveries_but_keeps_edits(
    spark, landing, folder
):
    allowlist_df = table(spark, [("books",)], "subreddit string")
    job = PositivesExport(
        spark, folder, table(spark, [make_post(1)], schemas.POST), allowlist_df
    )
    assert job.result().isEmpty()
    _simulate_crash(
        job,
        landing.deliver(
            _positive_comment(1, "a"), _positive_comment(2, post_id=9), make_comment(3)
        ),
    )
    export_df = _run(
        job,
        landing.deliver(_positive_comment(1, "a", score=6), _positive_comment(1, "b")),
    )
    assert to_sorted_tuples(export_df, "id", "text") == [(1, "a"), (1, "b")]


def test_comments_and_posts_join_regardless_of_arrival_order(
    spark, landing, folder, tmp_path
):
    job = SpoilerDelays(spark, folder)
    post_source = StreamSource(spark, tmp_path / "posts", schemas.POST)
    assert _run(
        job, landing.deliver(_positive_comment(10)), post_source.deliver(make_post(2))
    ).isEmpty()
    for _ in range(2):
        delays_df = _run(
            job,
            landing.deliver(_positive_comment(20, post_id=2)),
            post_source.deliver(make_post(1)),
        )
        assert to_sorted_tuples(delays_df) == [(10, 1, 86_400), (20, 2, 86_400)]


def test_late_duplicate_retracts_comment_but_replayed_batch_does_not(
    spark, landing, folder
):
    job = UniqueComments(spark, folder)
    _simulate_crash(job, landing.deliver(make_comment(1, "a"), make_comment(2, "b")))
    assert ids(_run(job, landing.stream)) == [1, 2]
    assert ids(
        _run(job, landing.deliver(make_comment(3, "a"), make_comment(4, "c")))
    ) == [2, 4]
    assert ids(_run(job, landing.deliver(make_comment(1, "edited")))) == [2, 4]


def test_late_near_duplicate_updates_earlier_results(spark, landing, folder):
    job = NearDuplicates(spark, folder)
    base_text = " ".join(f"w{number}" for number in range(30))
    initial_rows = [
        make_comment(5, f"{base_text} x"),
        make_comment(6, f"{base_text} y"),
        make_comment(7, "a"),
    ]
    _simulate_crash(job, landing.deliver(*initial_rows))
    result_df = _run(
        job,
        landing.deliver(
            make_comment(1, base_text), make_comment(8, "A"), make_comment(7, "a")
        ),
    )
    assert to_sorted_tuples(result_df) == [
        (1, 2, 5),
        (5, 1, 1),
        (6, 1, 1),
        (7, 1, 8),
        (8, 1, 7),
    ]


def test_neighbour_counts_stay_exact_as_duplicates_and_edits_arrive(
    spark, landing, folder
):
    rng = random.Random(0)
    job = NearDuplicates(spark, folder, max_distance=0.1)
    rows = []
    for _ in range(3):
        starts = [rng.randrange(150) for _ in range(50)]
        texts = [
            " ".join(f"w{n}" for n in range(start, start + 45)) for start in starts
        ]
        batch_rows = [(rng.randrange(250), text) for text in texts] + rows[:3]
        rows += batch_rows
        neighbours = defaultdict(set)
        for a, b in brute_force.find_neighbour_pairs(rows, 0.1):
            neighbours[a].add(b)
            neighbours[b].add(a)
        result_df = _run(
            job, landing.deliver(*(make_comment(*row) for row in batch_rows))
        )
        assert to_sorted_tuples(result_df) == sorted(
            (n, len(others), min(others)) for n, others in neighbours.items()
        )


def test_duplicates_are_detected_without_reading_earlier_batches(
    spark, landing, folder, monkeypatch
):
    job = UniqueComments(spark, folder)
    with monkeypatch.context() as patch:
        patch.delattr(BatchLog, "folders")
        await_queries(
            job.start(landing.deliver(make_comment(5, "a"), make_comment(6, "b")))
        )
        await_queries(
            job.start(landing.deliver(make_comment(1, "a"), make_comment(9, "a")))
        )
    assert ids(job.result()) == [6]


def test_batch_loads_only_relevant_token_sets_from_state(
    spark, tmp_path, folder, configure
):
    class InstrumentedNearDuplicates(NearDuplicates):
        def _add(self, batch_df, path):
            token_set_counts.append(
                self._store(batch_df, path).filter("tokens IS NOT NULL").count()
            )

    # Each export has 20 texts, one of which also appears in the previous export.
    for export_idx in range(20):
        id_pairs = enumerate(
            range(19 * export_idx, 19 * export_idx + 20), 20 * export_idx
        )
        texts = {
            comment_id: " ".join(f"{text_id}-{n}" for n in range(40))
            for comment_id, text_id in id_pairs
        }
        lines = (
            json.dumps({"id": comment_id, "text": text})
            for comment_id, text in texts.items()
        )
        os.utime(
            write_lines(tmp_path / f"exports/{export_idx}", lines),
            (1e9 + export_idx,) * 2,
        )
    configure({"spark.sql.shuffle.partitions": "1"})
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    token_set_counts = []
    export_stream = reader.json(f"{tmp_path}/exports", "id long, text string")
    await_queries(
        query := InstrumentedNearDuplicates(spark, folder).start(export_stream)
    )
    assert token_set_counts == [20] + [21] * 19
    bytes_read = [
        sum(
            state.customMetrics["rocksdbTotalBytesRead"]
            for state in progress.stateOperators
        )
        for progress in query.recentProgress
    ]
    assert 0 < max(bytes_read) < 2 * bytes_read[1]


def test_compaction_keeps_file_count_low(spark, folder):
    history = CompactedTable(BatchLog(spark, folder), "numbers", "id bigint", "id")
    for batch_id in range(22):
        history.log.commit(
            batch_id, partial(history.add, spark.range(batch_id, 220, 22))
        )
        assert len(history.read().inputFiles()) == (batch_id + 1).bit_count() <= 4
    assert ids(history.read()) == list(range(220))
