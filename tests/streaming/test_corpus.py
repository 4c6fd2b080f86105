"""Check that the incremental corpus is correct after every run and matches the batch job."""

import shutil

import pytest

from plotveil.plans.collect import POSITIVES, STATISTICS, CollectOptions, collect
from plotveil.plans.run import Run
from plotveil.streaming.corpus import CorpusVersion, IncrementalCorpus
from tests.support.forum import (
    make_comment_line,
    ids,
    parse_utc_timestamp,
    make_post_line,
    to_sorted_tuples,
    write_forum,
    write_lines,
)


def test_late_dumps_retract_and_add_earlier_comments(
    spark, tmp_path, configure, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def catch_up():
        return IncrementalCorpus(spark, f"{tmp_path}/job").catch_up(
            str(dump_root), allowlist_path
        )

    configure({"spark.sql.shuffle.partitions": "2"})
    dump_root = tmp_path / "dumps"
    corpus = IncrementalCorpus(spark, f"{tmp_path}/job")
    comments_path, posts_path, allowlist_path = write_forum(dump_root)
    write_lines(
        dump_root / "comments/RC_2018-05",
        [make_comment_line(60, body=">!early!<", link_id="t3_2")],
    )
    first_version = catch_up()
    assert to_sorted_tuples(first_version.counts()) == [
        ("2018-06", "books", 51, 51, 11, 10, 40),
        ("2018-07", "books", 2, 0, 0, 0, 0),
        ("2018-07", "others", 1, 1, 1, 0, 0),
    ]
    assert to_sorted_tuples(corpus.comments.rejects()) == [
        ("RC_2018-07", '{"id":', "invalid_json")
    ]

    in_august = {
        "created_utc": int(parse_utc_timestamp("2018-08-31T23:59:59").timestamp())
    }
    duplicates = [
        make_comment_line(61, body="**So** >!end 1!<"),
        make_comment_line(62, body="remark11"),
    ]
    write_lines(
        dump_root / "comments/RC_2018-08",
        [*duplicates, make_comment_line(63, **in_august)],
    )
    write_lines(dump_root / "submissions/RS_2018-08", [make_post_line(2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CorpusVersion, "write", raise_interrupted)
        catch_up()
    assert corpus.current() == first_version

    second_version = catch_up()
    assert ids(second_version.positives()) == [*range(2, 11), 60]
    assert ids(second_version.pool()) == [*range(12, 51), 63] and ids(
        second_version.pool("2018-08")
    ) == [63]
    assert ids(corpus.comments.result("2018-08")) == [63]
    options = CollectOptions(
        comments_path, posts_path, allowlist_path, (STATISTICS, POSITIVES)
    )
    batch_result = collect(Run.temporary(spark), options)
    assert to_sorted_tuples(second_version.statistics()) == to_sorted_tuples(
        batch_result.statistics()
    )
    assert to_sorted_tuples(second_version.positives()) == to_sorted_tuples(
        batch_result.exported(POSITIVES)
    )

    for kind in ("comments", "submissions"):
        shutil.copytree(dump_root / kind, dump_root / kind / "again")
    assert catch_up() == second_version and ids(first_version.positives()) == list(
        range(1, 11)
    )


def test_empty_allowlist_is_rejected_before_ingestion(spark, tmp_path):
    write_forum(tmp_path)
    empty_allowlist_path = write_lines(tmp_path / "blank.txt", [" "])
    with pytest.raises(ValueError, match="names no community"):
        IncrementalCorpus(spark, f"{tmp_path}/job").catch_up(
            str(tmp_path), empty_allowlist_path
        )
    assert not (tmp_path / "job").exists()
