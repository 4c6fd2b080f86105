"""Tests for updating the corpus with new dumps."""

import pytest

from plotveil import schemas
from plotveil.cli import main
from plotveil.plans import update
from plotveil.plans.run import Run
from tests.support.forum import (
    make_comment,
    make_comment_line,
    make_post,
    make_post_line,
    to_sorted_tuples,
    write_lines,
    write_snapshot,
)

EXPECTED_CHANGES = [(2, "withdrawn"), (3, "added"), (4, "added")]


@pytest.fixture(scope="module")
def options(tmp_path_factory):
    """Set up an update that duplicates comment 2 outside the allowlist and adds comment 3's post."""
    data_dir = tmp_path_factory.mktemp("update")
    existing_comments = [
        make_comment(1),
        make_comment(2, ">!copied!<"),
        make_comment(3, post_id=2),
    ]
    write_snapshot(
        data_dir, forum_comments=existing_comments, forum_posts=[make_post(1)]
    )
    lines = [
        make_comment_line(4),
        make_comment_line(5, body=">!copied!<", subreddit="films"),
        "cut off",
    ]
    return update.UpdateOptions(
        f"{data_dir}/forum_comments.parquet",
        f"{data_dir}/forum_posts.parquet",
        write_lines(data_dir / "RC_2018-07", lines),
        write_lines(data_dir / "RS_2018-07", [make_post_line(2)]),
        write_lines(data_dir / "allowlist.txt", ["books"]),
    )


def test_interrupted_update_publishes_nothing_and_can_be_resumed(
    spark, options, tmp_path, monkeypatch
):
    run = Run(spark, str(tmp_path), "july")
    change_writes = []
    original_parquet = update.sinks.parquet

    def fail_on_change_list_write(df):
        if "change" in df.columns and change_writes:
            raise InterruptedError
        change_writes.extend(name for name in df.columns if name == "change")
        return original_parquet(df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(update.sinks, "parquet", fail_on_change_list_write)
        update.update_corpus(run, options)
    assert not (tmp_path / "july" / update.UPDATE).exists()

    for _ in range(2):
        result = update.update_corpus(run, options)
        assert result.corpus.columns == [*schemas.COMMENT.names, "change"]
        assert to_sorted_tuples(result.corpus, "id", "change") == [
            (1, "kept"),
            *EXPECTED_CHANGES[1:],
        ]
        assert to_sorted_tuples(result.changes, "id", "change") == EXPECTED_CHANGES


def test_update_command_writes_change_list(spark, options, tmp_path):
    paths = {name: path for name, path in vars(options).items() if name != "rules"}
    flags = (f"--{name.replace('_', '-')}={path}" for name, path in paths.items())
    main(["update", *flags, f"--output-root={tmp_path}", "--run-id=july"])
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/july/update/changes"), "id", "change"
        )
        == EXPECTED_CHANGES
    )
