"""Tests for the collection job and its output files."""

import json
from dataclasses import replace

import pytest

from plotveil.plans.collect import NEGATIVES, POSITIVES, STATISTICS, collect
from plotveil.plans.ingest import ingest
from plotveil.plans.run import Run
from plotveil.sources.records import COMMENTS
from tests.support.forum import (
    make_comment_line,
    ids,
    read_lines,
    to_sorted_tuples,
    write_lines,
)


@pytest.fixture(scope="module")
def run(spark, options, tmp_path_factory):
    run = Run(spark, str(tmp_path_factory.mktemp("runs")))
    collect(run, replace(options, exact_balance=True))
    return run


def _read_output_ids(run, stage):
    return sorted(json.loads(line)["id"] for line in read_lines(run.path(stage)))


def test_duplicates_and_both_classes_are_written_as_json_lines(run):
    assert _read_output_ids(run, "duplicate-ids") == [51, 52]
    assert _read_output_ids(run, "positives") == list(range(1, 11))
    negative_ids = _read_output_ids(run, "negatives")
    assert len(set(negative_ids)) == 10 and set(negative_ids) <= set(range(11, 51))


def test_statistics_are_written_as_csv(run):
    june = "2018-06-01T00:00:00.000Z"
    july = "2018-07-01T00:00:00.000Z"
    assert read_lines(run.path("monthly-comments")) == [f"{june},50", f"{july},1"]
    assert read_lines(run.path("monthly-positives")) == [f"{june},10", f"{july},1"]
    assert read_lines(run.path("community-ranking")) == ["books,10", "others,1"]
    assert read_lines(run.path("monthly-leaders-header")) == [
        "month,books,others,others"
    ]
    assert read_lines(run.path("monthly-leaders")) == [
        "2018-06-01 00:00:00,10,0,0",
        "2018-07-01 00:00:00,0,1,0",
    ]


def test_quarantines_malformed_lines_and_skips_completed_stages(run):
    rejects_df = ingest(run, COMMENTS, "no/such/dumps").rejects
    assert to_sorted_tuples(rejects_df) == [("RC_2018-07", '{"id":', "invalid_json")]


def test_rejects_resume_with_different_options(run, options):
    with pytest.raises(ValueError, match="other options"):
        collect(run, replace(options, seed=7))


def test_month_filter_applies_only_to_ranking(spark, options, tmp_path):
    run = Run(spark, str(tmp_path))
    collect(run, replace(options, outputs=(STATISTICS,), month="2018-07", posts=None))
    assert read_lines(run.path("community-ranking")) == ["others,1"]
    assert len(read_lines(run.path("monthly-positives"))) == 2


def test_reuses_parsed_tables_from_previous_run(spark, run, options, tmp_path):
    table_paths = {
        "comments": run.path("comm*/records"),
        "posts": run.path("submissions/records"),
    }
    second_run = Run(spark, str(tmp_path))
    collect(
        second_run, replace(options, outputs=(POSITIVES,), parsed=True, **table_paths)
    )
    assert sorted(read_lines(second_run.path(POSITIVES))) == sorted(
        read_lines(run.path(POSITIVES))
    )


def test_unescape_option_detects_html_escaped_spoilers(spark, options, tmp_path):
    dump_path = write_lines(
        tmp_path / "RC", [make_comment_line(body="&gt;!it ends!&lt;")]
    )
    unescape_options = replace(
        options, comments=dump_path, outputs=(POSITIVES,), unescape=True
    )
    positives_df = collect(Run(spark, str(tmp_path)), unescape_options).exported(
        POSITIVES
    )
    assert to_sorted_tuples(positives_df, "text", "contains_spoiler") == [
        (">!it ends!<", True)
    ]


def test_negatives_only_run_warns_of_insufficient_negatives(
    spark, options, tmp_path, caplog
):
    strict_options = replace(
        options, outputs=(NEGATIVES,), rules=replace(options.rules, min_score=6)
    )
    assert (
        ids(collect(Run(spark, str(tmp_path)), strict_options).exported(NEGATIVES))
        == []
    )
    assert "books has 10 positives but only 0 eligible negatives" in caplog.text
    assert "quarantined lines of the comments dumps" in caplog.text


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"outputs": ("everything",)}, "unknown outputs"),
        ({"month": "June"}, "YYYY-MM"),
        ({"allowlist": None}, "need posts and an allowlist"),
    ],
)
def test_rejects_invalid_options(options, changes, message):
    with pytest.raises(ValueError, match=message):
        replace(options, **changes)


def test_rejects_empty_allowlist_before_writing_output(spark, options, tmp_path):
    empty_allowlist_options = replace(
        options, allowlist=write_lines(tmp_path / "blank", [""])
    )
    with pytest.raises(ValueError, match="names no community"):
        collect(Run(spark, f"{tmp_path}/runs"), empty_allowlist_options)
    assert not (tmp_path / "runs").exists()


def test_run_uses_unique_folder_and_rejects_path_traversal(spark):
    assert Run(spark, "runs").folder != Run(spark, "runs").folder
    with pytest.raises(ValueError, match="plain folder name"):
        Run(spark, "runs", "../elsewhere")
