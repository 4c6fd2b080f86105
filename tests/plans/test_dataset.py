"""Tests for the dataset job and its output files."""

import json
import os
from dataclasses import replace

import pytest

from plotveil.plans.collect import NEGATIVES, POSITIVES
from plotveil.plans.dataset import (
    DatasetOptions,
    build_dataset,
    build_dataset_from_dumps,
)
from plotveil.plans.run import Run
from plotveil.sources import sinks
from tests.support.forum import exported, read_lines, write_lines


def _read_examples(dataset):
    return {
        split: [json.loads(line) for line in read_lines(folder)]
        for split, folder in dataset.folders.items()
    }


def _export(path, rows):
    return write_lines(path, map(json.dumps, rows))


def test_random_splits_shuffle_examples_across_exports(spark, tmp_path):
    positives = (exported(n, f">!end{n}!<", contains_spoiler=True) for n in range(200))
    negatives = (exported(n) for n in range(200, 400))
    export_paths = [
        _export(tmp_path / "marked", positives),
        _export(tmp_path / "unmarked", negatives),
    ]
    dataset = build_dataset(Run(spark, str(tmp_path), "trial"), export_paths)
    assert dataset.folders["dev"] == f"{tmp_path}/trial/splits/dev-plain-document-trial"
    examples = _read_examples(dataset)
    assert sum(map(len, examples.values())) == 400
    assert list(examples["test"][0]) == ["text", "spoiler", "permalink", "created"]
    assert sum(example["spoiler"] for example in examples["train"][:100]) in range(
        30, 71
    )
    assert not any(">!" in example["text"] for example in examples["train"])


def test_temporal_splits_are_chronological_and_computed_after_deduplication(
    spark, tmp_path
):
    rows = [
        exported(n, f"*a* >!{n}!<", created=f"2018-06-{30 - n}T00:00:00Z")
        for n in range(10)
    ]
    rows += [
        exported(n, "a copy", created="2019-01-01T00:00:00Z") for n in range(10, 20)
    ]
    options = DatasetOptions("html", "token", temporal=True, deduplicate=True)
    dataset = build_dataset(
        Run(spark, str(tmp_path)), [_export(tmp_path / "all", rows)], options
    )
    texts = {
        split: [row["text"] for row in rows]
        for split, rows in _read_examples(dataset).items()
    }
    oldest_first = [
        f"<p><em>a</em> <spoiler>{n}</spoiler></p>" for n in reversed(range(10))
    ]
    assert texts == {
        "train": oldest_first[:7],
        "dev": oldest_first[7:8],
        "test": oldest_first[8:],
    }


def test_creates_output_folder_for_empty_split(spark, tmp_path):
    dataset = build_dataset(
        Run(spark, str(tmp_path)), [_export(tmp_path / "one", [exported(1)])]
    )
    assert sorted(map(len, _read_examples(dataset).values())) == [0, 0, 1]


def test_resumed_run_matches_uninterrupted_run(spark, options, tmp_path, monkeypatch):
    options = replace(options, outputs=(POSITIVES, NEGATIVES))
    original_save_in_folders = sinks.save_in_folders

    def interrupt_after_writing_splits(spark, writer, path, by, folders):
        original_save_in_folders(spark, writer, path, by, folders)
        if by == "split":
            raise InterruptedError

    interrupted_run = Run(spark, str(tmp_path), "stopped")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "save_in_folders", interrupt_after_writing_splits)
        build_dataset_from_dumps(interrupted_run, options)
    assert not os.path.exists(interrupted_run.path("splits"))
    committed_files = os.listdir(interrupted_run.path(NEGATIVES))

    resumed_dataset = build_dataset_from_dumps(
        Run(spark, str(tmp_path), "stopped"), options
    )
    assert os.listdir(interrupted_run.path(NEGATIVES)) == committed_files
    assert _read_examples(resumed_dataset) == _read_examples(
        build_dataset_from_dumps(Run(spark, str(tmp_path)), options)
    )


@pytest.mark.parametrize(
    "bad", [{"text_mode": "pdf"}, {"label_level": ""}, {"max_distance": 5}]
)
def test_rejects_invalid_options(bad):
    with pytest.raises(ValueError, match="must"):
        DatasetOptions(**bad)
