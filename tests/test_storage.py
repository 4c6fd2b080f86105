"""Tests for scratch tables and atomic directory writes."""

import os
import sys
import zipfile
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest

from plotveil import storage
from plotveil.session import run_concurrently


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        conf={"spark.checkpoint.dir": str(tmp_path)}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert storage.new_scratch_path(session, "table").startswith(f"{tmp_path}/")


def test_materialize_does_not_change_checkpoint_dir(spark):
    original_dir = spark.sparkContext.getCheckpointDir()
    assert storage.materialize(spark.newSession().range(3)).count() == 3
    assert spark.sparkContext.getCheckpointDir() == original_dir


def test_drop_scratch_tables_only_deletes_scratch_data(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    scratch_df = storage.materialize(spark.range(3))
    files = scratch_df.inputFiles()
    storage.drop_scratch_tables(input_df, scratch_df, scratch_df)
    assert input_df.count() == 3
    assert files and not any(storage.exists(spark, path) for path in files)


def test_shipped_library_is_available_on_executors(spark):
    def list_archived_modules(batches):
        archives = [
            path for path in sys.path if os.path.basename(path).startswith("plotveil-")
        ]
        yield pa.record_batch({"module": zipfile.ZipFile(archives[0]).namelist()})

    storage.ship_library(spark)
    modules_df = spark.range(1, numPartitions=1).mapInArrow(
        list_archived_modules, "module string"
    )
    assert "plotveil/storage.py" in {row.module for row in modules_df.collect()}


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(Mock(conf={}, sparkContext=context), "table")


def test_scratch_scope_only_deletes_data_created_in_scope(spark):
    def write_scratch_file():
        path = storage.new_scratch_path(spark, "note")
        storage.write_text_file(spark, path, "text")
        return path

    path_before = write_scratch_file()
    with storage.scratch_scope(spark):
        scoped_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
    path_after = write_scratch_file()
    assert not any(storage.exists(spark, path) for path in scoped_paths)
    assert (
        storage.read_text_file(spark, path_before)
        == storage.read_text_file(spark, path_after)
        == "text"
    )


def test_atomic_write_leaves_no_partial_output_and_skips_existing_path(spark, tmp_path):
    def fail_mid_write(path):
        storage.write_text_file(spark, f"{path}/half", "")
        raise InterruptedError

    target = f"{tmp_path}/output"
    with pytest.raises(InterruptedError):
        storage.write_atomically(spark, target, fail_mid_write)
    assert not os.path.exists(target)
    storage.write_atomically(
        spark, target, lambda path: storage.write_text_file(spark, f"{path}/whole", "")
    )
    storage.write_atomically(spark, target, fail_mid_write)
    assert storage.list_names(spark, target) == ["whole"]


def test_materialized_partitions_can_be_dropped_independently(spark):
    df = spark.range(5).selectExpr("if(id < 2, 'low', 'high') AS side", "id")
    partitions = storage.materialize_partitions(df, "side")
    files = partitions["high"].inputFiles()
    storage.drop_scratch_tables(partitions["high"])
    assert files and not any(storage.exists(spark, path) for path in files)
    assert sorted(partitions["low"].select("side", "id").collect()) == [
        ("low", 0),
        ("low", 1),
    ]
    assert partitions["middle"].isEmpty()
