"""Tests for reading dumps, exports, allowlists and listings from files on disk."""

import bz2
import gzip
import json
import lzma

import pytest
import zstandard

from plotveil import schemas
from plotveil.sources import dumps, sinks
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.exports import read_exports, fill_missing_labels
from tests.support.forum import (
    make_comment,
    comments,
    parse_utc_timestamp,
    to_sorted_tuples,
    write_lines,
)


def test_plain_and_compressed_dumps_are_read_line_by_line(spark, tmp_path):
    compressors = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".zst": zstandard.compress,
    }
    for suffix, compress in compressors.items():
        (tmp_path / f"RC{suffix}").write_bytes(
            compress("one\rstill one\n\nzwölf".encode())
        )
    assert to_sorted_tuples(dumps.read_dump_lines(spark, str(tmp_path))) == sorted(
        (f"RC{suffix}", line)
        for suffix in compressors
        for line in ("one\rstill one", "", "zwölf")
    )


@pytest.mark.parametrize(
    "read", [dumps.read_dump_lines, dumps.stream_dump_lines, dumps.stream_dump_files]
)
def test_dump_with_unsupported_compression_is_rejected(spark, tmp_path, read):
    (tmp_path / "2018").mkdir()
    (tmp_path / "2018" / "RC_2018-01.xz").write_bytes(lzma.compress(b"{}\n"))
    with pytest.raises(ValueError, match="RC_2018-01.xz"):
        read(spark, str(tmp_path))


def test_partitioned_dump_takes_file_name_from_partition_directory(spark, tmp_path):
    rows = [("RC 1+1=2%/é", "a"), ("RC+2018", "b"), ("RC_2018-01", "c")]
    lines_df = spark.createDataFrame(rows, "file_name string, line string")
    lines_df.write.partitionBy("file_name").text(f"{tmp_path}/dumps")
    assert to_sorted_tuples(dumps.read_dump_lines(spark, f"{tmp_path}/dumps")) == rows


def test_line_ids_preserve_file_order_across_input_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    lines = [str(number) for number in range(300)]
    write_lines(tmp_path / "RC_1", lines[:50])
    write_lines(tmp_path / "RC_2", lines[50:])
    numbered_df = dumps.read_dump_lines_with_ids(spark, str(tmp_path)).orderBy(
        "line_id"
    )
    assert [row.line for row in numbered_df.collect()] == lines


def test_export_round_trip_preserves_comments(spark, tmp_path):
    text = 'a "b"\r\n\u2028\\ 😀'
    created = parse_utc_timestamp("2018-01-01T00:00:00.000001")
    input_df = comments(
        spark,
        [make_comment(1, text, created=created), make_comment(2**62, "", permalink="")],
    )
    sinks.json_lines_writer(input_df).save(f"{tmp_path}/export")
    assert to_sorted_tuples(
        read_exports(spark, [f"{tmp_path}/export"])
    ) == to_sorted_tuples(input_df)


def test_exports_are_unioned_by_name_and_only_missing_labels_are_derived(
    spark, tmp_path
):
    records = [
        {"id": 1, "text": ">!a!<", "contains_spoiler": False},
        {"text": ">!b!<", "id": 2},
    ]
    paths = [
        write_lines(tmp_path / str(row["id"]), [json.dumps(row)]) for row in records
    ]
    labelled_df = fill_missing_labels(read_exports(spark, paths))
    assert labelled_df.columns == [*schemas.COMMENT.names, "relabelled"]
    labels = to_sorted_tuples(labelled_df, "id", "contains_spoiler", "relabelled")
    assert labels == [(1, False, False), (2, True, True)]


def test_allowlist_is_trimmed_and_must_not_be_empty(spark, tmp_path):
    path = write_lines(tmp_path / "names", ["\tbooks \r", "", "Films"])
    assert to_sorted_tuples(read_allowlist(spark, path)) == [("Films",), ("books",)]
    with pytest.raises(ValueError, match="names no community"):
        read_allowlist(spark, write_lines(tmp_path / "blank", [" ", "\t"]))
