"""Tests for decompressing downloads. The corrupt files are synthetic."""

import bz2
import gzip
import io
import lzma
import random

import pytest
import zstandard

from plotveil import storage
from plotveil.plans import unpack as unpacking
from plotveil.plans.unpack import UnpackJob
from plotveil.sources.dumps import read_lines_with_numbers, read_records
from plotveil.sources.packings import (
    COMPRESSION_FORMATS,
    CorruptDownloadError,
    decompress_file,
)
from plotveil.sources.records import COMMENTS
from tests.support.forum import make_comment_line, ids, to_sorted_tuples


def _compress_zstd_max_window(content):
    params = zstandard.ZstdCompressionParameters(window_log=31, write_checksum=True)
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    return compressor.compress(content) + compressor.flush()


_COMPRESSORS = {
    "bz2": bz2.compress,
    "gz": gzip.compress,
    "xz": lzma.compress,
    "zst": _compress_zstd_max_window,
}


def _decompress_bytes(compressed, compression):
    return b"".join(decompress_file(io.BytesIO(compressed), compression))


@pytest.fixture
def download(tmp_path):
    def write_download(name, lines, truncate_at=None):
        path = tmp_path / "downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(
            _COMPRESSORS.get(path.suffix[1:], bytes)(content)[:truncate_at]
        )

    return write_download


@pytest.fixture
def job(spark, tmp_path):
    return UnpackJob(spark, f"{tmp_path}/downloads", f"{tmp_path}/dumps")


def _get_file_states(directory):
    return {
        path.name: (path.stat().st_mtime_ns, path.read_bytes())
        for path in directory.iterdir()
    }


@pytest.mark.parametrize("packing", COMPRESSION_FORMATS)
def test_decompression_accepts_only_intact_streams(packing):
    content = random.Random(0).randbytes(30_000) + bytes(10_000_000)
    large = _COMPRESSORS[packing](content)
    small = _COMPRESSORS[packing](b"one line\n")
    assert (
        _decompress_bytes(large + small + large, packing)
        == content + b"one line\n" + content
    )

    bit_flipped = large[:999] + bytes([large[999] ^ 1]) + large[1000:]
    truncated = [small[:n] for n in range(len(small))] + [small + small[:-1]]
    for corrupt in (
        *truncated,
        bit_flipped,
        small + bit_flipped,
        small + b"<html>404</html>",
        b"plain text",
    ):
        with pytest.raises(CorruptDownloadError):
            _decompress_bytes(corrupt, packing)


def test_selects_preferred_intact_download_and_reports_all_files(
    spark, download, job, tmp_path
):
    for compression in COMPRESSION_FORMATS:
        download(
            f"comments/RC_1.{compression}",
            [make_comment_line(1)],
            -3 if compression == "zst" else None,
        )
    download("comments/RC_2.gz", [make_comment_line(2)])
    download("comments/RC_2.bz2", [make_comment_line(9)])
    download("comments/RC_3.xz", [make_comment_line(3)], truncate_at=0)
    download("comments/RC_4.zst._COPYING_", [make_comment_line(4)])
    download("submissions/RC_1.zst", [])
    initial_states = _get_file_states(tmp_path / "downloads/comments")

    assert to_sorted_tuples(job.run(), "kind", "download", "outcome", "problem") == [
        ("comments", "RC_1.bz2", "spare", None),
        ("comments", "RC_1.gz", "spare", None),
        ("comments", "RC_1.xz", "taken", None),
        ("comments", "RC_1.zst", "broken", "cut off"),
        ("comments", "RC_2.bz2", "spare", "differs from the stored dump"),
        ("comments", "RC_2.gz", "taken", None),
        ("comments", "RC_3.xz", "broken", "cut off"),
        ("comments", "RC_4.zst._COPYING_", "ignored", None),
        ("submissions", "RC_1.zst", "taken", None),
    ]
    assert sorted(_get_file_states(tmp_path / "dumps/comments")) == ["RC_1", "RC_2"]
    assert ids(read_records(spark, f"{tmp_path}/dumps/comments", COMMENTS)) == [1, 2]
    assert _get_file_states(tmp_path / "downloads/comments") == initial_states


def test_rerun_decompresses_only_missing_dumps(download, job, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    download("comments/RC_1.gz", ["a"])
    download("comments/RC_2.gz", ["b"], truncate_at=12)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", raise_interrupted)
        job.run()
    initial_states = _get_file_states(tmp_path / "dumps/comments")
    assert list(initial_states) == ["RC_1"] and job.report().isEmpty()

    download("comments/RC_2.gz", ["b"])
    report = to_sorted_tuples(job.run())
    assert to_sorted_tuples(job.report(), "outcome") == [("taken",), ("taken",)]
    # If the job reread this download, it would report a mismatch with the stored dump.
    download("comments/RC_1.gz", ["c"])
    assert to_sorted_tuples(job.run()) == report
    assert (
        _get_file_states(tmp_path / "dumps/comments")["RC_1"] == initial_states["RC_1"]
    )


def test_dump_is_written_atomically(tmp_path):
    def generate_chunks():
        yield b"half"
        assert [path.name[0] for path in tmp_path.iterdir()] == ["."]
        raise InterruptedError

    with pytest.raises(InterruptedError):
        unpacking._write_atomically(generate_chunks(), f"file:{tmp_path}/RC_1")
    assert not any(tmp_path.iterdir())


def test_line_numbers_are_consecutive_across_input_splits(
    spark, download, job, configure
):
    lines = ["", "a\rb\r", "\0é\u2028", "", *map(str, range(3000)), "same", "same", ""]
    download("comments/RC 1+%.xz", lines)
    download("comments/RC_2.bz2", ["only"])
    job.run()
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    numbered_df = read_lines_with_numbers(spark, f"{job.dump_root}/comments")
    expected = [("RC 1+%", *entry) for entry in enumerate(lines, 1)] + [
        ("RC_2", 1, "only")
    ]
    assert to_sorted_tuples(numbered_df, "file_name", "line_no", "line") == expected
