"""Tests for WARC archives: round trips, determinism, file rolling, and failure recovery."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from plotveil import storage
from plotveil.llm.frames import create_local_df
from plotveil.llm.warc import archive
from plotveil.llm.warc.archive import ArchiveLayout, read_archive, write_archive
from plotveil.llm.warc.records import (
    Capture,
    CorruptArchiveError,
    parse_record,
    build_response_record,
)
from tests.llm import brute_force
from tests.llm.support import generate_text, add_conflicting_columns

SMALL_LAYOUT = ArchiveLayout(file_bytes=6000, shard_bytes=40_000)


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def generate_crawl_pages():
    """Generate crawl rows, a third of which are the same error page on a single host."""
    rng = random.Random(0)
    return [
        (
            (
                i,
                f"http://h{rng.randrange(9)}.test/{i}",
                generate_text(rng, rng.randint(1, 300)),
            )
            if i % 3
            else (i, "http://hot.test/", "not found")
        )
        for i in range(150)
    ]


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(archive_dir.glob("files/*.warc.gz"))
    }


def test_pages_round_trip_through_sorted_size_limited_files(spark, tmp_path):
    rows = generate_crawl_pages()
    manifest = write_archive(pages(spark, rows), str(tmp_path), SMALL_LAYOUT).collect()
    records = sorted(read_archive(spark, str(tmp_path)).collect())
    files = read_warc_files(tmp_path)
    by_record_id = {record.record_id: record for record in records}
    assert len(by_record_id) == len(rows)
    for record, (page_id, url, html) in zip(records, rows, strict=True):
        response = by_record_id[record.refers_to_record or record.record_id]
        sha1 = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (record.page_id, record.url, response.payload) == (
            page_id,
            url,
            html.encode(),
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(html.encode()),
            sha1,
        )
        assert record.refers_to == (
            147 if page_id % 3 == 0 and page_id != 147 else None
        )
        member = zlib.decompressobj(31).decompress(files[record.file][record.offset :])
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )

    assert {entry.file: entry.n_bytes for entry in manifest} == {
        n: len(b) for n, b in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert len(files) > len({name.split("-")[1] for name in files}) > 3
    text = gzip.decompress(b"".join(files.values())).decode()
    urls = re.findall(r"\nWARC-Target-URI: (\S+)", text)
    assert urls == sorted(url for _, url, _ in rows)


def test_standard_warc_parser_restores_all_pages(spark, tmp_path):
    write_archive(
        pages(spark, generate_crawl_pages() + generate_crawl_pages()[-5:]),
        str(tmp_path),
        ArchiveLayout(6000),
    )
    files = read_warc_files(tmp_path)
    restored = brute_force.archived_pages(gzip.decompress(b"".join(files.values())))
    assert restored == sorted(
        (url, html.encode())
        for _, url, html in generate_crawl_pages() + generate_crawl_pages()[-5:]
    )
    assert len(files) > len({name.split("-")[1] for name in files}) > 1


def test_duplicate_rows_share_one_payload_and_span_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    def sharded_rows_spy(captures, layout):
        sharded_df = original_sharded_rows(captures, layout)
        payload_counts.append(sharded_df.filter("payload IS NOT NULL").count())
        return sharded_df

    original_sharded_rows = archive._sharded_rows
    payload_counts = []
    monkeypatch.setattr(archive, "_sharded_rows", sharded_rows_spy)
    duplicates_df = spark.range(100_000).selectExpr(
        "7L page_id", "'u' url", "repeat('same', 500) html"
    )
    manifest = write_archive(duplicates_df, str(tmp_path)).collect()
    assert payload_counts == [1] and len(manifest) >= 3
    assert sum(entry.n_records - 1 for entry in manifest) == 100_000
    assert max(entry.n_records for entry in manifest) < 60_000


def test_large_table_shards_span_multiple_files_and_have_bounded_size():
    layout = ArchiveLayout()
    assert 4 * layout.file_bytes < 10**14 / layout.n_shards(10**14) < 2.2e9
    assert [layout.n_shards(n_bytes) for n_bytes in (0, 10**9, 10**12)] == [1, 60, 1024]


def test_output_bytes_are_independent_of_query_plan(
    spark, tmp_path, configure, monkeypatch
):
    write_archive(pages(spark, generate_crawl_pages()), f"{tmp_path}/one", SMALL_LAYOUT)
    monkeypatch.setattr(archive, "_MOST_REPEATED", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    write_archive(
        pages(spark, generate_crawl_pages()[::-1]).repartition(5),
        f"{tmp_path}/another one",
        SMALL_LAYOUT,
    )
    assert read_warc_files(tmp_path / "one") == read_warc_files(
        tmp_path / "another one"
    )


def test_interrupted_write_commits_no_manifest_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "rename", raise_interrupted)
        write_archive(pages(spark, generate_crawl_pages()), str(tmp_path), SMALL_LAYOUT)
    written_files = read_warc_files(tmp_path)
    assert written_files and not (tmp_path / "manifest").exists()
    (tmp_path / "files" / ".lost-task.open").write_bytes(b"half a file")

    write_archive(pages(spark, generate_crawl_pages()), str(tmp_path), SMALL_LAYOUT)
    write_archive(pages(spark, []), str(tmp_path), SMALL_LAYOUT)
    assert read_warc_files(tmp_path) == written_files
    assert read_archive(spark, str(tmp_path)).count() == 150


def test_detects_corrupt_record_and_truncated_file(spark, tmp_path):
    # The record and the file are deliberately corrupted for the test.
    record = build_response_record(
        Capture(1, "http://a.test/", "2020-01-01T00:00:00Z"), b"text", 0
    )
    with pytest.raises(CorruptArchiveError):
        parse_record(record.replace(b"\ntext", b"\ntest"))
    write_archive(pages(spark, generate_crawl_pages()), str(tmp_path))
    ((name, content),) = read_warc_files(tmp_path).items()
    (tmp_path / "files" / name).write_bytes(content[:-30])
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path)).collect()


def test_writes_one_record_per_edge_case_row(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\n\0é\r\n\r\n"
    long_text = generate_text(random.Random(1), 1_000_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "a b\r\nX: y", ""),
        (-4, "é", warc_like_text),
    ]
    rows += [(5, "u", long_text), (5, "u", long_text)]
    df = add_conflicting_columns(pages(spark, rows), "payload", "digest", "shard")
    df = df.withColumn("seen", F.lit(datetime(2020, 9, 27, 3, 0, tzinfo=UTC)))
    write_archive(df, str(tmp_path), SMALL_LAYOUT, date_column="seen")
    records = read_archive(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert [(r.page_id, r.url, r.payload, r.refers_to) for r in records] == [
        (2, "", b"", None),
        (1, None, None, 2),
        (None, "a%20b%0D%0AX:%20y", None, 2),
        (5, "u", long_text.encode(), None),
        (5, "u", None, 5),
        (-4, "é", warc_like_text.encode(), None),
    ]
    assert len({r.record_id for r in records}) == 6
    assert {r.date for r in records} == {"2020-09-27T03:00:00Z"}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (2, "b", "tiny")]
    rows += [(3, "c", "large"), (4, "d", "large")]
    write_archive(pages(spark, rows), str(tmp_path), ArchiveLayout(min_revisit_bytes=5))
    records = sorted(read_archive(spark, str(tmp_path)).collect())
    assert [record.refers_to for record in records] == [None, None, None, 4, None]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
