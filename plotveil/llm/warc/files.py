"""Streaming per-task I/O for archive files, with one gzip member per record."""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

from pyarrow.fs import FileType

from plotveil.llm.warc.records import CorruptArchiveError, build_info_record
from plotveil.storage import resolve_arrow_path

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 6
_BUFFER_BYTES = 1 << 20
_READ_BYTES = 1 << 14


def _compress_gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


class _StagedFile:
    """An in-progress file with a hidden temporary name that is unique across task attempts."""

    def __init__(self, folder: str):
        self._file_system, self._folder = resolve_arrow_path(folder)
        self._temporary = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._file_system.open_output_stream(
            self._temporary, None, _BUFFER_BYTES
        )
        self._checksum = hashlib.sha256()
        self.n_bytes = self.n_records = 0

    def append(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.n_bytes += len(member)
        self.n_records += 1

    def commit(self, stem: str) -> dict:
        """Rename the file to its final name and return its manifest entry.

        The name includes the checksum, so an existing file with that name has identical content.
        """
        self._stream.close()
        sha256 = self._checksum.hexdigest()
        name = f"{stem}-{sha256[:16]}.warc.gz"
        if (
            self._file_system.get_file_info(f"{self._folder}/{name}").type
            == FileType.NotFound
        ):
            self._file_system.move(self._temporary, f"{self._folder}/{name}")
        else:
            self._file_system.delete_file(self._temporary)
        return dict(
            file=name, n_records=self.n_records, n_bytes=self.n_bytes, sha256=sha256
        )


def write_shard(
    folder: str, shard: int, records: Iterable[tuple[bytes, str]], file_bytes: int
) -> Iterator[dict]:
    """Write (record, date) pairs and yield a manifest entry for each file.

    Rolls over to a new file before a record would exceed `file_bytes`, so only a file containing a
    single page can be larger than the limit.
    """
    file, file_index = None, 0
    for record, date in records:
        member = _compress_gzip_member(record)
        if file and file.n_bytes + len(member) > file_bytes:
            yield file.commit(f"pages-{shard:05}-{file_index:05}")
            file, file_index = None, file_index + 1
        if not file:
            file = _StagedFile(folder)
            file.append(_compress_gzip_member(build_info_record(record, date)))
        file.append(member)
    if file:
        yield file.commit(f"pages-{shard:05}-{file_index:05}")


def read_file(folder: str, name: str, sha256: str) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, record) pairs, then raise if the file's checksum does not match `sha256`."""
    file_system, path = resolve_arrow_path(folder)
    checksum = hashlib.sha256()
    offset = 0
    position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    with file_system.open_input_stream(f"{path}/{name}", None, _BUFFER_BYTES) as stream:
        while compressed := stream.read(_READ_BYTES):
            checksum.update(compressed)
            position += len(compressed)
            while compressed:
                chunks.append(decompressor.decompress(compressed))
                compressed = decompressor.unused_data
                if decompressor.eof:
                    yield offset, b"".join(chunks)
                    decompressor, chunks, offset = (
                        zlib.decompressobj(_GZIP_WBITS),
                        [],
                        position - len(compressed),
                    )
    if checksum.hexdigest() != sha256:
        raise CorruptArchiveError(f"{name} is not the file that the manifest lists")
