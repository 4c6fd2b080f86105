"""Streaming decompression for the formats in which the mirrors publish dumps.

Spark can't do this itself: it has no xz codec, rejects the 2 GiB window of the zst dumps, and
can't report which input file was truncated.
"""

import bz2
import lzma
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

# Ordered oldest to newest. If a mirror has a dump in two formats, the later is the recompressed one.
_DECOMPRESSORS = {
    "bz2": bz2.BZ2Decompressor,
    "gz": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "xz": lzma.LZMADecompressor,
    "zst": lambda: zstandard.ZstdDecompressor(max_window_size=1 << 31).decompressobj(),
}
COMPRESSION_FORMATS = tuple(_DECOMPRESSORS)

_COMPRESSED_CHUNK_BYTES = 1 << 13
_DECOMPRESSED_CHUNK_BYTES = 1 << 22


class CorruptDownloadError(ValueError):
    """Raised when a file does not consist of one or more complete compressed streams."""


def _decompress_chunk(decompressor, chunk: bytes) -> Iterator[bytes]:
    try:
        if not hasattr(decompressor, "needs_input"):
            yield decompressor.decompress(chunk)
            return
        # Cap the output size: in bz2 and xz, a few bytes can expand to gigabytes.
        yield decompressor.decompress(chunk, _DECOMPRESSED_CHUNK_BYTES)
        while not (decompressor.eof or decompressor.needs_input):
            yield decompressor.decompress(b"", _DECOMPRESSED_CHUNK_BYTES)
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError) as error:
        raise CorruptDownloadError(f"damaged: {error}") from error


def decompress_file(file: BinaryIO, compression: str) -> Iterator[bytes]:
    """Yield decompressed chunks, handling the concatenated streams that parallel compressors write.

    Raises CorruptDownloadError if the file is empty, truncated or corrupt, or has trailing data
    after its last stream. Storage errors propagate unchanged, since a retry may succeed.
    """
    decompressor = _DECOMPRESSORS[compression]()
    while chunk := file.read(_COMPRESSED_CHUNK_BYTES):
        while chunk:
            if decompressor.eof:
                decompressor = _DECOMPRESSORS[compression]()
            yield from _decompress_chunk(decompressor, chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptDownloadError("cut off")
