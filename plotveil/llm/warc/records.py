"""Build and parse WARC 1.1 records. All headers are derived deterministically from the capture."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URI = "about:invalid"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive does not match its declared lengths, digests or manifest."""


class Capture(NamedTuple):
    """The identifying fields of a fetched page. `page_id` and `url` may be None."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target(self) -> str:
        """The URL as a header value, with spaces and control characters percent-encoded."""
        if self.url is None:
            return _PLACEHOLDER_URI
        return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), self.url)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 of `data`, in the format used by WARC tools."""
    return _format_digest(hashlib.sha1(data).digest())


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers |= {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(("\r\n".join(["WARC/1.1", *lines]).encode(), block, b""))


def build_info_record(first_record: bytes, date: str) -> bytes:
    """Build the warcinfo record that starts a file, deriving its id from `first_record`."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: plotveil\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_headers(
    record_type: str, capture: Capture, payload_digest: str, copy_index: int
) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(*capture, payload_digest, copy_index),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }


def _build_http_headers(n_bytes: int) -> bytes:
    template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return template % n_bytes + _BLANK_LINE


def build_response_record(capture: Capture, payload: bytes, copy_index: int) -> bytes:
    """Build a response record.

    `copy_index` is the number of preceding identical captures, which keeps record ids unique.
    """
    headers = _build_page_headers("response", capture, digest(payload), copy_index)
    return _serialize_record(headers, _build_http_headers(len(payload)) + payload)


def build_revisit_record(
    capture: Capture, original: Capture, sha1: bytes, size: int, copy_index: int
) -> bytes:
    """Build a revisit record that holds only HTTP headers and refers to `original`'s response."""
    headers = _build_page_headers(
        "revisit", capture, _format_digest(sha1), copy_index
    ) | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _make_record_id(*original, _format_digest(sha1), 0),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers, _build_http_headers(size))


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def parse_record(record: bytes) -> dict | None:
    """Validate a record's length and digests, and return its fields.

    Returns None for record types other than response and revisit.
    """
    headers, body = _split_message(record)
    block = body.removesuffix(_BLANK_LINE)
    expected = int(headers["Content-Length"]), headers["WARC-Block-Digest"]
    if (len(block), digest(block)) != expected:
        raise CorruptArchiveError(
            f"the block of {headers['WARC-Record-ID']} is damaged"
        )
    if (record_type := headers["WARC-Type"]) not in ("response", "revisit"):
        return None
    http_headers, payload = _split_message(block)
    if record_type == "response" and digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} is damaged"
        )
    return {
        "page_id": _optional_int(headers.get("WARC-Page-ID")),
        "url": None if (url := headers["WARC-Target-URI"]) == _PLACEHOLDER_URI else url,
        "date": headers["WARC-Date"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": record_type,
        "payload": payload if record_type == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": _optional_int(headers.get("WARC-Refers-To-Page-ID")),
        "refers_to_record": headers.get("WARC-Refers-To"),
    }
