"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC 1.1 specification.
_VERSION = b"WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, record_id string, "
    "payload_bytes long, payload_digest string, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when an archive does not match its manifest, declared lengths or digests."""


class Capture(NamedTuple):
    """The unique key of a record. ``repeat`` is a sequence number for pages whose other fields are identical."""

    digest: str
    page_id: int | None
    url: str | None
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(repr(tuple(self)))

    @property
    def target(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url, _URI_PUNCTUATION) if self.url else "about:blank"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return b"".join((_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE))


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: terrace\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record containing only the HTTP headers."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if original is None:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(content: bytes, expected_digest: str, record_id: str) -> None:
    if f"sha256:{hashlib.sha256(content).hexdigest()}" != expected_digest:
        raise CorruptArchiveError(f"record {record_id} does not match its digest")


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version.strip() != _VERSION:
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        headers = _parse_headers(list(iter(lambda: stream.readline().strip(), b"")))
        block = stream.read(int(headers["content-length"]))
        _verify_digest(block, headers["warc-block-digest"], headers["warc-record-id"])
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"record {headers['warc-record-id']} is not closed"
            )
        yield headers, block


def read_page_rows(stream: BinaryIO) -> Iterator[tuple]:
    """Validate the records in an uncompressed stream and yield page records as rows matching :data:`RECORD_FIELDS`."""
    for headers, block in _read_records(stream):
        record_type = headers["warc-type"]
        record_id = headers["warc-record-id"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        if record_type == "response":
            _verify_digest(payload, headers["warc-payload-digest"], record_id)
            size = len(payload)
        else:
            size = int(_parse_headers(http_headers.splitlines())["content-length"])
            payload = None
        page_id, refers_to = (
            int(headers[n]) if n in headers else None
            for n in ("page-id", "refers-to-page-id")
        )
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        yield page_id, headers[
            "warc-target-uri"
        ], record_type, refers_to, record_id, size, digest, payload
