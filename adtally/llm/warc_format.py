"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END


def record_id(name: bytes) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(name).digest()[:16], version=5)}>"


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters in ``url``; default to ``about:blank``."""
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in the ``sha1:<base32>`` format used by digest headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_as_hex(header_value: str) -> str:
    """Convert a digest header value to lowercase hex without the algorithm prefix."""
    return base64.b32decode(header_value.partition(":")[2]).hex()


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP response with an HTML payload."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_headers("HTTP/1.1 200 OK", fields)


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into its headers (keyed by lowercase name) and payload."""
    raw_headers, _, payload = block.partition(_BLANK_LINE)
    return _parse_fields(raw_headers.split(_LINE_END)[1:]), payload


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting null fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE, 6, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block. Raise on corrupt data."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as reader:
        while version := reader.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            lines = iter(lambda: reader.readline().rstrip(_LINE_END), b"")
            fields = _parse_fields(lines)
            block = reader.read(int(fields["content-length"]))
            terminator = reader.read(len(_BLANK_LINE))
            if (
                terminator != _BLANK_LINE
                or digest(block) != fields["warc-block-digest"]
            ):
                raise ValueError(f"record {fields['warc-record-id']} is damaged")
            yield fields, block


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_fields(lines) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}
