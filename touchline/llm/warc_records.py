"""Serialization, parsing and validation of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import hashlib
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from touchline.errors import TouchlineError

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DEFAULT_URL = "about:blank"


class CorruptArchiveError(TouchlineError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Capture(NamedTuple):
    """An archived page. A revisit omits the payload but keeps its size and digest."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(part_id: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", part_id, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: touchline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, occurrence: int, payload: bytes, original: Page | None, date: str
) -> bytes:
    """Build a response, or a revisit if ``original`` is set. Each ``occurrence`` gets a distinct id."""
    digest = _labelled_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*page, digest, date, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest, date, 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
    return _serialize_record(
        headers, http_header if original else http_header + payload
    )


def read_captures(stream: BinaryIO) -> Iterator[Capture]:
    """Yield responses and revisits from an uncompressed stream. May raise ``CorruptArchiveError``."""
    for headers, block in read_records(stream):
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        if record_type == "response":
            size = len(payload)
            digest = hashlib.sha1(payload).digest()
        else:
            size = int(_parse_headers(http_header.splitlines()[1:])["content-length"])
            payload = None
            digest = b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in ("page-id", "refers-to-page-id")
        )
        url = headers["warc-target-uri"]
        record_id = headers["warc-record-id"]
        yield Capture(
            page_id, url, record_id, record_type, refers_to, size, digest.hex(), payload
        )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block, verifying the block digest."""
    while first_line := stream.readline():
        if first_line != _VERSION:
            raise CorruptArchiveError(f"a record starts with {first_line[:40]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(headers.get("content-length", 0)))
        digest_matches = headers.get("warc-block-digest") == _labelled_digest(block)
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or not digest_matches:
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} is cut off or changed"
            )
        yield headers, block


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _labelled_digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=punctuation)
