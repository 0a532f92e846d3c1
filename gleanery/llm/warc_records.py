"""Build and parse WARC 1.1 records, each stored as an independently readable gzip member."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_LABEL = "sha256:"
_PLACEHOLDER_URL = "about:blank"
_COMPRESSION_LEVEL = 4

# The WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Characters other than letters and digits that need no percent-encoding in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the page that stores it."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    digest: str
    payload: bytes | None


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: gleanery\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a page's response record, or a revisit record if its ``original`` is set."""
    digest = page["digest"]
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _DIGEST_LABEL + digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        headers,
        _format_headers(b"HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_record(member: bytes) -> Record:
    """Parse a response or revisit record, verifying a response's payload against its digest."""
    header_block, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header_block.split(b"\r\n")
    headers = dict(line.decode().split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not exactly one WARC record")
    digest = headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL)
    payload = None
    if headers["WARC-Type"] == RESPONSE:
        payload = body[:length].partition(_BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("the payload does not match its digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to,
        digest,
        payload,
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _PLACEHOLDER_URL, _URI_SAFE_CHARS)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic id, so a revisit can reference a record in another archive."""
    capture_key = f"{_target_uri(page)} {date} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _format_headers(start_line: bytes, headers: dict[str, object]) -> bytes:
    lines = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    return b"\r\n".join([start_line, *lines]) + _BLANK_LINE


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    record = (
        _format_headers(_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
