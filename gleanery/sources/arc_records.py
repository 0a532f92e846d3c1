"""Parse records from web archives in the ARC format.

Each record has the header line ``url ip_address fetch_time content_type length``, followed by
``length`` bytes of HTTP response.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

HEADER_FIELDS = ("url", "ip_address", "fetch_time", "content_type")

_MAX_HEADER_BYTES = 1024 * 1024
_HEADER_LINE = re.compile(rb"[^\n]+ \S+ \d{14} \S+ \d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(-?\d{1,10})\b")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"(?im)^content-type:.*charset=\"?([\w-]+)")

# A record this large cannot fit in a row, so a header declaring one is treated as corrupt.
_MAX_RECORD_BYTES = 2**31


def read_pages(
    archive: BinaryIO, predicate: Callable[[dict[str, str]], bool]
) -> Iterator[dict]:
    """Yield pages whose header fields satisfy ``predicate``, decoding only their bodies."""
    for header, response in _iter_records(archive):
        if predicate(dict(zip(HEADER_FIELDS, header))):
            yield _parse_page(header, response)


def begins_with_record(content: bytes) -> bool:
    """Return whether ``content`` starts with an ARC record header line."""
    return bool(_HEADER_LINE.match(content))


def _iter_records(archive: BinaryIO) -> Iterator[tuple[list[str], bytes]]:
    """Yield each record's header fields and response, skipping ``filedesc:`` metadata records."""
    while line := archive.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        *header, length = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", 4)
        if len(header) < 4 or not length.isdigit() or int(length) >= _MAX_RECORD_BYTES:
            raise ValueError(f"no record header in {line[:200]!r}")
        response = archive.read(int(length))
        if len(response) < int(length):
            raise EOFError(f"the record of {header[0]} is cut off")
        if _STATUS_LINE.match(response) or not header[0].startswith("filedesc:"):
            yield header, response


def _parse_page(header: list[str], response: bytes) -> dict[str, object]:
    url, ip_address, fetch_time, content_type = header
    status = _STATUS_LINE.match(response)
    http_headers, body = b"", response
    if status:
        http_headers, *rest = _END_OF_HEADERS.split(response, maxsplit=1)
        body = b"".join(rest)
    return {
        "fetch_time": fetch_time,
        "content_length": len(body),
        "content_type": content_type,
        "status_code": (
            int(status[1]) if status and -(2**31) <= int(status[1]) < 2**31 else None
        ),
        "ip_address": ip_address,
        "url": url,
        "html": _decoded(http_headers, body),
    }


def _decoded(http_headers: bytes, body: bytes) -> str:
    charset_match = _CHARSET.search(http_headers)
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")
