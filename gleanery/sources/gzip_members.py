"""Parallel reads of gzip files that consist of independently compressed members.

The file is divided into equal-sized splits, without an index. Each task starts at the first
validated member in its split and reads up to the first validated member of a later split.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import BinaryIO

import pyarrow as pa

_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 1024 * 1024
_INFLATE_CHUNK_BYTES = 16 * 1024

# A member can embed another gzip file verbatim, but a deflate stored block holds at most 65,535
# bytes. A sequence of members that stays valid beyond that must belong to the outer file.
_LOOKAHEAD_BYTES = 2 * 65_535


def open_split(
    file: pa.NativeFile,
    number: int,
    split_bytes: int,
    may_begin: Callable[[bytes], bool],
) -> BinaryIO:
    """Open a split as a decompressed stream. Concatenating all splits gives the full content.

    ``may_begin`` checks a member's first decompressed bytes to decide whether a task can start
    there. A single-member or non-gzip file is read entirely by split 0.
    """
    if file.read_at(len(_MAGIC), 0) != _MAGIC:
        return io.BytesIO() if number else _to_buffered_stream(_read_chunks(file, 0))
    get_split_start = cache(
        partial(_find_split_start, file, split_bytes=split_bytes, may_begin=may_begin)
    )

    def is_later_split_start(offset: int) -> bool:
        return offset // split_bytes > number and offset == get_split_start(
            offset // split_bytes
        )

    start = get_split_start(number) if number else 0
    return _to_buffered_stream(
        iter(()) if start is None else _inflate(file, start, is_later_split_start)
    )


def _find_split_start(
    file: pa.NativeFile,
    number: int,
    split_bytes: int,
    may_begin: Callable[[bytes], bool],
) -> int | None:
    end = min((number + 1) * split_bytes, file.size())
    for start in range(number * split_bytes, end, _READ_BYTES):
        window = file.read_at(min(_READ_BYTES, end - start) + len(_MAGIC) - 1, start)
        for match in re.finditer(_MAGIC, window):
            if _is_valid_member_start(
                file.read_at(_LOOKAHEAD_BYTES, start + match.start()), may_begin
            ):
                return start + match.start()
    return None


def _is_valid_member_start(
    lookahead: bytes, may_begin: Callable[[bytes], bool]
) -> bool:
    chunks = _inflate(pa.BufferReader(lookahead), 0, lambda offset: False)
    can_start = False
    try:
        if can_start := may_begin(next(chunks, b"")):
            for _ in chunks:
                pass
    except zlib.error:
        return False
    except EOFError:
        return can_start and len(lookahead) == _LOOKAHEAD_BYTES
    return can_start


def _inflate(
    file: pa.NativeFile, offset: int, should_stop: Callable[[int], bool]
) -> Iterator[bytes]:
    """Decompress members in bounded chunks until ``should_stop`` is true for a member's offset."""
    decompressor = None
    for compressed in _read_chunks(file, offset):
        offset += len(compressed)
        # Some writers pad members with zeros.
        while compressed := compressed if decompressor else compressed.lstrip(b"\0"):
            if decompressor is None:
                if should_stop(offset - len(compressed)):
                    return
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            if chunk := decompressor.decompress(compressed):
                yield chunk
            compressed = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError("the last gzip member is cut off")


def _read_chunks(file: pa.NativeFile, offset: int) -> Iterator[bytes]:
    for start in range(offset, file.size(), _READ_BYTES):
        block = file.read_at(_READ_BYTES, start)
        yield from (
            block[i : i + _INFLATE_CHUNK_BYTES]
            for i in range(0, len(block), _INFLATE_CHUNK_BYTES)
        )


def _to_buffered_stream(chunks: Iterator[bytes]) -> BinaryIO:
    return io.BufferedReader(_ChunkReader(chunks), _READ_BYTES)


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
