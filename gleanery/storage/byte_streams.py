"""Byte stream I/O inside Python tasks, for archive formats that Spark cannot split.

Locations must be fully qualified, as returned by ``files.qualify_path`` and Spark's file listings.
They are opened with Arrow, which supports mounted file systems, HDFS, and the object stores
enabled in its build.
"""

from __future__ import annotations

import posixpath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_input(location: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def open_output(location: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve(location)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
