"""File utilities for any file system Spark supports: HDFS, object stores or local disk.

These handle only metadata and small control files. Data is always read and written by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A file's path and its size in bytes."""

    path: str
    size: int


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def all_names_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return True if every entry name matches the glob pattern or the directory does not exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return True
    glob_filter = _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(path, glob_filter)) == len(fs.listStatus(path))


def list_data_files(spark: SparkSession, pattern: str, limit: int) -> list[DataFile]:
    """Recursively list up to ``limit`` data files for a file, directory or glob pattern."""
    fs, path = resolve(spark, pattern)

    def walk(status: JavaObject) -> Iterator[DataFile]:
        if status.isFile():
            if not _is_hidden(status):
                yield DataFile(status.getPath().toString(), status.getLen())
            return
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not _is_hidden(child):
                yield from walk(child)

    data_files = (file for status in fs.globStatus(path) or () for file in walk(status))
    return list(islice(data_files, limit))


def _is_hidden(status: JavaObject) -> bool:
    return status.getPath().getName().startswith(("_", "."))


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Return the number of row groups in a Parquet file, from its footer."""
    fs, path = resolve(spark, parquet_file)
    input_file_class = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(path, fs.getConf())
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, location, text.encode("utf-8"))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, path = resolve(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
