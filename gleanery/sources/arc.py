"""Spark data source for web archives in the ARC format.

Archives are usually gzipped per record, which allows large files to be split across tasks. Other
archives are streamed by a single task regardless of size. Filters on record header fields are
applied before the body is decoded.
"""

from __future__ import annotations

import json
import math
import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.shipping import ship_library
from gleanery.sources import schemas
from gleanery.sources.arc_records import HEADER_FIELDS, begins_with_record, read_pages
from gleanery.sources.gzip_members import open_split
from gleanery.sources.text_files import Reader, as_struct
from gleanery.storage import byte_streams

SPLIT_BYTES = 32 * 1024 * 1024

_BATCH_BYTES = 16 * 1024 * 1024
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_arc(
    reader: Reader,
    path: str,
    where: Column | str = "true",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read plain or gzipped ARC archives as one row per page, filtered by ``where``.

    ``html`` is the response body, decoded with its declared charset or as UTF-8, and
    ``content_length`` is its size in bytes. This enables filter pushdown in the session so that
    Spark can push simple comparisons in ``where`` to the source. A corrupt archive fails the read
    with an error that includes its path.
    """
    return _block_filter_pushdown(
        _scan(reader, path, schemas.CRAWL, split_bytes).where(where)
    )


def read_arc_permissive(
    reader: Reader, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read archives like :func:`read_arc`, but keep a corrupt split's rows up to the first error.

    Each corrupt split adds one error row with only ``damaged_archive`` and ``problem`` populated.
    """
    schema = f"{schemas.CRAWL}, damaged_archive STRING, problem STRING"
    return _block_filter_pushdown(_scan(reader, path, schema, split_bytes))


@dataclass
class _Split(datasource.InputPartition):
    path: str
    number: int
    size: int


class _ArcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "arc"

    def reader(self, schema: StructType) -> _ArcReader:
        file_sizes = json.loads(self.options["archives"])
        return _ArcReader(schema, file_sizes, int(self.options["split_bytes"]))


class _ArcReader(datasource.DataSourceReader):
    def __init__(
        self, schema: StructType, file_sizes: dict[str, int], split_bytes: int
    ) -> None:
        self._schema = to_arrow_schema(schema)
        self._sizes = file_sizes
        self._split_bytes = split_bytes
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push down header filters. Spark reapplies all filters, as error rows have no header."""
        self._filters = list(filter(_is_header_filter, filters))
        return filters

    def partitions(self) -> list[_Split]:
        splits = []
        for path, size in self._sizes.items():
            num_splits = (
                1 if path.endswith(".arc") else math.ceil(size / self._split_bytes)
            )
            splits += [
                _Split(path, index, size // num_splits + 1)
                for index in range(num_splits)
            ]
        return splits

    def read(self, split: _Split | None) -> Iterator[pa.RecordBatch]:
        return _read_split(split, self._schema, self._filters) if split else iter(())


def _scan(reader: Reader, path: str, schema: str, split_bytes: int) -> DataFrame:
    listing = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path)
        .select("path", "length")
    )
    spark = listing.sparkSession
    ship_library(spark)
    if listing.isStreaming:
        read_files = partial(
            _read_streamed_files, schema=to_arrow_schema(as_struct(schema))
        )
        return listing.mapInArrow(read_files, schema)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(_ArcSource)
    options = {
        "archives": json.dumps(dict(listing.collect())),
        "split_bytes": split_bytes,
    }
    return spark.read.format(_ArcSource.name()).schema(schema).options(**options).load()


def _block_filter_pushdown(pages: DataFrame) -> DataFrame:
    """Block pushdown of downstream filters by passing rows through an identity generator.

    Spark 4.1 reuses the filters last pushed to a Python source for all uses of its DataFrame, so
    one query's filter would otherwise drop rows from the next query.
    """
    return pages.select(F.inline(F.array(F.struct(*pages.columns))))


def _read_streamed_files(
    listed: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in listed for file in batch.to_pylist()):
        yield from _read_split(_Split(file["path"], 0, file["length"] + 1), schema, [])


def _read_split(
    split: _Split, schema: pa.Schema, filters: list[datasource.Filter]
) -> Iterator[pa.RecordBatch]:
    def matches_filters(header: dict[str, str]) -> bool:
        return all(_passes(condition, header) for condition in filters)

    rows, buffered_bytes = [], 0
    with byte_streams.open_input(split.path) as file:
        # Catch only corruption errors. Others, like a lost connection, fail the task so Spark retries.
        try:
            archive = open_split(file, split.number, split.size, begins_with_record)
            for page in read_pages(archive, matches_filters):
                rows.append(page)
                buffered_bytes += page["content_length"] + sum(
                    len(page[name]) for name in HEADER_FIELDS
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except (EOFError, ValueError, zlib.error) as error:
            if "damaged_archive" not in schema.names:
                raise ValueError(f"damaged archive {split.path}: {error}") from error
            rows.append({"damaged_archive": split.path, "problem": str(error)})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    return (
        type(condition) in _FILTER_OPERATORS and condition.attribute[0] in HEADER_FIELDS
    )


def _passes(condition: datasource.Filter, header: dict[str, str]) -> bool:
    if isinstance(condition, datasource.Not):
        return not _passes(condition.child, header)
    return _FILTER_OPERATORS[type(condition)](
        header[condition.attribute[0]], condition.value
    )
