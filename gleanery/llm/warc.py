"""Indexed WARC archives that support reading any subset of records without a full scan.

Tasks write the archives, and Spark commits a Parquet index of each record's offset, length, URL
and digest. Every task attempt writes uniquely named files and the index is the source of truth, so
a lost executor leaves at most an unreferenced file. To read, select rows from the index: their byte
ranges are sorted, and nearby ranges are coalesced into a single request.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.batches import Columns, map_batches, iter_slices, encode_utf8
from gleanery.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    build_info_record,
    build_page_record,
    parse_record,
)
from gleanery.operators.joins import broadcast_if_small, join_on_keys
from gleanery.storage import byte_streams, files
from gleanery.storage.scratch import save_table

_INDEX_SCHEMA = """file STRING, offset BIGINT, length BIGINT, url STRING, digest STRING, page_id BIGINT,
    record_type STRING"""
_RECORD_SCHEMA = """page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, digest STRING,
    payload BINARY"""

# Records in the same chunk of a file go to one task, so a large file is spread over many tasks.
_CHUNK_BYTES = 8 * 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024

_LOCATION_COLUMNS = ["file", "offset", "length"]

Range = tuple[int, int]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1024**3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Creates ``archives`` and ``index`` under ``folder``, which must not already contain an index.
    An archive is rolled over soon after it exceeds ``max_file_bytes``. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the rest as revisits. Null ids sort last, and ties are broken by URL. Rows that
    match the response in all three columns are also written as responses.

    Null html is treated as empty. In records, a missing URL becomes ``about:blank`` and invalid
    URI characters are percent-encoded; the index keeps the original URL. Reading or writing a page
    holds a few full copies of it in memory. Extra columns are ignored, and empty input gives an
    empty index.
    """
    spark = pages.sparkSession
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = encode_utf8("html").alias("payload")
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    page_key = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")
    by_digest = df.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min(page_key).alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    original = F.when(page_key != F.col("first"), F.col("first")).alias("original")
    joined = join_on_keys(df, broadcast_if_small(duplicates), ["digest"], "left")
    records = joined.select(*df.columns, original)
    writer = partial(
        _write_archives,
        folder=files.qualify_path(spark, f"{folder}/archives"),
        date=date.strftime("%Y-%m-%dT%H:%M:%SZ"),
        max_file_bytes=max_file_bytes,
    )
    map_batches(records, writer, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, resolving ``file`` to a full path under the folder's current location."""
    archives_path = files.qualify_path(spark, f"{folder}/archives")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.withColumn("file", F.concat(F.lit(f"{archives_path}/"), "file"))


def read_records(selected: DataFrame, max_gap_bytes: int = 64 * 1024) -> DataFrame:
    """Read the record for each selected index row, skipping gaps longer than ``max_gap_bytes``.

    All columns come from the archives: ``page_id``, ``url``, ``record_type``, ``digest``,
    ``payload`` (for responses) and ``refers_to`` (the original page, for revisits). Duplicate rows
    are each read, and rows with a null location are dropped. A corrupt record fails the read with
    an error that gives its location.
    """
    ranges = selected.select(*_LOCATION_COLUMNS).dropna()
    return map_batches(
        _partition_by_file_chunk(ranges),
        partial(_read_batches, max_gap=max_gap_bytes),
        _RECORD_SCHEMA,
    )


def read_pages(
    selected: DataFrame, index: DataFrame, max_gap_bytes: int = 64 * 1024
) -> DataFrame:
    """Read records like ``read_records``, filling in each revisit's ``payload`` from its response.

    The response's location is looked up in the full ``index`` and the revisit's task reads it
    directly, so payloads are never shuffled or broadcast. Revisits of a common payload are salted
    across tasks in proportion to their total size. A revisit with no response has a null payload.
    """
    is_revisit = F.col("record_type") == REVISIT
    responses = selected.filter(~is_revisit)
    revisits = selected.filter(is_revisit)
    referenced = join_on_keys(
        index.filter(~is_revisit), revisits.groupBy("digest").count(), ["digest"]
    )
    num_salts = F.ceil(F.col("count") * F.col("length") / _BATCH_BYTES).alias("shares")
    locations = (
        referenced.select("digest", *_LOCATION_COLUMNS, num_salts)
        .dropna()
        .dropDuplicates(["digest"])
    )
    headers = read_records(revisits, max_gap_bytes).drop("payload")
    joined = save_table(
        join_on_keys(headers, locations, ["digest"], "left"), "warc-revisits"
    )

    salt = F.pmod(F.xxhash64("page_id", "url", "_metadata.row_index"), "shares")
    partitioned = _partition_by_file_chunk(
        joined.filter("file IS NOT NULL"), salt
    ).select(*headers.columns, *_LOCATION_COLUMNS)
    resolved = map_batches(
        partitioned, partial(_add_payloads, max_gap=max_gap_bytes), _RECORD_SCHEMA
    )
    unmatched = joined.filter("file IS NULL").select(*headers.columns)
    pages = read_records(responses, max_gap_bytes).union(resolved)
    return pages.unionByName(unmatched, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[Range], max_gap: int, max_span: int
) -> Iterator[list[Range]]:
    """Group sorted ``(offset, length)`` ranges into read requests."""
    request: list[Range] = []
    for offset, length in ranges:
        if request and (
            offset - sum(request[-1]) > max_gap
            or offset + length - request[0][0] > max_span
        ):
            yield request
            request = []
        request.append((offset, length))
    if request:
        yield request


def _partition_by_file_chunk(df: DataFrame, *salt_cols: Column) -> DataFrame:
    """Repartition by file chunk and any salt columns, sorting each partition by file and offset."""
    # Spark would size partitions by the index rows, which are much smaller than their records.
    total_bytes = df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES + 1
    )
    partitioned = df.repartition(
        num_partitions, "file", F.floor(F.col("offset") / _CHUNK_BYTES), *salt_cols
    )
    return partitioned.sortWithinPartitions("file", "offset")


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[Columns]:
    page_groups = (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_slices(batch["payload"])
    )
    for first_group in page_groups:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with byte_streams.open_output(f"{folder}/{file_name}") as archive:
            offset = archive.write(build_info_record(file_name, date))
            for pages in chain([first_group], page_groups):
                entries = []
                for page in pages:
                    length = archive.write(build_page_record(page, date))
                    metadata = page["url"], page["digest"], page["page_id"]
                    record_type = REVISIT if page["original"] else RESPONSE
                    entries.append((file_name, offset, length, *metadata, record_type))
                    offset += length
                yield list(zip(*entries))
                if offset >= max_file_bytes:
                    break


def _read_batches(batches: Iterable[pa.RecordBatch], max_gap: int) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records, buffered_bytes = [], 0
    for path, file_rows in groupby(rows, itemgetter(0)):
        for record in _read_ranges(path, map(itemgetter(1, 2), file_rows), max_gap):
            records.append(record)
            buffered_bytes += (
                len(record.payload or b"") + len(record.url) + len(record.digest)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield list(zip(*records))
                records, buffered_bytes = [], 0
    yield list(zip(*records))


def _add_payloads(batches: Iterator[pa.RecordBatch], max_gap: int) -> Iterator[Columns]:
    for batch in batches:
        pending = batch.drop_columns(_LOCATION_COLUMNS)
        for *_, payloads in filter(
            None, _read_batches([batch.select(_LOCATION_COLUMNS)], max_gap)
        ):
            yield *pending[: len(payloads)].columns, payloads
            pending = pending[len(payloads) :]


def _read_ranges(path: str, ranges: Iterable[Range], max_gap: int) -> Iterator[Record]:
    with byte_streams.open_input(path) as archive:
        for request in coalesce_ranges(ranges, max_gap, _CHUNK_BYTES):
            start = request[0][0]
            buffer = archive.read_at(sum(request[-1]) - start, start)
            for offset, length in request:
                try:
                    yield parse_record(buffer[offset - start : offset - start + length])
                except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
                    raise ValueError(f"damaged record at {offset} in {path}") from error
