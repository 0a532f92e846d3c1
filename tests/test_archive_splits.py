"""Test split reads of archives and filter pushdown ahead of body decoding, using synthetic pages."""

from __future__ import annotations

import gzip
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from gleanery.sources import arc, arc_records
from gleanery.sources.arc import read_arc, read_arc_permissive
from gleanery.sources.gzip_members import open_split
from tests.support import assert_rows_equal, get_executed_plan_nodes, collect_rows
from tests.test_sources import arc_record

RESPONSE = b"HTTP/1.1 200 OK\r\n\r\n"
PAGES = [
    (f"http://{'abc'[n % 3]}.example/{n}", Random(n).randbytes(900).hex())
    for n in range(900)
]
RECORDS = [arc_record(url, RESPONSE + html.encode()) for url, html in PAGES]
GZIPPED_RECORDS = b"".join(map(gzip.compress, RECORDS))

# A record whose body is itself an archive. Its gzip members appear verbatim in the outer file.
NESTED_ARCHIVE_RECORD = gzip.compress(
    arc_record("http://a.example/inner.arc.gz", RESPONSE + GZIPPED_RECORDS), 0
)


@pytest.fixture
def archive(tmp_path):
    (tmp_path / "large.arc.gz").write_bytes(GZIPPED_RECORDS)
    return str(tmp_path / "large.arc.gz")


def gzip_in_fixed_chunks(content):
    return b"".join(
        gzip.compress(content[offset : offset + 5000])
        for offset in range(0, len(content), 5000)
    )


@pytest.mark.parametrize("split_bytes", [20_011, 300_000])
@pytest.mark.parametrize(
    "content",
    [
        pytest.param(GZIPPED_RECORDS, id="a member per record"),
        pytest.param(gzip.compress(b"".join(RECORDS)), id="one member"),
        pytest.param(
            gzip_in_fixed_chunks(b"".join(RECORDS)), id="members that cut records"
        ),
        pytest.param(
            GZIPPED_RECORDS + NESTED_ARCHIVE_RECORD + GZIPPED_RECORDS,
            id="an archive inside",
        ),
        pytest.param(
            GZIPPED_RECORDS + NESTED_ARCHIVE_RECORD, id="an archive at the end"
        ),
        pytest.param(
            GZIPPED_RECORDS + bytes(50_000) + gzip.compress(b"") + GZIPPED_RECORDS,
            id="padding",
        ),
    ],
)
def test_splits_cover_every_byte_exactly_once(content, split_bytes):
    file = pa.BufferReader(content)
    split_indices = range(len(content) // split_bytes + 1)
    splits = (
        open_split(file, n, split_bytes, arc_records.begins_with_record)
        for n in split_indices
    )
    content_matches = b"".join(split.read() for split in splits) == gzip.decompress(
        content
    )
    assert content_matches


def test_single_archive_is_split_across_partitions(spark, archive):
    pages_df = read_arc(spark.read, archive, split_bytes=len(GZIPPED_RECORDS) // 5 + 1)
    rows = collect_rows(pages_df.select("url", "html", F.spark_partition_id()))
    assert_rows_equal([row[:2] for row in rows], PAGES)
    assert all(
        150 < [row[2] for row in rows].count(partition_id) < 210
        for partition_id in range(5)
    )


def test_pushed_filter_does_not_leak_into_other_queries(spark, archive):
    pages_df = read_arc(
        spark.read, archive, "url LIKE 'http://b.%' AND status_code = 200"
    )
    filtered_df = pages_df.filter("NOT contains(url, '7')")
    expected = [
        page for page in PAGES if page[0].startswith("http://b.") and "7" not in page[0]
    ]
    assert_rows_equal(filtered_df.select("url", "html"), expected)
    assert (
        pages_df.count() == 300
        and filtered_df.union(pages_df).count() == len(expected) + 300
    )


def test_url_filter_pushdown_decodes_only_matching_bodies(spark, archive, monkeypatch):
    urls = (PAGES[5][0], PAGES[800][0])
    decoded_bodies = []
    predicate = F.col("url").isin(*urls, PAGES[7][0]) & ~F.col("url").endswith("7")
    scan = get_executed_plan_nodes(read_arc(spark.read, archive, predicate))[-1]
    assert scan.metrics().apply("numOutputRows").value() == 2

    monkeypatch.setattr(
        arc_records,
        "_decoded",
        lambda headers, body: decoded_bodies.append(body.decode()),
    )
    split = arc._Split(f"file:{archive}", 0, len(GZIPPED_RECORDS))
    url_filter = datasource.In(("url",), urls)
    list(arc._read_split(split, pa.schema({"url": pa.string()}), [url_filter]))
    assert decoded_bodies == [PAGES[5][1], PAGES[800][1]]


def test_permissive_read_skips_only_remainder_of_corrupt_split(spark, tmp_path):
    # Deliberately corrupt the archive near the start.
    (tmp_path / "a.arc.gz").write_bytes(
        GZIPPED_RECORDS[:10_000] + b"?" * 99 + GZIPPED_RECORDS[10_099:]
    )
    df = read_arc_permissive(
        spark.read, str(tmp_path), split_bytes=len(GZIPPED_RECORDS) // 3 + 1
    )
    ((page_count, corrupt_count),) = collect_rows(
        df.agg(F.count("url"), F.count("damaged_archive"))
    )
    assert 590 < page_count < 630 and corrupt_count == 1


def test_archives_can_be_read_as_streaming_source(spark, archive, tmp_path):
    writer = read_arc(spark.readStream, f"{tmp_path}/*.gz").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("url", "html"), PAGES
    )
