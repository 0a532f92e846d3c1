"""Test WARC round trips on synthetic pages and validate the files with an independent parser."""

from __future__ import annotations

import gzip
import hashlib
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from gleanery.llm import queries, warc
from gleanery.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_warc,
)
from tests.llm.corpus import make_article, make_df, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan_nodes, collect_rows

LARGE, SMALL = "é" * 50, "e" * 99
PAGES = [
    (5, "http://a.example/5", LARGE),
    (3, "http://a.example/3", LARGE),
    (9, "http://a.example/9", LARGE),
    (1, "http://a.example/1", SMALL),
    (2, "http://a.example/2", SMALL),
    (4, "http://a.example/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
]


def write(spark, rows, folder, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )
    return write_warc(pages_df, str(folder), **options)


def scan(path):
    """Yield each record's headers and content block sequentially, without using the index."""
    with gzip.open(path) as archive:
        while version := archive.readline():
            assert version == b"WARC/1.1\r\n"
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(archive.readline, b"\r\n"))
            )
            yield headers, archive.read(int(headers["Content-Length"]))
            assert archive.read(4) == b"\r\n\r\n"


def test_pages_round_trip_after_folder_is_moved(spark, tmp_path):
    write(spark, PAGES, tmp_path / "first")
    index_df = read_index(
        spark, str((tmp_path / "first").rename(tmp_path / "100% moved"))
    )
    expected = [
        (
            n,
            url,
            *(("revisit", 3) if n in (5, 9) else ("response", None)),
            html.encode(),
        )
        for n, url, html in PAGES
    ]
    assert_rows_equal(read_pages(index_df, index_df).drop("digest"), expected)
    assert_rows_equal(
        read_pages(index_df.filter("page_id = 9"), index_df).drop("digest"),
        expected[2:3],
    )
    assert collect_rows(
        read_records(index_df.filter("page_id = 9")).select("payload")
    ) == [(None,)]
    digests = [
        (url, hashlib.sha256(html.encode()).hexdigest()) for _, url, html in PAGES
    ]
    assert_rows_equal(index_df.select("url", "digest"), digests)


def test_files_are_valid_warc_and_revisits_reference_their_response(spark, tmp_path):
    write(spark, PAGES, tmp_path)
    archives = [list(scan(path)) for path in (tmp_path / "archives").iterdir()]
    assert all(records[0][0]["WARC-Type"] == "warcinfo" for records in archives)
    by_page = {
        record[0]["Page-ID"]: record for records in archives for record in records[1:]
    }
    assert len({headers["WARC-Record-ID"] for headers, _ in by_page.values()}) == len(
        PAGES
    )
    (response, response_block), (revisit, revisit_block) = by_page["3"], by_page["9"]
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert response_block == revisit_block + LARGE.encode()


def test_skewed_revisits_span_partitions_without_shuffling_payloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_BATCH_BYTES", 16 * 1024)
    rows = [
        (n, f"http://a.example/{n}", make_article(n % 200 if n % 3 else 999))
        for n in range(1200)
    ]
    index_df = write(spark, rows, tmp_path / "warc")
    pages_df = read_pages(index_df, index_df)
    exchanges = [
        node
        for node in get_executed_plan_nodes(pages_df)
        if "Exchange" in node.nodeName()
    ]
    assert exchanges and not [
        node for node in exchanges if "payload" in node.output().toString()
    ]
    assert (
        pages_df.filter("refers_to = 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )

    first_id_by_html, expected = {}, []
    for page_id, _, html in rows:
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(html),
                hashlib.sha256(html.encode()).hexdigest(),
                *type_and_ref,
            )
        )
    input_df = make_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    input_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_revisit_without_response_has_no_payload(spark, tmp_path):
    index_df = write(spark, PAGES, tmp_path).filter("page_id = 9")
    assert collect_rows(
        read_pages(index_df, index_df).select("refers_to", "payload")
    ) == [(3, None)]


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 70), (110, 30), (140, 500)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_span=100)) == [
        [(0, 10), (10, 10), (25, 5)],
        [(36, 4), (40, 70)],
        [(110, 30)],
        [(140, 500)],
    ]


def test_archives_roll_over_at_max_file_bytes(spark, tmp_path):
    rows = [(n, None, make_article(n, 1200)) for n in range(8)]
    index_df = write(spark, rows, tmp_path, max_file_bytes=1)
    assert index_df.select("file").distinct().count() == 8
    result_df = read_records(index_df).select("page_id", "payload")
    assert_rows_equal(result_df, [(n, html.encode()) for n, _, html in rows])


def test_reports_corrupt_archive_and_ignores_unindexed_files(spark, tmp_path):
    index_df = write(spark, PAGES[:1], tmp_path)
    (archive,) = (tmp_path / "archives").iterdir()
    (tmp_path / "archives" / "lost-attempt.warc.gz").write_bytes(b"cut off")
    assert read_records(index_df).count() == 1
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match=f"damaged record at .*{archive.name}"):
        read_records(index_df).collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark, PAGES, tmp_path)


def test_edge_case_rows(spark, tmp_path):
    rows = [(None, None, None), (1, "", ""), (None, "a", LARGE), (2, "c d\r\né", LARGE)]
    index_df = write(spark, [*rows, (2, "b", LARGE), (2, "b", LARGE)], tmp_path)
    assert_rows_equal(
        read_pages(index_df, index_df).drop("digest"),
        [
            (None, "about:blank", "response", None, b""),
            (1, "about:blank", "response", None, b""),
            (None, "a", "revisit", 2, LARGE.encode()),
            (2, "c%20d%0D%0A%C3%A9", "revisit", 2, LARGE.encode()),
            *[(2, "b", "response", None, LARGE.encode())] * 2,
        ],
    )


def test_empty_table(spark, tmp_path):
    index_df = write(spark, [], tmp_path)
    assert read_pages(index_df, index_df).isEmpty()
