"""Tests for readers on hand-written files and for writer idempotency. All data is synthetic."""

from __future__ import annotations

import bz2
import gzip
import json
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from gleanery.plans.crawl import run_crawl_load
from gleanery.session import session_settings
from gleanery.sources import schemas, sinks
from gleanery.sources.access_log import parse_access_log, read_numbered_log_lines
from gleanery.sources.app_log import parse_log_payloads, read_app_log
from gleanery.sources.arc import read_arc
from gleanery.sources.datasets import load, spread
from gleanery.sources.inference import infer_json_fields
from gleanery.sources.text_files import read_csv, read_tsv
from tests.support import assert_rows_equal, read_lines, collect_rows

ARC_DESCRIPTION = b"filedesc://a.arc 0.0.0.0 20130101000000 text/plain 9\n1 0 test\n\n"


def arc_record(url: str, response: bytes) -> bytes:
    return (
        f"{url} 192.0.2.1 20130102030405 text/html {len(response)}\n".encode()
        + response
        + b"\n"
    )


def test_tsv_handles_globs_compression_and_ragged_rows(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b'u1\t1\t"open \\ \r\n\t\t\n')
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("u2\t2\té\textra\n".encode()))
    (tmp_path / "c.log.bz2").write_bytes(bz2.compress(b"u3\n"))
    (tmp_path / "notes.txt").write_text("not a log\n")
    assert_rows_equal(
        load(spark, "searches", f"{tmp_path}/*.log*"),
        [
            ("u1", "1", '"open \\ '),
            (None, None, None),
            ("u2", "2", "é"),
            ("u3", None, None),
        ],
    )


def test_unparseable_numbers_become_null(spark, tmp_path):
    (tmp_path / "n.tsv").write_text(
        f"-5.00\t{2**63 - 1}\tnan\nfive\t{2**63}\tx\n{2**31}\tnan\t\n"
    )
    assert_rows_equal(
        read_tsv(spark.read, str(tmp_path), "small int, large long, real double"),
        [(-5, 2**63 - 1, float("nan")), (None, None, None), (None, None, None)],
    )


def test_csv_skips_every_header_and_unquotes_fields(spark, tmp_path):
    (tmp_path / "1.csv").write_text('"NAME","DELAY",\n" a,""b""\\",-5.00,\n"",soon,\n')
    (tmp_path / "2.csv").write_text('"NAME","DELAY",\nshort\n')
    assert_rows_equal(
        read_csv(spark.read, str(tmp_path), "name string, delay int", header=True),
        [(' a,"b"\\', -5), (None, None), ("short", None)],
    )


def test_loads_raw_posts_with_nested_objects_and_inconsistent_types(spark, tmp_path):
    post = {
        "id_str": "1",
        "user": {"id_str": "9", "followers_count": 3},
        "place": {"box": {"sides": [1, 2]}},
        "retweet_count": "4",
        "favorited": False,
        "undeclared": [],
    }
    lines = [json.dumps(post), '{"id_str": "2", "place": 5, "retweet_count": "100+"}']
    (tmp_path / "posts.json").write_text("\n".join(lines))
    posts = load(spark, "posts", str(tmp_path))
    assert len(posts.columns) == 18
    assert_rows_equal(
        posts.select(
            "id_str",
            "author.followers_count",
            "place.box",
            "retweet_count",
            "favorited",
        ),
        [("1", "3", '{"sides": [1, 2]}', 4, "false"), ("2", None, None, None, None)],
    )


def test_schema_inference_finds_rare_fields_and_preserves_case(spark, tmp_path):
    lines = ['{"a": {"id": "1"}}'] * 3000 + [
        '{"a": {"ID": 2}, "b": [], "c": 1.5}',
        "{cut",
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    assert_rows_equal(
        infer_json_fields(spark, str(tmp_path)),
        [("a.id", "string"), ("a.ID", "integer"), ("b", "array"), ("c", "number")],
    )


def test_app_log_preserves_tabs_in_message(spark, tmp_path):
    (tmp_path / "log.tsv").write_text(
        '7\tweb\t[w1] hit{"user"\t"a\tb", "x"\t1}\n8\tweb\thit{\n9\n'
    )
    log_df = read_app_log(
        spark.read, str(tmp_path), "id long, program string, message string"
    )
    assert log_df.count() == 3
    assert collect_rows(parse_log_payloads(log_df, "hit", "user string")) == [
        (7, "web", "a: b")
    ]


def test_parses_access_log_fields(spark):
    line = 'h.example - ann [01/Jun/2013:00:00:01 -0400] "GET /a"b HTTP/1.0" 200 -'
    lines = spark.createDataFrame(
        [(line,), (line.replace("/a", "/a b"),)], "line string"
    )
    expected_time = datetime(2013, 6, 1, 4, 0, 1)
    assert collect_rows(parse_access_log(lines).drop("line")) == [
        (
            True,
            "h.example",
            "-",
            "ann",
            expected_time,
            "GET",
            '/a"b',
            "HTTP/1.0",
            200,
            None,
        ),
        (False, *[None] * 9),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    text = "".join(f"{i}\n" for i in range(1, 2001))
    (tmp_path / "plain.log").write_text(text)
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress(text.encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_rows(read_numbered_log_lines(spark, str(tmp_path)))
    assert len(set(lines)) == 4000
    assert all(line_no == int(line) for _, line_no, line in lines)


def test_no_lines_are_lost_when_split_size_changes_before_evaluation(spark, tmp_path):
    (tmp_path / "plain.log").write_text("".join(f"{i}\n" for i in range(1, 2001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_numbered_log_lines(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1700"}):
        assert_rows_equal(lines.drop("log_file"), [(i, str(i)) for i in range(1, 2001)])


def test_reads_plain_and_individually_gzipped_arc_records(spark, tmp_path):
    header_like_body = (
        "\r\n\r\né\nhttp://b.example/ 192.0.2.1 20130102030405 text/html 5\n"
    )
    latin1_response = (
        b"HTTP/1.0 404 Gone\nContent-Type: text/html; charset=ISO-8859-1\n\ncaf\xe9"
    )
    records = [
        ARC_DESCRIPTION,
        arc_record(
            "http://a.example/",
            b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + header_like_body.encode(),
        ),
        arc_record("http://a.example/with space", latin1_response),
        arc_record("http://a.example/empty", b"HTTP/1.1 304 Same\r\n\r\n"),
        arc_record("dns:a.example", b"no http \xff"),
    ]
    (tmp_path / "plain.arc").write_bytes(b"".join(records))
    (tmp_path / "packed.arc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    pages = read_arc(spark.read, f"{tmp_path}/*.arc*")
    assert pages.schema == spark.createDataFrame([], schemas.CRAWL).schema
    expected = [
        ("http://a.example/", 200, len(header_like_body.encode()), header_like_body),
        ("http://a.example/with space", 404, 4, "café"),
        ("http://a.example/empty", 304, 0, ""),
        ("dns:a.example", None, 9, "no http \ufffd"),
    ]
    assert_rows_equal(
        pages.select("url", "status_code", "content_length", "html"), expected * 2
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    record = arc_record("http://a.example/", b"HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "cut.arc").write_bytes(ARC_DESCRIPTION + record[:-4])
    with pytest.raises(PythonException, match="damaged archive .*cut.arc"):
        read_arc(spark.read, str(tmp_path)).collect()


def test_crawl_load_reports_corrupt_archives_and_loads_valid_records(spark, tmp_path):
    record = arc_record("http://a.example/", b"HTTP/1.1 200 OK\r\n\r\nbody")
    archives = {
        "sound 100%.arc": record * 2,
        "cut.arc": record + record[:-4],
        "cut.arc.gz": gzip.compress(record) + gzip.compress(record)[:20],
        "vast.arc": record.replace(b" 23\n", b" 99999999999\n"),
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    run_crawl_load(spark, f"{tmp_path}/*.arc*", f"{tmp_path}/out")
    assert load(spark, "crawl", f"{tmp_path}/out/crawl/kind=pages").count() == 4
    corrupt_archives = spark.read.parquet(
        f"{tmp_path}/out/crawl/kind=damaged"
    ).collect()
    assert {row.damaged_archive.rpartition("/")[2] for row in corrupt_archives} == set(
        list(archives)[1:]
    )


def test_archive_is_not_loaded_as_single_binary_value(spark, tmp_path):
    record = arc_record(
        "http://a.example/", b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 1_000_000
    )
    (tmp_path / "large.arc.gz").write_bytes(gzip.compress(record) * 40)
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert read_arc(spark.read, str(tmp_path)).count() == 40


def test_only_inputs_with_few_splits_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(parallelism):
        (tmp_path / f"{i}.gz").write_bytes(gzip.compress(b"line\n"))
    single_file_df = spark.read.text(f"{tmp_path}/0.gz")
    all_files_df = spark.read.text(str(tmp_path))
    assert spread(single_file_df, f"{tmp_path}/0.gz") is single_file_df
    assert (
        spread(single_file_df, f"{tmp_path}/0.gz", min_bytes=0).rdd.getNumPartitions()
        == parallelism
    )
    assert spread(all_files_df, str(tmp_path), min_bytes=0) is all_files_df


def test_tsv_round_trip_with_nested_fields(spark, tmp_path):
    schema = "name string, n long, items array<struct<uri:string,size:long>>"
    rows = [
        (' "a\\ ', 1, [("x\ty", None)]),
        (None, None, None),
        ("two\tlines\n", 2, []),
    ]
    sinks.write_tsv(spark.createDataFrame(rows, schema), f"{tmp_path}/out")
    assert read_lines(tmp_path / "out")[0] == [
        ' "a\\ ',
        "1",
        '[{"uri":"x\\ty","size":null}]',
    ]
    expected = spark.createDataFrame([*rows[:2], ("two lines ", 2, [])], schema)
    assert_rows_equal(read_tsv(spark.read, f"{tmp_path}/out", schema), expected)


def test_rerun_overwrites_complete_and_partial_output(spark, tmp_path):
    sinks.write_outputs({"a": spark.range(50), "b": spark.range(3)}, str(tmp_path))
    (tmp_path / "a" / "_temporary" / "0").mkdir(parents=True)
    sinks.write_outputs({"a": spark.range(7, 8), "b": spark.range(0)}, str(tmp_path))
    assert read_lines(tmp_path / "a") == [["7"]]
    assert read_lines(tmp_path / "b") == []


def test_rerun_removes_stale_partitions(spark, tmp_path):
    df = spark.createDataFrame([("up", 1), ("down", 2)], "side string, n int")
    for subset_df in (df, df.filter("n = 1"), df.filter("n = 0")):
        assert_rows_equal(
            sinks.write_partitioned(subset_df, f"{tmp_path}/out", "side"), subset_df
        )


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    for target in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            sinks.write_tsv(spark.range(1), str(target))
    assert (tmp_path / "thesis.txt").read_text() == "precious"
