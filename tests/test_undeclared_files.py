"""Tests for raw JSON field parsing and multiline CSV with per-file headers, on synthetic data."""

from __future__ import annotations

import csv
import io
import json
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.functions.json_text import parse_raw_fields
from gleanery.operators.columns import scan_array
from gleanery.session import session_settings
from gleanery.sources.csv_records import (
    MAX_RECORD_SETTING,
    read_csv_records,
    read_csv_with_headers,
)
from gleanery.sources.text_files import read_csv
from tests.support import (
    assert_rows_equal,
    evaluate,
    describe_executed_plan,
    collect_rows,
)

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


def test_scan_array_returns_all_intermediate_values(spark):
    arrays = [list(range(size)) for size in (0, 1, 64, 65, 200)]
    running_sums = scan_array(F.col("x"), F.lit(7), lambda total, value: total + value)
    expected = [list(accumulate(values, initial=7)) for values in arrays]
    assert evaluate(spark, running_sums, arrays, "array<int>") == expected


def test_parse_raw_fields_preserves_source_text(spark):
    rng = Random(1)
    literals = [
        "1.50",
        "0.0001",
        "12345678.5",
        "-0",
        "1E+400",
        "9" * 50,
        "true",
        "[]",
        "{ }",
    ]

    def whitespace():
        return rng.choice(["", "", " ", "\t\r\n"])

    def json_string():
        content = "".join(rng.choices('"\\,:{}[] a\n\0é😀', k=rng.randrange(5)))
        return json.dumps(content, ensure_ascii=rng.random() < 0.5)

    def json_value(depth):
        if depth and rng.random() < 0.3:
            nested = [json_value(depth - 1) for _ in range(2)]
            return rng.choice(
                [
                    f"[{whitespace()}{' ,'.join(nested)}]",
                    f"{{{json_string()}:{nested[0]} }}",
                ]
            )
        return rng.choice(
            [*literals, "null", '"null"', json_string(), json_string(), json_string()]
        )

    lines, expected = [], []
    for size in [*range(6)] * 60 + [300]:
        fields = [(json_string(), json_value(3)) for _ in range(size)]
        serialized = (
            f"{whitespace()}{key}{whitespace()}:{whitespace()}{raw_value}{whitespace()}"
            for key, raw_value in fields
        )
        lines.append(f"{whitespace()}{{{','.join(serialized)}}}{whitespace()}")
        expected.append({})
        for key, raw_value in fields:
            decoded = json.loads(raw_value) if raw_value[0] in '"n' else raw_value
            expected[-1].setdefault(json.loads(key), decoded)
    assert (
        list(map(dict, evaluate(spark, parse_raw_fields(F.col("x")), lines)))
        == expected
    )


def test_parse_raw_fields_returns_null_for_malformed_or_non_object_json(spark):
    lines = [
        None,
        "",
        "null",
        "1.50",
        "[1]",
        '{"a": 1',
        '{"a": 1} 2',
        "{'a': 1}",
        '{"a": 01}',
    ]
    assert evaluate(spark, parse_raw_fields(F.col("x")), lines) == [None] * len(lines)


@pytest.mark.parametrize(
    ("ending", "inner"), [("\n", ["\n", "\r\n", "\r"]), ("\r\n", ["\r\n"])]
)
def test_multiline_csv_is_read_across_multiple_partitions(
    spark, tmp_path, ending, inner
):
    rng, path = Random(2), tmp_path / "notes.csv"
    tokens = ["word", " ", ",", '"', '""', "é", *inner]
    rows = [
        [row_id, *("".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(2))]
        for row_id in range(600)
    ]
    rows[300][1] = f"1,no record,at all{ending}" * 400
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([["n", "a", "b"], *rows])
    schema = "n INT, a STRING, b STRING"
    expected_df = spark.read.csv(
        str(path), schema, header=True, escape='"', multiLine=True
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        actual_df = read_csv(spark.read, str(path), schema, header=True, multiline=True)
        assert_rows_equal(actual_df, expected_df)
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 5
    assert expected_df.count() == len(rows)


@pytest.mark.parametrize("block_lines", [1, 7])
def test_quote_handling_matches_python_csv_reader(spark, tmp_path, block_lines):
    rng = Random(block_lines)
    fields = [
        "a",
        "",
        '5" disk',
        '"x"y',
        '"a,b"',
        '"\n"',
        '"\n\n"',
        '"""\n"""',
        '",\n,"',
        '"\r"',
    ]
    lines = (",".join(rng.choices(fields, k=rng.randrange(4))) for _ in range(500))
    text = (
        "".join(line + rng.choice("\n\n\r") for line in lines) + 'z,"never\nclosed, as'
    )
    (tmp_path / "odd.csv").write_bytes(f"first\n{text}".encode())
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        records_df = read_csv_records(spark.read, str(tmp_path), block_lines)
    actual = [
        fields
        for _, fields in sorted(collect_rows(records_df.select("line_no", "fields")))
    ]
    assert actual == [["first"], *csv.reader(io.StringIO(text, newline=""))]


def test_oversized_record_from_unclosed_quote_fails_fast(spark, tmp_path):
    unclosed_record = '2,"stray\n' + "3,sound\n" * 1000
    (tmp_path / "broken.csv").write_text(f'n,note\n1,"two\nlines"\n{unclosed_record}')
    with session_settings(
        spark,
        SMALL_PARTITIONS_CONF | {MAX_RECORD_SETTING: str(len(unclosed_record) - 1)},
    ):
        with pytest.raises(
            ValueError, match=f"line 4 of .*broken.csv has {len(unclosed_record)} bytes"
        ):
            read_csv_records(spark.read, str(tmp_path), block_lines=50)
    with session_settings(spark, {MAX_RECORD_SETTING: str(len(unclosed_record))}):
        assert read_csv_records(spark.read, str(tmp_path)).count() == 3


def test_headers_are_resolved_per_file_with_unique_column_names(spark, tmp_path):
    (tmp_path / "1.csv").write_text("﻿a,b\n1,2\na,b\n", "utf-8")
    (tmp_path / "2.csv").write_text("\nb,,1,b,b_3,`c.d`\n3,4,5,6,7,8")
    (tmp_path / "3.csv").write_text("")
    records_df = read_csv_with_headers(spark.read, str(tmp_path)).filter(
        "NOT is_header"
    )
    assert_rows_equal(
        records_df.select("line_no", "names", "fields"),
        [
            (2, ["a", "b"], ["1", "2"]),
            (3, ["a", "b"], ["a", "b"]),
            (3, ["b", "1_", "1", "b_3_", "b_3", "`c.d`"], list("345678")),
        ],
    )


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_header_detection_avoids_sort_aggregate(spark, tmp_path, monkeypatch, text):
    dataframe_class = type(spark.range(0))
    plan_nodes = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        plan_nodes.extend(describe_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    (tmp_path / "early.csv").write_text("id,text\n" + f'1,"{text}"\n' * 50)
    (tmp_path / "late.csv").write_text("\n" * 20 + f'"{text}"\nx\n')
    (tmp_path / "blank.csv").write_text("\n\n")
    records_df = read_csv_with_headers(spark.read, str(tmp_path))
    expected = [(["id", "text"], ["id", "text"], True), ([text], [text], True)]
    expected += [(["id", "text"], ["1", text], False)] * 50 + [([text], ["x"], False)]
    assert_rows_equal(records_df.select("names", "fields", "is_header"), expected)
    plan_nodes.extend(describe_executed_plan(records_df))
    assert not [node for node in plan_nodes if node.startswith("SortAggregate")]
