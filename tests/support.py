"""Helpers shared by the tests: table locations, result comparison and plan inspection."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from typing import Any

import duckdb
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from gleanery.concurrency import run_concurrently


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in a folder, and return its columns and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return columns, [tuple(map(_normalize_value, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(result) if isinstance(result, DataFrame) else result,
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that a DataFrame's columns and rows match a DuckDB query, and return the row count."""
    columns, rows = run_sql(sql, folder)
    assert df.columns == columns
    assert_rows_equal(df, rows)
    return len(rows)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], sql: str, folders: list[str]
) -> list[int]:
    """Check a query against DuckDB on several datasets concurrently, and return each row count."""

    def check_folder(folder: str) -> int:
        return assert_matches_sql(query(spark, folder), sql, folder)

    return run_concurrently(
        spark, [partial(check_folder, folder) for folder in folders]
    )


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each value, preserving input order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def read_lines(folder: Path | str) -> list[list[str]]:
    """Read TSV part files and return the fields of each line, in the order written."""
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(folder).glob("part-*"))
    )
    return [line.split("\t") for line in text.split("\n")[:-1]]


def describe_executed_plan(df: DataFrame) -> list[str]:
    """Execute a DataFrame and describe each node from :func:`get_executed_plan_nodes`."""
    return [node.simpleString(1000) for node in get_executed_plan_nodes(df)]


def get_executed_plan_nodes(df: DataFrame) -> list[JavaObject]:
    """Execute a DataFrame and return its physical plan nodes, from the root to the leaves.

    A reused exchange and its subtree are listed only once.
    """
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = []
    seen_ids = set()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith("Reused"):
            stack.append(node.child())
        elif node.id() not in seen_ids:
            seen_ids.add(node.id())
            nodes.append(node)
            for inputs in (node.children(), node.subqueries()):
                stack += [inputs.apply(index) for index in range(inputs.size())]
    return nodes
