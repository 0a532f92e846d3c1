"""Writers for job outputs.

Reruns use Spark's overwrite mode to replace previous output, including partial output from an
interrupted run. Overwrite mode clears the target directory, so the writers reject a directory
that contains anything other than previous output in the same format.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, TimestampType

from gleanery.concurrency import run_concurrently
from gleanery.functions.times import format_iso_time
from gleanery.storage import files


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write unquoted TSV, preserving sort order across part files.

    Nulls are written as empty fields, timestamps as ISO-8601 in UTC, and arrays, maps and structs
    as JSON. Tabs and line breaks in strings are replaced with spaces to keep each row on one line.
    """
    fields = [F.coalesce(_as_text(field), F.lit("")) for field in rows.schema.fields]
    _get_overwrite_writer(rows.select(F.concat_ws("\t", *fields)), path, "txt").text(
        path
    )


def write_outputs(outputs: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each job output as TSV to ``<output_dir>/<name>``."""
    spark = next(iter(outputs.values())).sparkSession
    writes = [
        partial(write_tsv, df, f"{output_dir}/{name}") for name, df in outputs.items()
    ]
    run_concurrently(spark, writes)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, omitting null fields."""
    _get_overwrite_writer(rows, path, "json").json(path)


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet."""
    _get_overwrite_writer(rows, path, "parquet").parquet(path)


def write_partitioned(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write Parquet to ``path``, partitioned by ``partition_col``, in a single pass.

    Return a DataFrame that reads back all partitions.
    """
    _check_safe_to_overwrite(rows, path, f"{partition_col}=*")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_col).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _as_text(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return F.regexp_replace(value, r"[\t\r\n]", " ")
    if isinstance(field.dataType, TimestampType):
        return format_iso_time(value)
    if isinstance(field.dataType, AtomicType):
        return value.cast("string")
    return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def _get_overwrite_writer(
    rows: DataFrame, path: str, extension: str
) -> DataFrameWriter:
    _check_safe_to_overwrite(rows, path, f"part-*.{extension}*")
    return rows.write.mode("overwrite")


def _check_safe_to_overwrite(rows: DataFrame, path: str, output_glob: str) -> None:
    metadata_globs = "_SUCCESS,_temporary,.*.crc,.spark-staging-*"
    if not files.all_names_match(
        rows.sparkSession, path, f"{{{output_glob},{metadata_globs}}}"
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier output")
