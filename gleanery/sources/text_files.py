"""Readers for TSV, CSV and JSON Lines files.

Each takes ``spark.read`` or ``spark.readStream``, and a file, directory or glob pattern. Files
ending in ``.gz`` or ``.bz2`` are decompressed. Values that cannot be parsed as their declared type
become null instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from gleanery.functions.numbers import parse_integer_part
from gleanery.operators.columns import compute_once
from gleanery.sources.csv_records import read_csv_records, read_csv_with_headers

Reader = DataFrameReader | DataStreamReader


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_tsv(
    reader: Reader, path: str, schema: StructType | str, open_ended: bool = False
) -> DataFrame:
    """Read unquoted TSV, mapping fields by position and parsing nested fields as JSON.

    Empty and missing fields are null. Unlike Spark's CSV source, this keeps lines whose fields are
    all empty. Extra fields are dropped, or kept in the last column if ``open_ended`` is set.
    """
    fields = as_struct(schema).fields
    parts = F.split("value", "\t", len(fields) if open_ended else len(fields) + 1)
    return compute_once(reader.text(path), "_parts", parts).select(
        *(
            _parse_as_type(
                F.nullif(F.get("_parts", index), F.lit("")), field.dataType
            ).alias(field.name)
            for index, field in enumerate(fields)
        )
    )


def read_csv(
    reader: Reader,
    path: str,
    schema: StructType | str,
    header: bool,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV, mapping fields by position. Quotes inside quoted fields are escaped by doubling.

    ``header`` skips the first line of every file. ``multiline`` allows line breaks in quoted
    fields, at the cost of a shuffle for batch reads or one task per file for streaming reads.
    """
    fields = as_struct(schema).fields
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )
    if multiline and isinstance(reader, DataFrameReader):
        records_df = (read_csv_with_headers if header else read_csv_records)(
            reader, path
        )
        data_df = records_df.filter("size(fields) > 0" + " AND NOT is_header" * header)
        df = data_df.select(
            *(F.get("fields", i).alias(field.name) for i, field in enumerate(fields))
        )
    else:
        df = reader.schema(string_schema).csv(
            path, header=header, escape='"', multiLine=multiline
        )
    return df.select(
        *(
            _parse_as_type(F.nullif(df[field.name], F.lit("")), field.dataType).alias(
                field.name
            )
            for field in fields
        )
    )


def read_json(
    reader: Reader, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines with the given schema, or infer one from the full input.

    With a schema, undeclared fields are ignored, quoted numbers are accepted, and objects nested
    in a string-valued map are preserved as JSON strings.
    """
    if schema is None:
        return reader.json(path, samplingRatio=1.0, mode="DROPMALFORMED")
    fields = as_struct(schema).fields
    atomic_fields = {
        field.name: field for field in fields if isinstance(field.dataType, AtomicType)
    }
    raw_fields = [
        StructField(f.name, StringType()) if f.name in atomic_fields else f
        for f in fields
    ]
    df = reader.schema(StructType(raw_fields)).json(path)
    return df.withColumns(
        {
            name: _parse_as_type(df[name], field.dataType)
            for name, field in atomic_fields.items()
        }
    )


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer_part(text, data_type)
    if isinstance(data_type, AtomicType):
        return text.try_cast(data_type)
    return F.from_json(text, data_type)
