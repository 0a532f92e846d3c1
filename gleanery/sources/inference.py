"""Schema inference for JSON Lines data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gleanery.functions.json_text import parse_raw_fields
from gleanery.operators.columns import compute_once
from gleanery.sources.text_files import read_json

# Maps inferred Spark types to JSON type names. Integers over 64 bits are inferred as decimals.
_JSON_TYPES = {
    "string": "string",
    "long": "integer",
    "decimal": "integer",
    "double": "number",
    "boolean": "boolean",
    "array": "array",
}


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and data type of every non-struct field."""
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            for path, data_type in iter_leaf_fields(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def read_json_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with an inferred schema, allowing keys that differ only in case.

    Spark rejects such keys unless the session is case-sensitive, so the returned DataFrame belongs
    to a new session. The caller's session is not modified.
    """
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    return read_json(case_sensitive_spark.read, path)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank ``line`` with a ``members`` map of its fields (null for non-objects).

    No schema is declared or inferred, and values are not re-serialized. See ``parse_raw_fields``.
    """
    lines_df = spark.read.text(path).select(F.col("value").alias("line"))
    non_blank_df = lines_df.filter(F.col("line").rlike(r"\S"))
    return compute_once(non_blank_df, "members", parse_raw_fields(F.col("line")))


def infer_json_fields(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``json_type`` of every leaf field, inferred without sampling."""
    schema = read_json_with_inferred_schema(spark, path).schema
    leaf_fields = [
        (".".join(field_path), _JSON_TYPES[data_type.typeName()])
        for field_path, data_type in iter_leaf_fields(schema)
    ]
    return spark.createDataFrame(leaf_fields, "path STRING, json_type STRING")
