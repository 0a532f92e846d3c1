"""Data profiling for raw files with no declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import is_full_match
from gleanery.operators.joins import attach_totals
from gleanery.parameters import ParameterError
from gleanery.sources.csv_records import read_csv_with_headers
from gleanery.sources.inference import read_raw_json
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import materialize

_CELLS_TYPE = "array<struct<field:string,value:string>>"

# A type is inferred only if all non-empty values match its pattern. Ordered narrowest first.
_TYPE_PATTERNS = {"integer": "-?[0-9]++", "decimal": r"-?[0-9]++(?:\.[0-9]++)?"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records as ``cells`` keyed by each file's header.

    ``readable`` is false when a record's field count differs from the header's. Header rows only
    declare fields and are not counted as records. A blank line is an empty record in a
    single-column file and is skipped otherwise.
    """
    rows = read_csv_with_headers(spark.read, path)
    num_fields = F.size("fields")
    num_columns = F.size("names")
    is_readable = F.when(
        ~F.col("is_header"), F.greatest(num_fields, F.lit(1)) == num_columns
    )
    cells = F.arrays_zip(
        "names", F.when(is_readable, F.col("fields")).otherwise(F.array())
    )
    return _to_records(
        rows.filter((num_fields > 0) | (num_columns == 1)), cells, is_readable
    )


def tsv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read unquoted TSV lines as ``cells`` keyed by zero-based column index."""
    cells = F.transform(
        F.split("value", "\t"), lambda value, index: F.struct(index, value)
    )
    return _to_records(spark.read.text(path), cells, F.lit(True))


def json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank JSON lines as key-value ``cells``. Only JSON objects are ``readable``."""
    lines = read_raw_json(spark, path)
    return _to_records(lines, F.map_entries("members"), F.isnotnull("members"))


LOADERS = {"csv": csv_records, "tsv": tsv_records, "json": json_records}


def profile_records(records: DataFrame, infer_types: bool = True) -> DataFrame:
    """Profile each field of a loader's records, computing exact counts in a single scan.

    Empty values count as ``missing``. If ``infer_types`` is false, every non-empty field is
    reported as ``string``.
    """
    value, occurrences = F.col("value"), F.col("uses")
    # Count lines through a sentinel cell with a null field name and the readable flag as its value.
    sentinel_cell = F.array(F.struct(F.lit(None), "readable")).cast(_CELLS_TYPE)
    cells = records.select(
        F.inline(F.concat(sentinel_cell, F.coalesce("cells", F.array())))
    )
    value_counts = cells.groupBy("field", "value").agg(F.count("*").alias("uses"))

    is_non_empty = value != ""
    inferred_type = F.when(F.count_if(is_non_empty) == 0, "empty")
    for type_name, pattern in _TYPE_PATTERNS.items() if infer_types else ():
        inferred_type = inferred_type.when(
            F.count_if(is_non_empty & ~is_full_match(value, pattern)) == 0, type_name
        )
    field_stats = materialize(
        value_counts.groupBy(
            "field", F.when(F.isnull("field"), value).alias("readable")
        ).agg(
            _sum_where(is_non_empty, occurrences).alias("filled"),
            F.count_if(is_non_empty).alias("distinct_values"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
    )
    line_counts = field_stats.agg(
        _sum_where(F.col("readable") == "true", F.col("filled")).alias("num_records"),
        _sum_where(F.col("readable") == "false", F.col("filled")).alias("bad_lines"),
    )
    missing_count = (F.col("num_records") - F.col("filled")).alias("missing")
    return attach_totals(field_stats.filter(F.isnotnull("field")), line_counts).select(
        "field",
        "filled",
        missing_count,
        "distinct_values",
        "inferred_type",
        "bad_lines",
    )


def run_file_profile(
    spark: SparkSession,
    loader: str,
    input_path: str,
    output_path: str,
    infer_types: bool = True,
) -> DataFrame:
    """Report the completeness, cardinality and type of each field in csv, tsv or json files."""
    if loader not in LOADERS:
        raise ParameterError(
            f"LOADER must be one of {', '.join(LOADERS)}, not {loader!r}"
        )
    profile = profile_records(LOADERS[loader](spark, input_path), infer_types)
    write_outputs({"file_profile": profile.orderBy("field")}, output_path)
    return profile


def _to_records(df: DataFrame, cells: Column, is_readable: Column) -> DataFrame:
    return df.select(
        cells.cast(_CELLS_TYPE).alias("cells"), is_readable.alias("readable")
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
