"""Field-level data profiling for any table: completeness, cardinality and inferred type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, MapType

from gleanery.functions.text import is_full_match
from gleanery.operators.joins import attach_totals
from gleanery.sources.inference import iter_leaf_fields

# Regex patterns for type inference, ordered from the narrowest type to the widest.
_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "integer": r"[+-]?\d++",
    "decimal": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*|\w{3} \w{3} \d\d \d\d:\d\d:\d\d \S+ \d{4}",
    "json": r"(?s:\[.*\]|\{.*\})",
}

# Minimum fraction of a field's non-empty values that must match a type. The rest may be malformed.
_TYPE_MATCH_THRESHOLD = 0.95


def profile_fields(df: DataFrame) -> DataFrame:
    """Compute ``filled``, ``missing``, ``distinct_values`` and ``inferred_type`` per ``field``.

    Fields are atomic columns, struct leaves and every key found in a map, with dotted names such
    as ``place.name``. Arrays are skipped. All counts are exact, and one scan covers all fields.
    """
    value = F.col("value")
    atomic_names, cells = _unpivot_fields(df)
    # Add a null placeholder per field so that it is reported even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(atomic_names).cast("array<string>")), F.lit(None).cast("string")
    )
    counts = (
        cells.union(placeholders)
        .groupBy("field", "value")
        .agg(F.count(value).alias("uses"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0))

    non_empty = count_where(value != "")
    inferred_type = F.when(non_empty == 0, "empty")
    for name, pattern in _TYPE_PATTERNS.items():
        num_matches = count_where(is_full_match(value, pattern))
        inferred_type = inferred_type.when(
            num_matches >= _TYPE_MATCH_THRESHOLD * non_empty, name
        )
    field_stats = counts.groupBy("field").agg(
        F.sum("uses").alias("filled"),
        F.count(value).alias("distinct_values"),
        inferred_type.otherwise("text").alias("inferred_type"),
    )
    return attach_totals(field_stats, df.agg(F.count("*").alias("num_rows"))).select(
        "field",
        "filled",
        (F.col("num_rows") - F.col("filled")).alias("missing"),
        "distinct_values",
        "inferred_type",
    )


def _unpivot_fields(df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the atomic field names and a DataFrame with one ``(field, value)`` row per cell."""
    atomic_cells, map_cells = {}, []
    for path, data_type in iter_leaf_fields(df.schema):
        name = ".".join(path)
        column = F.col(".".join("`" + part.replace("`", "``") + "`" for part in path))
        if isinstance(data_type, AtomicType):
            atomic_cells[name] = _cell(F.lit(name), column)
        elif isinstance(data_type, MapType):
            map_cells.append(_map_cells(name, column))
    atomic_array = F.array(*atomic_cells.values()).cast(
        "array<struct<field:string,value:string>>"
    )
    return list(atomic_cells), df.select(F.inline(F.concat(atomic_array, *map_cells)))


def _map_cells(name: str, map_col: Column) -> Column:
    cells = F.transform(
        F.map_entries(map_col),
        lambda entry: _cell(F.concat(F.lit(f"{name}."), entry["key"]), entry["value"]),
    )
    return F.coalesce(cells, F.array())


def _cell(field: Column, value: Column) -> Column:
    return F.struct(field.alias("field"), value.cast("string").alias("value"))
