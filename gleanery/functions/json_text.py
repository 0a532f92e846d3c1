"""Strict parsing of JSON stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gleanery.operators.columns import let, scan_array

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_WHITESPACE = " \t\r\n"

# Matches JSON text up to and including the next bracket or comma outside a string literal.
_JSON_SEGMENT = rf'(?:{_STRING}|[^"{{}}\[\],]++)*+[{{}}\[\],]'


def parse_json(text: Column, schema: DataType) -> Column:
    """Parse text as exactly one JSON value matching the schema, or return null.

    ``from_json`` alone returns partial results for malformed values and ignores trailing content
    after valid ones. The text is therefore wrapped in an envelope object whose last field is parsed
    only if the value is valid. It must also parse as the only element of an array, which rejects
    trailing content that the envelope would accept, such as injected fields.
    """
    envelope = (
        StructType()
        .add("value", schema)
        .add("end", BooleanType())
        .add("broken", "string")
    )
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":true}'))
    # Bind the envelope to a lambda variable via a one-element array so it is parsed only once.
    validated = F.transform(
        F.array(F.from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)),
        lambda parsed: F.when(
            parsed["end"] & parsed["broken"].isNull(), parsed["value"]
        ),
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_single_value, validated[0])


def extract_field_values(text: Column, field_name: str) -> Column:
    """Extract a field from every object in a JSON array, as strings.

    Elements without the field are skipped. Returns null if the text is malformed or has no object.
    """
    schema = StructType().add(field_name, StringType())
    # One non-object element fails the parse of the whole array, so fall back to per-element parsing.
    parsed_elements = F.transform(
        parse_json(text, ArrayType(StringType())),
        lambda element: F.from_json(element, schema),
    )
    objects = F.coalesce(parse_json(text, ArrayType(schema)), parsed_elements)
    return F.when(text.contains("{"), F.array_compact(objects[field_name]))


def parse_raw_fields(text: Column) -> Column:
    """Parse a JSON object into a map of keys to raw value text. Returns null for non-objects.

    Spark's parser reserializes values, turning ``1.50`` into ``1.5`` and ``0.0001`` into
    ``1.0E-4``. This function preserves numbers, booleans, arrays and objects verbatim. Strings are
    decoded, and ``null`` becomes null. For duplicate keys, the first value is kept.
    """

    def to_map(entries: Column) -> Column:
        def deduplicate_by_key(keys: Column) -> Column:
            unique = F.filter(
                entries, lambda entry, i: F.array_position(keys, entry.key) == i + 1
            )
            return F.when(
                F.size(F.array_distinct(keys)) == F.size(keys), entries
            ).otherwise(unique)

        return F.map_from_entries(let(entries["key"], deduplicate_by_key))

    segments = F.regexp_extract_all(
        F.btrim(text, F.lit(_WHITESPACE)), F.lit(_JSON_SEGMENT), 0
    )
    entries = F.transform(let(segments, _split_top_level_fields), _parse_field)
    is_object = parse_json(text, MapType(StringType(), StringType())).isNotNull()
    return F.when(is_object, let(entries, to_map))


def _split_top_level_fields(stretches: Column) -> Column:
    """Concatenate the segments of a valid JSON object and split on its top-level commas."""

    def update_depth(depth: Column, segment: Column) -> Column:
        is_opening = segment.endswith("{") | segment.endswith("[")
        return depth + F.when(is_opening, 1).when(segment.endswith(","), 0).otherwise(
            -1
        )

    def split_fields(depths: Column) -> Column:
        def mark_delimiter(segment: Column, index: Column) -> Column:
            # Valid JSON has no raw NUL, so it can safely replace top-level brackets and commas.
            terminated = F.concat(F.left(segment, F.length(segment) - 1), F.lit("\0"))
            return F.when(depths[index] + depths[index + 1] <= 2, terminated).otherwise(
                segment
            )

        joined = F.array_join(F.transform(stretches, mark_delimiter), "")
        return F.regexp_extract_all(joined, F.lit(r'"[^\x00]*+'), 0)

    return let(scan_array(stretches, F.lit(0), update_depth), split_fields)


def _parse_field(source: Column) -> Column:
    def split_key_value(key_prefix: Column) -> Column:
        value = F.btrim(F.substr(source, F.length(key_prefix) + 1), F.lit(_WHITESPACE))
        key = F.rtrim(key_prefix, F.lit(f":{_WHITESPACE}"))
        return F.struct(
            let(key, _decode_value).alias("key"),
            let(value, _decode_value).alias("value"),
        )

    return let(F.regexp_extract(source, rf"\A{_STRING}\s*+:", 0), split_key_value)


def _decode_value(source: Column) -> Column:
    unescaped = F.from_json(F.concat(F.lit("["), source, F.lit("]")), "ARRAY<STRING>")[
        0
    ]
    return (
        F.when(~source.startswith('"'), F.when(source != "null", source))
        .when(source.contains("\\"), unescaped)
        .otherwise(F.substr(source, F.lit(2), F.length(source) - 2))
    )
