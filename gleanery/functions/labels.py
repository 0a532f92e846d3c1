"""Labels and metrics derived from individual fields: age buckets, decades, states, song density."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.numbers import floor_divide
from gleanery.functions.text import count_items


def _round_down_to_ten(value: Column) -> Column:
    return floor_divide(value.try_cast("long"), 10) * 10


def age_bucket(age: Column) -> Column:
    """Return the ten-year bucket label for an age, e.g. ``20 - 29`` for 29."""
    lower_bound = _round_down_to_ten(age)
    return F.concat(
        lower_bound.cast("string"), F.lit(" - "), (lower_bound + 9).cast("string")
    )


def decade(year: Column) -> Column:
    """Return the decade label for a year, e.g. ``1990s`` for 1998, or null for invalid input."""
    return F.concat(_round_down_to_ten(year).cast("string"), F.lit("s"))


def extract_state(place_name: Column) -> Column:
    """Return the trimmed text after the last comma of a place name like ``Town, KY``.

    Returns null if there is no comma after the first character.
    """
    suffix = F.substring_index(place_name, ",", -1)
    stripped = F.regexp_extract(suffix, r"(?sU)\S(?:.*\S)?", 0)
    return F.when(F.locate(",", place_name, 2) > 0, stripped)


def segment_density(segment_starts: Column, duration: Column) -> Column:
    """Compute a song's audio segments per second from its comma-separated segment start times."""
    return F.try_divide(count_items(segment_starts, ","), duration)
