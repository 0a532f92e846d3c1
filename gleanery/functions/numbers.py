"""Numeric parsing of untrusted text, imputation and ratios. Bad input yields null, not an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"


def parse_int(text: Column) -> Column:
    """Parse text strictly as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_integer_part(text: Column, integer_type: IntegralType) -> Column:
    """Parse an integer that may have decimal places, as in spreadsheet exports: ``-5.00`` is -5."""
    # A double represents every 32-bit integer exactly and is much cheaper to parse than a decimal.
    intermediate_type = (
        "decimal(38,18)" if isinstance(integer_type, LongType) else "double"
    )
    return text.try_cast(intermediate_type).try_cast(integer_type)


def parse_finite(text: Column) -> Column:
    """Parse a finite decimal number. Returns null for ``nan`` and ``inf``."""
    return finite_or_null(F.when(text.rlike(_DECIMAL), text.try_cast("double")))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_positive(value: Column) -> Column:
    """Check ``value > 0``, excluding NaN, which Spark orders above every number."""
    return (value > 0) & ~F.isnan(value)


def impute(value: Column, fill_value: float = 0) -> Column:
    """Fill nulls with a constant."""
    return F.coalesce(value, F.lit(fill_value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def fraction_sort_key(part: Column, total: Column) -> Column:
    """Return a sort key for ``part / total``, for counts with ``0 <= part <= total``.

    Doubles cannot distinguish some fractions once counts exceed about 10^8. This key computes 36
    decimal places in two steps of long division, so the ordering is exact for counts up to 10^18.
    """
    scale = F.lit(10**18).cast("decimal(19,0)")
    scaled = part * scale
    return F.struct(
        F.call_function("div", scaled, total).alias("high"),
        F.call_function("div", (scaled % total) * scale, total).alias("low"),
    )
