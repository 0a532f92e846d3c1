"""Timestamp parsing for the source formats, and timestamp formatting.

These functions are independent of the session time zone and parser policy. Each parser validates
the exact format, rewrites the text as ISO-8601 with an explicit offset and relies on a cast to
validate the date, so malformed and out-of-range values return null.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.numbers import floor_divide

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_MONTH = r"\w\w\w"
_YEAR = r"(?!0000)\d{4}"
_LOG_TIME = rf"\A\d\d/{_MONTH}/{_YEAR}:\d\d:\d\d:\d\d [+-]\d{{4}}\z"
_POST_TIME = rf"\A[A-Za-z]{{3}} {_MONTH} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} {_YEAR}\z"
_COMPACT_TIME = rf"\A({_YEAR})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d"
_ISO_CLOCK = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Timestamps are 64-bit microsecond counts, covering about 292,000 years either side of the epoch.
_MAX_MICROS = 2**63 - 1
_MAX_EPOCH_SECONDS = _MAX_MICROS // 10**6


def _build_timestamp(
    year: Column, month_name: Column, day: Column, time: Column, offset: Column
) -> Column:
    month = F.call_function("find_in_set", month_name, F.lit(_MONTHS)).cast("string")
    text = F.concat(F.concat_ws("-", year, month, day), F.lit("T"), time, offset)
    return text.try_cast("timestamp")


def parse_log_time(text: Column, add_offset: bool = False) -> Column:
    """Parse an access log timestamp like ``01/Jun/2013:00:00:01 -0400`` (04:00:01 UTC).

    With ``add_offset``, the offset is added instead of subtracted, to match legacy reports.
    """
    offset = text.substr(22, 5)
    if add_offset:
        offset = F.translate(offset, "+-", "-+")
    parts = (
        text.substr(8, 4),
        text.substr(4, 3),
        text.substr(1, 2),
        text.substr(13, 8),
    )
    return F.when(text.rlike(_LOG_TIME), _build_timestamp(*parts, offset))


def parse_post_time(text: Column) -> Column:
    """Parse a post timestamp like ``Sat May 18 09:30:00 +0000 2013``, ignoring the weekday."""
    parts = (
        text.substr(27, 4),
        text.substr(5, 3),
        text.substr(9, 2),
        text.substr(12, 8),
    )
    return F.when(text.rlike(_POST_TIME), _build_timestamp(*parts, text.substr(21, 5)))


def parse_compact_time(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` as a UTC timestamp."""
    iso = F.regexp_replace(text, _COMPACT_TIME, "$1-$2-$3T$4:$5:$6Z")
    return F.when(text.rlike(_COMPACT_TIME), iso.try_cast("timestamp"))


def parse_iso_time(text: Column) -> Column:
    """Parse ISO-8601 text with millisecond precision, assuming UTC if there is no offset.

    The seconds, or the entire time component, may be omitted.
    """
    with_seconds = F.overlay(text, F.lit(":00"), 17, 0)
    normalized = (
        F.when(text.rlike(rf"{_ISO_DATE}{_ISO_CLOCK}{_ISO_OFFSET}\z"), text)
        .when(text.rlike(rf"{_ISO_DATE}{_ISO_CLOCK}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_DATE}T\d\d:\d\d{_ISO_OFFSET}\z"), with_seconds)
        .when(
            text.rlike(rf"{_ISO_DATE}T\d\d:\d\d\z"), F.concat(with_seconds, F.lit("Z"))
        )
        .when(text.rlike(rf"{_ISO_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return F.timestamp_millis(F.unix_millis(normalized.try_cast("timestamp")))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, like ``2013-05-18T09:30:00.000Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(
        F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("."), millis, F.lit("Z")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift(timestamp: Column, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, clamping the result to the supported range."""
    micros = F.unix_micros(timestamp)
    delta = to_micros(duration)
    limit = _MAX_MICROS if delta > 0 else -_MAX_MICROS
    overflows = micros > limit - delta if delta > 0 else micros < limit - delta
    return F.timestamp_micros(F.when(overflows, limit).otherwise(micros + delta))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing a timestamp, counting from the epoch."""
    return floor_divide(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket, such as its UTC hour."""
    return F.timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def is_in_date_range(
    day: Column, start: Column | date | None, end: Column | date | None
) -> Column:
    """Check whether a date is between ``start`` and ``end``, inclusive. None means unbounded."""
    on_or_after_start = F.lit(True) if start is None else day >= start
    return on_or_after_start if end is None else on_or_after_start & (day <= end)


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index, so December and the following January differ by one."""
    return year.cast("long") * 12 + month.cast("long") - 1
