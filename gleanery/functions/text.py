"""Tokenization, phrase matching and search query normalization.

Whitespace means ASCII whitespace. Every regex runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enumerate character classes explicitly: Java matches them by table lookup, twice as fast as ranges.
_SPACE = r" \t\n\x0B\f\r"
_WORD_CHARACTER = f"[{ascii_lowercase}']"
_PUNCTUATION = f"[^{ascii_lowercase}'{_SPACE}]"


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenize text into lowercase words consisting of letters and apostrophes.

    Other characters are stripped from both ends of a token (``Totally!!!`` becomes ``totally``).
    Tokens with such characters in the middle (``C3P0``, ``well-known``) are dropped.
    """
    letters_pattern = f"{_WORD_CHARACTER}{{{max(min_length, 1)},}}"
    word_pattern = rf"(?<!\S){_PUNCTUATION}*({letters_pattern}){_PUNCTUATION}*(?!\S)"
    return F.regexp_extract_all(F.lower(text), F.lit(word_pattern), 1)


def pieces(text: Column) -> Column:
    """Lowercase text and tokenize it on whitespace, keeping punctuation and accents."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regex. Plain ``rlike`` also matches substrings."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_in_sql(operand: str, terms: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate for ``operand`` and the terms, which runs as a hash lookup.

    ``Column.isin`` produces the same plan but needs several JVM calls per term to build it.
    """
    escaped = (
        re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", term)
        for term in terms
    )
    literals = ", ".join(f"'{term}'" for term in sorted(escaped))
    return f"{operand} IN ({literals})" if literals else "false"


def is_in(column: str, terms: Collection[str]) -> Column:
    """Check whether a column's value is one of the terms."""
    return F.expr(is_in_sql(f"`{column}`", terms))


def contains_phrase(text: Column, phrases: Collection[str]) -> Column:
    """Check whether text contains any of the lowercase phrases, matching whole words only."""
    if not phrases:
        return F.lit(False)
    alternation = "|".join(re.escape(phrase) for phrase in sorted(phrases))
    return F.coalesce(
        F.lower(text).rlike(rf"(?<!\w)(?:{alternation})(?!\w)"), F.lit(False)
    )


def contains_piece(text: Column, terms: Collection[str]) -> Column:
    """Check whether any token from :func:`pieces` equals one of the terms."""
    has_match = F.exists(pieces(text), lambda token: token.isin(sorted(terms)))
    return F.coalesce(has_match, F.lit(False))


def normalize_query(query: Column) -> Column:
    """Lowercase and trim a search query, collapsing whitespace to single spaces."""
    return F.trim(F.regexp_replace(F.lower(query), r"\s+", " "))


def count_items(text: Column, separator: str) -> Column:
    """Count the items in a delimited string, including empty ones, without splitting it."""
    separator_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(separator))
    )
    return F.call_function("div", separator_bytes, F.lit(len(separator.encode()))) + 1


def split_distinct_items(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, ","), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))


def descending(text: Column) -> Column:
    """Return a descending, nulls-last sort key for a string, for use inside a struct."""
    hex_digits = "0123456789ABCDEF"
    inverted = F.translate(F.hex(text), hex_digits, hex_digits[::-1])
    return F.coalesce(F.concat(inverted, F.lit("G")), F.lit("H"))
