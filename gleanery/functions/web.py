"""Extract article dates from URLs, and paragraphs and words from HTML.

Crawled pages often contain unclosed entities and tags. A lazy pattern such as
``<p.*?>(.*?)</p>`` rescans the rest of the page from each of them, taking up to cubic time. Each
pattern here matches the same text as its lazy equivalent, but has a second branch that consumes the
remainder when the closing delimiter is missing, which keeps matching linear.
"""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image file extensions, which are excluded from traffic reports.
IMAGE_EXTENSIONS = ("jpg", "JPG", "gif", "GIF", "png", "PNG", "tiff", "TIFF")

# The two date formats used in news site URLs: /2013/02/13/ and /20130213/.
_SLASHED_DATE = r"https?://.*/(\d{4}/\d{2}/\d{2})/"
_COMPACT_DATE = r"https?://.*/(\d{8})/"

# Delimiters used to tokenize a paragraph.
_SEPARATORS = ' ",()*'

# A line break, or "&" up to the next ";" on its line. The groups preserve an unclosed remainder.
_ENTITY_OR_LINE_BREAK = r"[&\r\n](?:(?<!&)|[^;\r\n]*;|(?<=(&))([^\r\n]*)[\r\n]?)"

# "<" up to the next ">". The groups preserve an unclosed remainder.
_TAG = r"<(?:[^>]*>|(?<=(<))([^>]*))"

# "<p" up to the next ">", then up to the next "</p>". The group captures the ">" before the content
# to distinguish an empty paragraph from an unclosed one.
_PARAGRAPH = r"<p(?:[^>]*(>(?>[^<]*)(?:<(?!/p>)[^<]*)*+)</p>|(?s:.*))"

# An HTML entity that encodes a visible character, such as "&amp;".
_VISIBLE_ENTITY = r"&(?!nbsp;)#?\w{1,32};"

# An anchor's double-quoted href. The second branch skips anchors without one.
_LINK = r'(?i)<a\s(?:(?:[^>]*?\s)?href="([^"]*)"|[^>]*)'

_ALPHANUMERIC = r"[\p{L}\p{N}]"

_SPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))


def is_image(uri: Column, extensions: Collection[str] = IMAGE_EXTENSIONS) -> Column:
    """Check whether a URI ends with a dot followed by one of the extensions (case-sensitive)."""
    return F.substring_index(uri, ".", -1).isin(list(extensions)) & uri.contains(".")


def extract_article_date(url: Column) -> Column:
    """Extract the date from a URL as ``yyyyMMdd``, or null if there is none.

    The slashed format takes precedence, and a format's last match is used. Dates are not validated.
    """
    slashed = F.get(F.regexp_extract_all(url, F.lit(_SLASHED_DATE), 1), 0)
    compact = F.get(F.regexp_extract_all(url, F.lit(_COMPACT_DATE), 1), 0)
    return F.coalesce(F.replace(slashed, F.lit("/")), compact)


def site(url: Column) -> Column:
    """Return the origin (scheme and host) of an HTTP(S) URL, or null."""
    return F.regexp_substr(url, F.lit(r"\Ahttps?://[^/?#]+"))


def extract_links(html: Column, base_url: Column) -> Column:
    """Extract a page's absolute and root-relative links as distinct URLs without fragments."""

    def resolve_link(link: Column) -> Column:
        url = F.substring_index(link, "#", 1)
        is_root_relative = link.startswith("/") & ~link.startswith("//")
        return F.when(is_root_relative, F.concat(base_url, url)).when(
            site(link).isNotNull(), url
        )

    links = F.regexp_extract_all(html, F.lit(_LINK), 1)
    return F.array_compact(F.array_distinct(F.transform(links, resolve_link)))


def extract_paragraphs(html: Column) -> Column:
    """Extract the content of ``<p>`` elements, replacing entities and line breaks with spaces."""
    single_line = F.regexp_replace(html, _ENTITY_OR_LINE_BREAK, "$1$2 ")
    captures = F.array_remove(
        F.regexp_extract_all(single_line, F.lit(_PARAGRAPH), 1), ""
    )
    return F.transform(captures, lambda capture: F.substr(capture, F.lit(2)))


def plain_text(paragraph: Column) -> Column:
    """Lowercase a paragraph, replace its HTML tags with spaces and trim it."""
    without_tags = F.regexp_replace(F.lower(paragraph), _TAG, "$1$2 ")
    return F.btrim(without_tags, F.lit(_SPACE_AND_CONTROLS))


def tokens(text: Column) -> Column:
    """Tokenize text on spaces, double quotes, commas, parentheses and asterisks."""
    return F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+"), 0)


def has_min_tokens(text: Column, min_count: int) -> Column:
    """Check whether text has at least ``min_count`` :func:`tokens`, without building an array."""
    return text.rlike(
        rf"\A(?>[{_SEPARATORS}]*[^{_SEPARATORS}]+){{{max(min_count, 0)}}}+"
    )


def extract_alpha_words(text: Column, min_length: int) -> Column:
    """Strip non-letters from each token of lowercase text and filter by minimum length.

    Unlike :func:`gleanery.functions.text.words`, this converts ``well-known`` to ``wellknown``.
    """
    cleaned = F.regexp_replace(text, f"[^{ascii_lowercase}{_SEPARATORS}]", "")
    return F.regexp_extract_all(
        cleaned, F.lit(f"[{ascii_lowercase}]{{{max(min_length, 1)},}}"), 0
    )


def mark_entities(html: Column) -> Column:
    """Prefix visible entities with a comma, as :func:`extract_paragraphs` leaves only a space."""
    return F.regexp_replace(html, _VISIBLE_ENTITY, ",$0")


def extract_bigrams(text: Column, min_length: int) -> Column:
    """Extract bigrams of words with at least ``min_length`` letters, separated only by whitespace.

    Bigrams overlap, so three words yield two. Hyphens and apostrophes inside a word are removed.
    """
    cleaned = F.regexp_replace(text, f"(?<={_ALPHANUMERIC})[-'](?={_ALPHANUMERIC})", "")
    word_pattern = rf"\p{{L}}{{{max(min_length, 1)},}}+"
    pattern = (
        f"(?<!{_ALPHANUMERIC})(?=({word_pattern} {word_pattern})(?!{_ALPHANUMERIC}))"
    )
    return F.regexp_extract_all(
        F.regexp_replace(cleaned, r"[\s\p{Z}]+", " "), F.lit(pattern), 1
    )
