"""Format-preserving PII pseudonymization in pure Spark SQL, with no shuffle.

Candidates are matched by regex and validated per PII type (check digits, ranges, valid dates). A
keyed permutation then maps each one to another valid value in the same format. Equal values get the
same pseudonym across documents regardless of separators, which preserves counts and linkability.

A hash of the key appears in the query plan. Treat plans and event logs as being as sensitive as the
key itself.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.feistel import Feistel
from gleanery.operators.columns import compute_once, let, scan_array

# Encode the 73,049 days from 1900 to 2099 as a two-digit mixed-radix number.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# Ambiguous dates use the first format that parses.
_DATE_LAYOUTS = [
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
]

# Countries whose IBANs end in a full four-character group, keyed by IBAN length. The length is the
# only way to separate these IBANs from a following uppercase word, such as a currency code.
_IBANS_OF_FULL_GROUPS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}

# An SSN has area, group and serial numbers, each starting at 1. Area 666 is never issued.
_SSN_RADICES = [898, 99, 9999]
_UNISSUED_AREA = 666

# Calling codes, keyed by the typical minimum national number length. Other countries default to 8.
_PHONE_LENGTHS = {
    10: "7|30|44|49|52|54|55|57|86|90|91|92|98|234",
    9: "20|27|31|33|34|39|40|41|43|48|56|61|62|63|81|82|84|212|254|351|380|420|421|966",
}

# Calling codes are prefix-free: match the one- and two-digit codes, otherwise take three digits.
_CALLING_CODE = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_WORD_STARTS = r"(?<![A-Za-z0-9])"
_NUMBER_STARTS = r"(?=[\d+(])(?<!\d[.-])"
_NUMBER_ENDS = r"(?![A-Za-z0-9]|[.-]\d)"

# Given five four-digit groups, skip the first unless it starts with a card network prefix.
_NO_NUMBER_BEFORE_CARD = r"(?!(?:[01789]\d|20)\d\d(?:[ -]\d{4}){4})"

_SECRET_NAME = (
    r"(?i:pass(?:word|wd|phrase)|pwd|token|secret|(?:api|access|auth|private|secret)[_ -]?key)"
    r"""["']?[ \t]*+(?>=>|:=|[=:])[ \t]*+"""
)
_SECRET_VALUE = r"""(?:"(?:[^"\\\n]++|\\[^\n])*+"|'[^'\n]*+'|\S*[\p{L}\p{N}])"""

# Avoid false positives where a common word and a colon precede a plain word: "the secret: patience".
_PROSE = r"(?<![\w-])(?i:secret|token):[ \t]*+\p{L}[\p{L}'’-]*+[^\s\p{L}\p{N}]*+(?!\S)"

# Letters in the Latin through Arabic Unicode blocks. Scripts written without spaces are excluded
# because an email match would include the surrounding text.
_LETTER = r"[\p{L}&&[A-\x{06FF}\x{1E00}-\x{1EFF}]]"
_IN_LOCAL_PART = rf"[-a-z\d._%+{_LETTER}]"

# Maximum length of any value other than an email or secret, including two lookahead characters.
_LONGEST_NUMBER = 48


class _PiiType(NamedTuple):
    """A PII type's regex and its pseudonym function, which returns null if validation fails.

    ``context`` is a zero-width assertion that must match at the start of the value.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]
    context: str = ""


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, leaving the rest of the text unchanged.

    Detects payment cards, IBANs, phone numbers, SSNs, IPv4 addresses, dates from 1900 to 2099,
    email local parts, access keys, and values assigned to names such as ``password`` (up to the
    closing quote, or to whitespace if unquoted). Emails may use Latin, Greek, Cyrillic, Hebrew or
    Arabic letters. A phone number ends at the digit group that reaches its country's expected
    length. Numbers that fail validation are left unchanged and do not block overlapping matches.
    When valid matches overlap, the first is used.

    Returns ``doc_id``, ``text``, ``n_replaced`` and ``kinds`` (the replaced PII types, in order)
    for every input row, including duplicates and null ids. Null and empty texts are preserved.
    Texts, emails and secrets have no length limit and are processed in linear time. Other columns
    are ignored, and empty input produces empty output.
    """
    return _permute_values(docs, Feistel(key))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    A value may not round-trip if its pseudonym is ambiguous: a date whose day and month could be
    swapped, or digits that pass validation when combined with the preceding number.
    """
    return _permute_values(docs, Feistel(key, inverse=True))


def _permute_values(docs: DataFrame, cipher: Feistel) -> DataFrame:
    text = F.col("text")
    parts = F.col("parts")
    covered = F.col("covered")
    df = compute_once(
        docs.select("doc_id", text.cast("string")), "parts", _split_at_candidates(text)
    )
    df = compute_once(df, "parts", _detect_values(parts, cipher))
    df = compute_once(df, "covered", scan_array(parts, F.lit(0), _count_overlap_chars))

    def apply_replacement(part: Column, index: Column) -> Column:
        match = F.when(covered[index] == 0, part.found)
        suffix = F.substr(part.text, F.coalesce(match["size"], covered[index]) + 1)
        return F.struct(
            match.kind.alias("kind"), F.concat_ws("", match.new, suffix).alias("text")
        )

    kinds = F.array_compact("parts.kind")
    return compute_once(df, "parts", F.transform(parts, apply_replacement)).select(
        "doc_id",
        F.when(F.size(kinds) > 0, F.array_join("parts.text", ""))
        .otherwise(text)
        .alias("text"),
        F.size(kinds).cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def _split_at_candidates(text: Column) -> Column:
    """Split text at every candidate start position, including inside unvalidated numbers.

    Emails and secrets need no validation, so each becomes its own part, which avoids rescanning.
    """
    unbounded, numeric = (
        "|".join(f"{pii_type.context}(?:{pii_type.pattern})" for pii_type in pii_types)
        for pii_types in (_UNBOUNDED_PII_TYPES, _NUMBER_PII_TYPES)
    )
    pattern = rf"{unbounded}|(?s:.+?)(?={unbounded}|{_WORD_STARTS}(?:{numeric})|\z)"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def _detect_values(parts: Column, cipher: Feistel) -> Column:
    """Map each part to a struct of ``text`` and ``found``, the valid match at its start or null."""

    def match_type(pii_type: _PiiType, text: Column, end_anchor: str) -> Column:
        def validate(candidate: Column) -> Column:
            def build_match(replacement: Column) -> Column:
                metadata = F.lit(pii_type.name).alias("kind"), F.length(
                    candidate
                ).alias("size")
                return F.when(
                    replacement.isNotNull(),
                    F.struct(*metadata, replacement.alias("new")),
                )

            return F.when(
                candidate != "", let(pii_type.pseudonym(candidate, cipher), build_match)
            )

        return let(
            F.regexp_extract(text, rf"\A(?:{pii_type.pattern}){end_anchor}", 0),
            validate,
        )

    def annotate_part(part: Column, window: Column) -> Column:
        unbounded = (
            match_type(pii_type, part, r"\z") for pii_type in _UNBOUNDED_PII_TYPES
        )
        numeric = let(
            window,
            lambda x: F.coalesce(
                *(match_type(pii_type, x, "") for pii_type in _NUMBER_PII_TYPES)
            ),
        )
        return F.struct(
            part.alias("text"), F.coalesce(*unbounded, numeric).alias("found")
        )

    def annotate_parts(prefixes: Column) -> Column:
        def lookahead(index: Column) -> Column:
            return truncate(
                F.array_join(F.slice(prefixes, index + 1, _LONGEST_NUMBER), "")
            )

        return F.transform(
            parts, lambda part, index: annotate_part(part, lookahead(index))
        )

    def truncate(text: Column) -> Column:
        return F.substring(text, 1, _LONGEST_NUMBER)

    return let(F.transform(parts, truncate), annotate_parts)


def _count_overlap_chars(covered: Column, part: Column) -> Column:
    """Count the characters after this part that belong to a match accepted here or earlier."""
    remaining = F.when(covered > 0, covered).otherwise(part.found["size"])
    return F.greatest(remaining - F.length(part.text), F.lit(0))


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _rewrite_preserving_separators(
    value: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Strip the separators, apply ``rewrite`` to the alphanumeric string, and reinsert them."""
    rewritten = let(F.regexp_replace(value, "[^A-Za-z0-9]", ""), rewrite)
    return _interleave(F.split(value, "[A-Za-z0-9]"), F.split(rewritten, ""))


def _permute_after_prefix(
    prefix_pattern: str, value: Column, cipher: Feistel, tweak: Column | str
) -> Column:
    """Preserve the prefix matching ``prefix_pattern`` and permute the rest of the value."""
    suffix = cipher.characters(
        F.regexp_replace(value, rf"\A{prefix_pattern}", ""), F.lit(tweak)
    )
    return F.concat(F.regexp_extract(value, rf"\A{prefix_pattern}", 0), suffix)


def _permute_email(value: Column, cipher: Feistel) -> Column:
    local_part, domain = (F.substring_index(value, "@", side) for side in (1, -1))
    permuted = let(
        F.lower(domain),
        lambda tweak: _permute_after_prefix("[-.%+]*", local_part, cipher, tweak),
    )
    return F.concat(permuted, F.lit("@"), domain)


def _permute_secret(value: Column, cipher: Feistel) -> Column:
    """Permute a secret, skipping surrounding punctuation so quotes don't affect the pseudonym."""
    prefix_pattern = _SECRET_NAME + r"[^\p{L}\p{N}]*+"

    def rewrite(trimmed: Column) -> Column:
        suffix = F.substr(value, F.length(trimmed) + 1)
        return F.when(
            trimmed != "",
            F.concat(
                _permute_after_prefix(prefix_pattern, trimmed, cipher, "secret"), suffix
            ),
        )

    return let(
        F.regexp_extract(value, rf"(?s)\A{prefix_pattern}.*[\p{{L}}\p{{N}}]", 0),
        rewrite,
    )


def _permute_access_key(value: Column, cipher: Feistel) -> Column:
    return _permute_after_prefix(".{4}", value, cipher, "access key")


def _permute_phone(value: Column, cipher: Feistel) -> Column:
    """Permute only the national number, so it maps the same with or without a calling code."""
    code_pattern = rf"\A(?:\+{_CALLING_CODE}(?: ?\(0\))?|1[.-])"
    national = F.regexp_replace(value, code_pattern, "")
    permuted = _rewrite_preserving_separators(
        national, lambda digits: cipher.characters(digits, F.lit("phone"))
    )
    return F.concat(F.regexp_extract(value, code_pattern, 0), permuted)


def _permute_card(value: Column, cipher: Feistel) -> Column:
    """Keep the first digit (the card network), permute the rest, and recompute the check digit."""

    def rewrite(digits: Column) -> Column:
        body = F.left(digits, F.length(digits) - 1)
        permuted = let(
            _permute_after_prefix(r"\d", body, cipher, "card"), _with_luhn_digit
        )
        return F.when(_with_luhn_digit(body) == digits, permuted)

    return _rewrite_preserving_separators(value, rewrite)


def _with_luhn_digit(body: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index % 2 == 0, doubled).otherwise(digit)

    terms = F.transform(F.split(F.reverse(body), "").cast("array<int>"), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.concat(body, F.pmod(-total, 10).cast("string"))


def _permute_iban(value: Column, cipher: Feistel) -> Column:
    def rewrite(iban: Column) -> Column:
        def build_iban(account: Column) -> Column:
            country = F.left(iban, F.lit(2))
            check_digits = 98 - _modulo_97(F.concat(account, country, F.lit("00")))
            return F.format_string("%s%02d%s", country, check_digits, account)

        account = F.substr(iban, F.lit(5))
        permuted = let(cipher.characters(account, F.lit("iban")), build_iban)
        return F.when(build_iban(account) == iban, permuted)

    return _rewrite_preserving_separators(value, rewrite)


def _modulo_97(text: Column) -> Column:
    """Convert letters to the numbers 10-35 and return the resulting decimal number modulo 97."""
    numbers = F.transform(
        F.split(text, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _permute_ssn(value: Column, cipher: Feistel) -> Column:
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNISSUED_AREA) & (group > 0) & (serial > 0)
    )
    digits = F.array(
        area - 1 - (area > _UNISSUED_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= _UNISSUED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid,
        let(cipher.digits(digits, F.lit(_SSN_RADICES), F.lit("ssn")), format_ssn),
    )


def _permute_ip_address(value: Column, cipher: Feistel) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    permuted = cipher.digits(octets, F.lit([256] * 4), F.lit("ip address"))
    return F.when(
        F.array_max(octets) < 256, F.array_join(permuted.cast("array<string>"), ".")
    )


def _permute_date(value: Column, cipher: Feistel) -> Column:
    def parse_date(fmt: Column) -> Column:
        return F.call_function("try_to_date", value, fmt)

    def rewrite(fmt: Column) -> Column:
        low_radix, high_radix = _DAY_RADICES
        day_offset = F.datediff(parse_date(fmt), F.lit(_FIRST_DAY))
        digits = F.array(day_offset % low_radix, F.floor(day_offset / low_radix))
        permuted = cipher.digits(digits, F.lit(_DAY_RADICES), F.lit("date"))
        new_date = F.date_add(
            F.lit(_FIRST_DAY), let(permuted, lambda x: x[0] + low_radix * x[1])
        )
        formatted = F.call_function("date_format", new_date, fmt)
        return F.when(day_offset.between(0, low_radix * high_radix - 1), formatted)

    matching_formats = F.filter(
        F.lit(_DATE_LAYOUTS), lambda fmt: parse_date(fmt).isNotNull()
    )
    return let(F.get(matching_formats, 0), rewrite)


def _number_pattern(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)}){_NUMBER_ENDS}"


def _phone_pattern() -> str:
    digit = r"(?:[ .()-]{0,2}\d)"
    country_patterns = (
        rf"\+(?:{codes}){digit}{{{min_digits},12}}?"
        for min_digits, codes in _PHONE_LENGTHS.items()
    )
    return _number_pattern(
        r"(?:1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",
        *country_patterns,
        rf"\+(?!1){_CALLING_CODE}{digit}{{8,12}}?",
        rf"\+[2-9]{digit}{{7,14}}",
    )


def _iban_pattern() -> str:
    group = r"(?: ?[A-Z\d]{4})"
    fixed_length = (
        rf"(?:{countries})\d\d{group}{{{length // 4 - 1}}}"
        for length, countries in _IBANS_OF_FULL_GROUPS.items()
    )
    fallback = rf"[A-Z]{{2}}\d\d{group}{{3,7}}(?: ?[A-Z\d]{{1,3}})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(fixed_length)}|{fallback})(?![A-Za-z\d])"


# To keep matching linear on any input, an email match is attempted only at the start of a run of
# local-part characters or at the end of the previous email.
_UNBOUNDED_PII_TYPES = (
    _PiiType(
        "email",
        rf"[-.%+]*+{_IN_LOCAL_PART}++@(?:[-\d{_LETTER}]++\.){{1,126}}{_LETTER}{{2,}}+",
        _permute_email,
        rf"(?:(?<!{_IN_LOCAL_PART})|\G(?=[-._%]))",
    ),
    _PiiType(
        "secret",
        _SECRET_NAME + _SECRET_VALUE,
        _permute_secret,
        f"(?=[APSTapst])(?!{_PROSE})",
    ),
)

_NUMBER_PII_TYPES = (
    _PiiType("access_key", r"A[KS]IA[A-Z\d]{16}(?![A-Za-z\d])", _permute_access_key),
    _PiiType("iban", _iban_pattern(), _permute_iban),
    _PiiType(
        "date",
        r"(?:\d{4}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]\d{4}|(?<!\d\.)\d\d?[./]\d\d?[./]\d{4}"
        r"|[JFMASOND][a-z]{2,8} \d\d?, \d{4}|\d\d? [JFMASOND][a-z]{2,8} \d{4})(?!\d)",
        _permute_date,
    ),
    _PiiType("ssn", _number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn, _NUMBER_STARTS),
    _PiiType(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}(?![A-Za-z0-9]|\.\d)",
        _permute_ip_address,
        r"(?=\d)(?<!\d\.)",
    ),
    _PiiType(
        "card",
        _number_pattern(
            r"\d{13,19}",
            _NO_NUMBER_BEFORE_CARD + r"\d{4}(?:[ -]\d{4}){3}",
            r"\d{4}[ -]\d{6}[ -]\d{5}",
        ),
        _permute_card,
        _NUMBER_STARTS,
    ),
    _PiiType("phone", _phone_pattern(), _permute_phone, _NUMBER_STARTS),
)
