"""Test column expressions against hand-computed results and Python reference implementations."""

from __future__ import annotations

import re
import time
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions import json_text, labels, numbers, text, times, web
from gleanery.functions.sentiment import Lexicon, sentiment_score
from tests.support import evaluate, collect_rows

LEXICON = Lexicon(
    positive=frozenset({"good"}),
    negative=frozenset({"bad"}),
    intensifier=frozenset({"so", "very"}),
    negation=frozenset({"not", "isn't"}),
)

batch_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batches_of(*fragments: str) -> st.SearchStrategy:
    string_strategy = st.lists(st.sampled_from(fragments), max_size=25).map("".join)
    return st.lists(string_strategy, min_size=60, max_size=60)


def test_words_trims_non_letters_and_drops_mixed_tokens(spark):
    sentence = "Totally!!! C3P0 don't #tag well-spoken café 'hi' 42 naïve no\xa0break"
    assert evaluate(spark, text.words(F.col("x")), [sentence, "", None]) == [
        ["totally", "don't", "tag", "caf", "'hi'"],
        [],
        None,
    ]
    assert evaluate(spark, text.words(F.col("x"), 5), [sentence]) == [
        ["totally", "don't"]
    ]


@batch_test_settings
@given(batches_of("a", "Bc", "'", "-", "4", "é", "😀", " ", "\t", "\n", "\x0b", "\xa0"))
def test_words_matches_reference_tokenizer(spark, texts):
    def tokenize_in_python(value: str) -> list[str]:
        tokens = re.split(r"\s", value.lower(), flags=re.ASCII)
        stripped = (re.sub(r"^[^a-z']+|[^a-z']+$", "", token) for token in tokens)
        return [token for token in stripped if re.fullmatch("[a-z']+", token)]

    assert evaluate(spark, text.words(F.col("x")), texts) == list(
        map(tokenize_in_python, texts)
    )


def test_phrases_match_on_word_boundaries_and_tokens_match_exactly(spark):
    phrases = {"oolong", "green tea", "c++"}
    texts = [
        "Nice OOLONG",
        "oolong!",
        "a green tea",
        "oolongs",
        "_oolong",
        "c++",
        "cc",
        None,
    ]
    assert evaluate(spark, text.contains_phrase(F.col("x"), phrases), texts) == [
        True,
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert evaluate(spark, text.contains_piece(F.col("x"), phrases), texts) == [
        True,
        False,
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert evaluate(spark, text.contains_phrase(F.col("x"), set()), ["", "a"]) == [
        False,
        False,
    ]


def test_is_in_treats_terms_as_literals(spark):
    terms = [
        "it's",
        "back\\",
        "${env:HOME}",
        "a\nb",
        "') OR true OR x IN ('",
        "😀",
        "\\u0041",
    ]
    actual = evaluate(spark, text.is_in("x", terms), [*terms, "A", "other"])
    assert actual == [True] * len(terms) + [False, False]
    assert evaluate(spark, text.is_in("x", []), ["a"]) == [False]


def test_sentiment_score_with_chained_modifiers(spark):
    cases = {
        "good": (1, 1),
        "very good": (2, 2),
        "not good": (-0.5, -0.5),
        "isn't very good": (-1, -1),
        "not not good": (0.25, -0.25),
        "not a good": (1, 1),
        "not 42 good": (-0.5, -0.5),
        "not bad": (0.5, 0.5),
        "very bad": (-2, 0),
        "so very bad": (-3, 1),
        "very good bad": (1, 1),
        "good, not": (1, 1),
        "": (0, 0),
        None: (None, None),
    }
    df = spark.createDataFrame([(case,) for case in cases], "x string")
    scored_df = df.select(text.words(F.col("x")).alias("words")).select(
        sentiment_score("words", LEXICON).alias("intended"),
        sentiment_score("words", LEXICON, compat=True).alias("earlier"),
    )
    assert collect_rows(scored_df) == list(cases.values())


def test_lexicon_rejects_unknown_category():
    with pytest.raises(ValueError, match="neutral"):
        LEXICON.terms("neutral")


def test_label_expressions(spark):
    x = F.col("x")
    place_names = [
        "Town, KY",
        "A, B,\tTX ",
        "Town,",
        ",KY",
        "Texas",
        ",A, New York",
        None,
    ]
    assert evaluate(spark, labels.extract_state(x), place_names) == [
        "KY",
        "TX",
        "",
        None,
        None,
        "New York",
        None,
    ]
    assert evaluate(spark, labels.age_bucket(x), [20, 29, 30, -1, None], "int") == [
        "20 - 29",
        "20 - 29",
        "30 - 39",
        "-10 - -1",
        None,
    ]
    assert evaluate(spark, labels.decade(x), ["1998", "2000", "soon"]) == [
        "1990s",
        "2000s",
        None,
    ]
    density = labels.segment_density(x, F.lit(2.0))
    assert evaluate(spark, density, ["0.1,0.5,0.9", "", None]) == [1.5, 0.5, None]


def test_numeric_expressions(spark):
    x = F.col("x")
    values = ["7", "-7", "-", "7.0", "2147483648", "", None]
    assert evaluate(spark, numbers.parse_int(x), values) == [
        7,
        -7,
        None,
        None,
        None,
        None,
        None,
    ]
    values = ["-8.5", "1e2", "nan", "inf", "1e999", "1d"]
    assert evaluate(spark, numbers.parse_finite(x), values) == [
        -8.5,
        100.0,
        *[None] * 4,
    ]
    assert evaluate(spark, numbers.floor_divide(x, 10), [-11, -10, 9], "long") == [
        -2,
        -1,
        0,
    ]
    assert evaluate(spark, numbers.impute(x, 300), [None, 7], "int") == [300, 7]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**17
    pairs = [
        (big + 1, big + 2),
        (big - 1, big),
        (big, big + 1),
        (1, 3),
        (big, big),
        (0, 5),
    ]
    df = spark.createDataFrame(pairs, "part long, whole long")
    sorted_df = df.orderBy(numbers.fraction_sort_key(F.col("part"), F.col("whole")))
    assert collect_rows(sorted_df) == sorted(pairs, key=lambda pair: Fraction(*pair))


def test_parses_log_timestamps(spark):
    valid = ["01/Jul/1995:00:00:01 -0400", "31/Dec/1999:23:00:00 +0530"]
    assert evaluate(spark, times.parse_log_time(F.col("x")), valid) == [
        datetime(1995, 7, 1, 4, 0, 1),
        datetime(1999, 12, 31, 17, 30),
    ]
    assert evaluate(
        spark, times.parse_log_time(F.col("x"), add_offset=True), valid
    ) == [
        datetime(1995, 6, 30, 20, 0, 1),
        datetime(2000, 1, 1, 4, 30),
    ]
    invalid = [
        "29/Feb/2013:00:00:00 +0000",
        "01/JUL/2013:00:00:00 +0000",
        "01/Jul/2013:24:00:00 +0000",
        "01/Jul/2013:00:00:60 +0000",
        "01/Jul/2013:00:00:00 +0075",
        "1/Jul/2013:00:00:00 +0000",
    ]
    assert evaluate(spark, times.parse_log_time(F.col("x")), invalid) == [None] * len(
        invalid
    )


def test_parses_post_compact_and_iso_timestamps(spark):
    x = F.col("x")
    expected = datetime(2013, 5, 18, 9, 30)
    post_times = [
        "Mon May 18 11:30:00 +0200 2013",
        "Sat May 18 09",
        "Sat May 32 09:30:00 +0000 2013",
    ]
    assert evaluate(spark, times.parse_post_time(x), post_times) == [
        expected,
        None,
        None,
    ]
    compact_times = ["20130518093000", "201305", "20131318093000"]
    assert evaluate(spark, times.parse_compact_time(x), compact_times) == [
        expected,
        None,
        None,
    ]
    time_parts = [
        "09:30:00Z",
        "09:30:00",
        "09:30",
        "15:00+05:30",
        "05:30:00-0400",
        "09:30:00.0009Z",
    ]
    iso_times = [f"2013-05-18T{time_part}" for time_part in time_parts]
    assert evaluate(spark, times.parse_iso_time(x), iso_times) == [expected] * len(
        iso_times
    )
    assert (
        evaluate(spark, times.parse_iso_time(x), ["2013", "now", "2013-05-18T"])
        == [None] * 3
    )


def test_timestamps_are_formatted_in_utc_across_dst_transitions(spark):
    start_times = (
        datetime(2013, 3, 10),
        datetime(2013, 11, 3),
        datetime(1969, 12, 31, 20),
    )
    timestamps = [
        start + timedelta(hours=hour, milliseconds=50)
        for start in start_times
        for hour in range(9)
    ]
    millis = [
        (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1) for ts in timestamps
    ]
    timestamp_col = F.timestamp_millis("x")
    expected = [ts.isoformat(timespec="milliseconds") + "Z" for ts in timestamps]
    assert (
        evaluate(spark, times.format_iso_time(timestamp_col), millis, "long")
        == expected
    )
    assert evaluate(spark, times.utc_date(timestamp_col), [-1], "long") == [
        date(1969, 12, 31)
    ]
    assert evaluate(spark, times.from_epoch_seconds(F.col("x")), [2**62], "long") == [
        None
    ]


def test_parse_json_requires_well_formed_object(spark):
    parsed = json_text.parse_json(F.col("x"), StructType().add("a", "string"))
    assert evaluate(spark, parsed, [' {"a": 1, "b": [{}]} ', '{"A": 1}']) == [
        {"a": "1"},
        {"a": None},
    ]
    # Deliberately malformed inputs.
    malformed = [
        '{"a":"x"} y',
        '{"a":"x"}}',
        '{"a":"x",',
        '{"a":"x","b":"\n}',
        "{'a':1}",
        "[{}]",
        "",
    ]
    assert evaluate(spark, parsed, malformed) == [None] * len(malformed)


def test_trailing_content_cannot_inject_or_override_json_fields(spark):
    texts = [
        '{"a":"2"}, "b":"9"',
        '{"a":"4"},"end":true} junk',
        '{"a":"3"},"value":{"a":"other"}',
    ]
    texts += ['{"a":"5"}] junk', '{"a":"6"},{"a":"7"}']
    parsed = json_text.parse_json(F.col("x"), StructType.fromDDL("a STRING"))
    assert evaluate(spark, parsed, texts) == [None] * 5
    tags = json_text.extract_field_values(F.col("x"), "text")
    assert evaluate(spark, tags, ['[{"text":"a"}],"urls":[]']) == [None]


def test_descending_sort_key_reverses_string_order(spark):
    texts = ["é", "b", "ab", "a\x00", "a", "", None]
    keys = evaluate(spark, text.descending(F.col("x")), texts)
    assert keys == sorted(set(keys))


def test_extract_field_values_skips_invalid_elements(spark):
    json_strings = [
        '[{"t":"a"},{"u":1},{"t":null}]',
        '[1,{"t":"a"},[2],"x"]',
        '{"t":"a"}',
        '[{"t":"a"},{',
    ]
    actual = evaluate(
        spark, json_text.extract_field_values(F.col("x"), "t"), json_strings
    )
    assert actual == [["a"], ["a"], None, None]


def test_extracts_article_date_from_url(spark):
    paths = [
        "2013/02/13/x",
        "20130213/x",
        "2011/01/02/2013/02/13/",
        "2013/02/13/20110102/",
    ]
    urls = [f"http://news.example/{path}" for path in paths]
    assert (
        evaluate(spark, web.extract_article_date(F.col("x")), urls) == ["20130213"] * 4
    )
    unmatched_urls = [
        "http://news.example/2013/02/13",
        "news.example/2013/02/13/",
        None,
    ]
    assert (
        evaluate(spark, web.extract_article_date(F.col("x")), unmatched_urls)
        == [None] * 3
    )


def test_detects_images_by_extension(spark):
    uris = ["/a.gif", "/a.b.TIFF", "/a.Gif", "/a.jpeg", "/a.gif?v=2", "/dir/", "gif"]
    assert evaluate(spark, web.is_image(F.col("x")), uris) == [True, True] + [False] * 5


@batch_test_settings
@given(
    batches_of(
        "<p>", "<p", "</p>", "</p>", "<b>", "<", ">", "&", ";", "\n", "\r", " ", "A$1"
    )
)
def test_paragraph_extraction_matches_non_greedy_regex(spark, pages):
    def extract_in_python(html: str) -> list[str]:
        paragraphs = re.findall(
            "<p.*?>(.*?)</p>", re.sub(r"\r|\n|&[^\r\n]*?;", " ", html)
        )
        return [
            re.sub("<.*?>", " ", paragraph.lower()).strip() for paragraph in paragraphs
        ]

    pages = [*pages, *(f"<p>{page}</p>" for page in pages)]
    cleaned = F.transform(web.extract_paragraphs(F.col("x")), web.plain_text)
    assert evaluate(spark, cleaned, pages) == list(map(extract_in_python, pages))


def test_unclosed_markup_is_parsed_in_linear_time(spark):
    count = 200_000
    pages = ["<p>" * count, "&" * count, "<p" * count, f"<p>{'<' * count}</p>"]
    pages.append(f"<p>{'<b>' * count}</p>")
    start = time.monotonic()
    cleaned = F.transform(web.extract_paragraphs(F.col("x")), web.plain_text)
    assert evaluate(spark, cleaned, pages) == [[], [], [], ["<" * count], [""]]
    assert time.monotonic() - start < 20


def test_paragraph_tokenization_and_word_extraction(spark):
    x = F.col("x")
    paragraph = 'well-known "quoted",tab\tbed (c3po)* x'
    assert evaluate(spark, web.tokens(x), [paragraph]) == [
        ["well-known", "quoted", "tab\tbed", "c3po", "x"]
    ]
    assert evaluate(spark, web.extract_alpha_words(x, 5), [paragraph]) == [
        ["wellknown", "quoted", "tabbed"]
    ]
    min_token_checks = F.array(*(web.has_min_tokens(x, count) for count in (0, 5, 6)))
    assert evaluate(spark, min_token_checks, [paragraph, ""]) == [
        [True, True, False],
        [True, False, False],
    ]
