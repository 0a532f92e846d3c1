"""Test suffix sorting and repeated substring removal against brute-force implementations."""

from __future__ import annotations

from collections import Counter
from itertools import compress, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.repeated_strings import remove_repeated_strings
from gleanery.llm.suffix_runs import cut_runs
from gleanery.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, CoveredText
from tests.llm.corpus import documents, make_edge_case_rows, make_prose
from tests.support import assert_rows_equal, collect_rows

REPETITIVE_TEXTS = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff ", b"abc\x00"]),
        st.integers(1, 150),
    ),
    min_size=1,
    max_size=8,
).map(lambda parts: b"".join(unit * repeats for unit, repeats in parts))


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[n : n + length] for n in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        keep_mask = np.ones(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                keep_mask[start : start + length] = False
        num_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, len(text), num_spans, bytes(compress(text, keep_mask))


def assert_matches_brute_force(spark, rows, length, **options):
    result_df = remove_repeated_strings(documents(spark, rows), length, **options)
    summary_df = result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert_rows_equal(summary_df, brute_force(rows, length))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_TEXTS, st.integers(1, 5))
def test_sorts_suffix_subsets_lexicographically(text, step):
    starts = np.arange(len(text))[::-step]
    assert list(CoveredText(text).sort(starts)) == sorted(
        starts, key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    ("length", "max_bucket_runs"), [(2, 1024), (13, 1024), (13, 2)]
)
def test_random_texts_with_small_alphabet(spark, length, max_bucket_runs):
    rng = Random(length)
    rows = [(n, "".join(rng.choices("aé", k=rng.randrange(120)))) for n in range(25)]
    assert_matches_brute_force(spark, rows, length, max_bucket_runs=max_bucket_runs)


def test_repeats_near_length_threshold_and_in_skewed_buckets(spark):
    passage = make_prose(0, 400)
    texts = [f"{delimiter}{passage[:399]}{delimiter}" for delimiter in "12"]
    texts += [f"{delimiter}{passage[500:900]}{delimiter}" for delimiter in "34"]
    texts += [passage[500:700], passage[700:900], "a" * 400, "b" * 401, "cd" * 30_000]
    texts += [
        f"{make_prose(n, 70)}{passage[1000:1700]}{make_prose(n + 50, 70)}"
        for n in range(1, 40)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400, max_bucket_runs=4)


@pytest.mark.parametrize(("length", "max_bucket_runs"), [(400, 1024), (60, 1)])
def test_periodic_segments_mixed_with_prose(spark, length, max_bucket_runs):
    rng = Random(length)
    shared_units = ["-", "=", "ab", "é ", "aab" * 5 + "c"]

    def make_segment(seed):
        unit = rng.choice([*shared_units, make_prose(seed, 2), chr(seed + 200)])
        return (unit * 3 * length)[: rng.randrange(3 * length)] + make_prose(
            seed, seed % 4
        )

    rows = [(n, "".join(map(make_segment, range(3 * n, 3 * n + 3)))) for n in range(30)]
    assert_matches_brute_force(spark, rows, length, max_bucket_runs=max_bucket_runs)


@pytest.mark.parametrize("unit", [b"a", b"ab "])
def test_periodic_text_compresses_to_few_runs(unit):
    text = unit * 100_000
    batch = pa.record_batch({"source": [b"1"], "text": [text], "copies": [1]})
    ((_, _, sizes, repeat_counts, *_),) = cut_runs(iter([batch]), length=400, slack=333)
    assert len(sizes) < 40 and sum(sizes) + sum(repeat_counts) == len(text) - 399


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), 400)


def test_spans_use_byte_offsets_and_may_split_multibyte_characters(spark):
    result_df = remove_repeated_strings(
        documents(spark, [(1, "1abcé"), (2, "22abcè")]), length=4
    )
    assert sorted(collect_rows(result_df.select("doc_id", "spans", "text"))) == [
        (1, [{"start": 1, "end": 5}], "1�"),
        (2, [{"start": 2, "end": 6}], "22�"),
    ]


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
