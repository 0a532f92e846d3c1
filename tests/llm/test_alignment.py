"""Test merge paths against an all-pairs comparison and alignments against tokenizer output."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gleanery.llm.alignment import (
    align_tokens,
    count_pairs,
    format_alignment_groups,
    score_links,
    explode_token_links,
)
from gleanery.llm.merge_path import merge_ends, search_diagonals
from gleanery.llm.queries import SECOND_TOKENIZER_FILE, TOKENIZER_FILE, tokenizer_path
from gleanery.llm.tokens import WordwiseEncoder
from tests.llm.corpus import documents, make_edge_case_rows, make_prose
from tests.support import assert_rows_equal, collect_rows

END_OFFSETS = st.sets(st.integers(1, 39)).map(
    lambda ends: np.array([*sorted(ends), 40])
)
FRAGMENTS = [
    *"  \n\t\r\x00\x85\xa0▁�aéà7'.,😀漢",
    "the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


def paths():
    return [tokenizer_path(name) for name in (TOKENIZER_FILE, SECOND_TOKENIZER_FILE)]


@cache
def plain_tokenizers():
    a = Tokenizer.from_file(paths()[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=paths()[1])


def reference_alignment(text):
    """Return both tokenizers' token IDs and a (group, index in a, index in b) tuple per link."""
    a, b = plain_tokenizers()
    if not text or b.decode(b.encode(text)) != text:
        return [], [], []
    encoded = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text)
    a_ends = list(accumulate(map(len, encoded.tokens)))
    pieces = (
        b"." if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode()
        for n in b_ids
    )
    b_ends = list(accumulate(map(len, pieces)))
    boundaries = sorted(set(a_ends) & set(b_ends))
    pairs = {
        (bisect_right(a_ends, pos), bisect_right(b_ends, pos))
        for pos in range(a_ends[-1])
    }
    return (
        encoded.ids,
        b_ids,
        [(bisect_left(boundaries, a_ends[i]), i, j) for i, j in sorted(pairs)],
    )


def format_reference_alignment(a_ids, b_ids, links):
    groups = defaultdict(lambda: ({}, {}))
    for group, i, j in links:
        groups[group][0][i], groups[group][1][j] = str(a_ids[i]), str(b_ids[j])
    return ";".join(
        "|".join(",".join(ids.values()) for ids in sides) for sides in groups.values()
    )


def brute_force(rows):
    aligned = [reference_alignment(text) for _, text in rows]
    pairs = [[(a[i], b[j]) for _, i, j in links] for a, b, links in aligned]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a, b, links), doc_pairs in zip(rows, aligned, pairs):
        formatted = format_reference_alignment(a, b, links)
        yield (
            *(doc_id, len(a), len(b), formatted.count("|"), len(links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            formatted and hashlib.sha256(formatted.encode()).hexdigest(),
        )


@pytest.fixture(scope="module")
def rows():
    texts = [
        make_prose(n, 30, language) for n in range(6) for language in ("aa", "bb", "cc")
    ]
    texts += ["a▁b", " ", "  two  spaces ", "<s></s><unk>", "漢字𠮷 1234567"]
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@pytest.fixture(scope="module")
def aligned(spark, rows):
    return align_tokens(documents(spark, rows), *paths())


@settings(deadline=None)
@given(END_OFFSETS, END_OFFSETS)
def test_diagonal_search_matches_sequential_merge(a, b):
    merged = sorted([(end, "a") for end in a] + [(end, "b") for end in b])
    expected = list(accumulate((side == "a" for _, side in merged), initial=0))
    assert search_diagonals(a, b, np.arange(len(merged) + 1)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(END_OFFSETS, END_OFFSETS, st.integers(1, 9))
def test_merge_finds_all_overlaps_and_groups_for_any_segment_size(a, b, segment_size):
    path = merge_ends(a, b, segment_size)
    assert list(zip(*path.links())) == [
        (i, j)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b]))
        if a_start < b_end and b_start < a_end
    ]
    for ends, group_ends in zip((a, b), path.group_ends()):
        assert ends[group_ends - 1].tolist() == sorted(set(a) & set(b))


def test_wordwise_encoding_matches_full_text_encoding():
    a, b = plain_tokenizers()
    encoders = [WordwiseEncoder(path, plain_specials=True) for path in paths()]
    assert all(encoder.vocabulary.wordwise for encoder in encoders)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check(texts):
        a_ids, b_ids = (
            encoder.encode([text.encode() for text in texts]) for encoder in encoders
        )
        expected = a.encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in a_ids] == [
            encoding.ids for encoding in expected
        ]
        assert [ids.tolist() for ids in b_ids] == b.encode(texts)

    check()


def test_links_and_groups_match_reference_on_edge_cases(aligned, rows):
    reference = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    groups = [
        (doc_id, format_reference_alignment(*alignment))
        for doc_id, *alignment in reference
    ]
    assert_rows_equal(aligned.select("doc_id", format_alignment_groups()), groups)
    links = [
        (n, group, i, a[i], j, b[j])
        for n, a, b, doc_links in reference
        for group, i, j in doc_links
    ]
    assert Counter(collect_rows(explode_token_links(aligned))) == Counter(links)


@pytest.mark.parametrize("max_shared", [1, 300, 10**6])
def test_scores_are_independent_of_broadcast_limit(aligned, rows, max_shared):
    scored = score_links(aligned, count_pairs(aligned), max_shared)
    assert_rows_equal(scored, [row[:-1] for row in brute_force(rows)])


def test_alignment_is_symmetric(spark):
    docs = documents(spark, [(1, make_prose(1, 30, "cc"))])
    links, swapped = (
        explode_token_links(align_tokens(docs, *pair))
        for pair in (paths(), paths()[::-1])
    )
    assert_rows_equal(
        links, swapped.select("doc_id", "group", "b_place", "b_id", "a_place", "a_id")
    )


def test_alignment_is_empty_when_text_does_not_round_trip(spark):
    # Deliberately corrupt the text with an invalid UTF-8 byte.
    corrupt = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(x'61FF') AS text")
    )
    lossy = tokenizer_path("word_bpe_49k.json")
    for docs, path_pair in (
        (corrupt, paths()),
        (documents(spark, [(0, "A  b")]), [lossy, paths()[1]]),
    ):
        assert collect_rows(align_tokens(docs, *path_pair)) == [
            (0, 0, 0, 0, 0, b"", b"", b"")
        ]


def test_empty_table(spark):
    empty = align_tokens(documents(spark, []), *paths())
    assert (
        score_links(empty, count_pairs(empty)).isEmpty()
        and explode_token_links(empty).isEmpty()
    )
