"""Test token IDs against the reference tokenizer, packing plan bounds and packing round trips."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm.packing import assemble_sequences, pack_pieces
from gleanery.llm.packing_plan import SumIndex, best_fit, plan_sequences
from gleanery.llm.queries import TOKENIZER_FILE
from gleanery.llm.tokens import ID_TYPE, WordwiseEncoder, tokenize_and_chunk
from tests.llm.corpus import (
    documents,
    make_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0\u2028\u3000aéà7'.,😀", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)
COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 30))
PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_pattern_lengths(pattern):
    return sorted(length for length, count in pattern.parts for _ in range(count))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_wordwise_encoding_matches_full_text_encoding(name):
    path = tokenizer_path(name)
    encoder = WordwiseEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check(texts):
        actual = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected

    check()


@settings(deadline=None)
@given(COUNTS)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    used = Counter()
    for pattern in plan_sequences(counts, 40):
        assert (
            0 <= pattern.room == 40 - sum(get_pattern_lengths(pattern))
            and pattern.uses > 0
        )
        used.update(get_pattern_lengths(pattern) * pattern.uses)
    assert used == counts


@settings(deadline=None)
@given(COUNTS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=40
        )
        if capacity < 40:
            capacities.remove(capacity)
        capacities.append(capacity - length)
    actual = [
        pattern.room for pattern in best_fit(counts, 40) for _ in range(pattern.uses)
    ]
    assert sorted(actual) == sorted(capacities)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 20), st.integers(1, 3)), st.integers(1, 3), st.data()
)
def test_sum_index_finds_exact_complement_if_one_exists(counts, size, data):
    index = SumIndex(counts, 40)
    remaining = Counter(counts)
    for length, count in counts.items():
        if consumed := data.draw(st.integers(0, count)):
            index.consume(length, consumed)
            remaining[length] -= consumed
    feasible = [
        combo
        for combo in combinations_with_replacement(counts, size)
        if Counter(combo) <= remaining
    ]
    for gap in range(41):
        exact_fits = [sorted(combo) for combo in feasible if sum(combo) == gap]
        actual = index.complete((), gap, size)
        assert sorted(actual) in exact_fits if actual else not exact_fits


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12, 24: 6}
    assert sum(pattern.uses for pattern in best_fit(counts, 100)) == 13
    actual = [
        (get_pattern_lengths(pattern), pattern.uses)
        for pattern in plan_sequences(counts, 100)
    ]
    assert actual[:2] == [([23, 26, 51], 6), ([23, 23, 27, 27], 3)]
    assert sum(uses for _, uses in actual) == 11


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(1).lognormal(6.4, 1.1, 200_000).astype(int) % 2048 + 1
    )
    counts = {
        int(length): count * 5_000_003 for length, count in Counter(lengths).items()
    }
    patterns = plan_sequences(counts, 2048)
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert len(patterns) < 3 * 2048
    assert sum(pattern.uses for pattern in patterns) < 1.001 * lower_bound


def test_edge_case_rows_are_chunked_with_remainder_first(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    rows = [*make_edge_case_rows(), (8, " the" * 63), (9, " the" * 64)]
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        parts = np.split(ids, range(len(ids) % 64 or 64, len(ids), 64))
        starts = np.cumsum([0, *map(len, parts)]).tolist()
        expected += [
            (doc_id, n, starts[n], len(p), p.tobytes()) for n, p in enumerate(parts)
        ]
    packed = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), tokenizer_path(), 64, 0), 64
    )
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_rows(packed.select("sequence_id", "offset", "ids"))
    ):
        assert offset * ID_TYPE.itemsize == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 64 * ID_TYPE.itemsize
    assert (
        dict(collect_rows(assemble_sequences(packed).select("sequence_id", "ids")))
        == sequences
    )


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, [(n, make_prose(n % 50, 1 + n % 25)) for n in range(300)])
    pieces = with_conflicting_columns(
        tokenize_and_chunk(docs, tokenizer_path(), 128, 0)
    )
    baseline, repartitioned = (
        pack_pieces(pieces.repartition(count), 128) for count in (1, 7)
    )
    assert baseline.columns[-2:] == ["sequence_id", "offset"] and set(
        baseline.columns
    ) == set(pieces.columns)
    assert_rows_equal(baseline, repartitioned)
    n_sequences, n_tokens = baseline.selectExpr(
        "max(sequence_id) + 1", "sum(length)"
    ).first()
    assert n_sequences <= 1.03 * n_tokens / 128 + 1


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="lengths must be"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 8)


def test_empty_table(spark):
    packed = pack_pieces(
        tokenize_and_chunk(documents(spark, []), tokenizer_path(), 8, 0), 8
    )
    assert packed.isEmpty() and assemble_sequences(packed).isEmpty()
