"""Test content-defined line chunking and chunk deduplication against a sequential reference."""

from __future__ import annotations

import re
from itertools import combinations, groupby, pairwise, product
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from gleanery.llm import line_chunks as chunking
from gleanery.llm.line_chunks import (
    line_chunks,
    remove_repeated_chunks,
    deduplicate_chunks,
)
from tests.llm.corpus import make_article, documents, make_edge_case_rows
from tests.support import assert_rows_equal, evaluate, collect_rows


def compute_chunks(spark, texts):
    return evaluate(spark, line_chunks(F.col("x")), texts)


def find_repeated_line_indices(lines, seen):
    """Yield the indices of lines in duplicate blocks, checking multiline blocks of every length.

    ``seen`` is updated in place and maps each block to the document lines and end line index of
    its first occurrence.
    """
    nonblank = [i for i, line in enumerate(lines) if line.strip()]
    next_nonblank = dict(pairwise([*nonblank, len(lines)]))
    for first, last in combinations(nonblank, 2):
        source, end = seen.setdefault(tuple(lines[first : last + 1]), (lines, last))
        start = max(first, next_nonblank[end]) if source is lines else first
        yield from range(start, next_nonblank[last])


def reference_chunks(text):
    """Split text at local minima of a two-line rolling hash and return each chunk's lines."""
    lines = re.split(r"\n(?=[ \t\v\f\r]*[^ \t\n\v\f\r])", text)
    runs = groupby(xxhash.xxh64_intdigest(line.encode(), 42) for line in lines)
    hashes = [value ^ i % 2 for _, run in runs for i, value in enumerate(run)]
    mixed = (curr ^ (prev << 1 | prev >> 63) for prev, curr in pairwise([0, *hashes]))
    rolling = [(value + 2**63) % 2**64 for value in mixed]
    candidates = range(1, len(lines) - 2)
    boundaries = [
        i + 1 for i in candidates if rolling[i - 1] > rolling[i] < rolling[i + 1]
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def brute_force(rows):
    seen_blocks, seen_chunks = {}, set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        removed, duplicate_sizes, starts, end = (
            set(find_repeated_line_indices(lines, seen_blocks)),
            [],
            set(),
            0,
        )
        for chunk in reference_chunks(text):
            start = end
            passage = re.sub(r"\n\s*\Z", "", "\n".join(chunk))
            for line in chunk:
                starts.add(end)
                end += line.count("\n") + 1
            if passage in seen_chunks and "\n" in passage.strip():
                removed.update(range(start, end))
                duplicate_sizes.append(len(chunk))
            seen_chunks.add(passage)
        remaining = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        counts = (
            len(duplicate_sizes),
            sum(duplicate_sizes),
            len(removed & starts) - sum(duplicate_sizes),
        )
        yield doc_id, remaining, *counts, len(text) - len(remaining)


def random_texts(count):
    rng = Random(1)
    lines = ["one", "One", "one ", "two\r", "", " "]
    return ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(count)]


def test_chunks_round_trip_and_span_multiple_lines(spark):
    texts = [*random_texts(50), make_article(1, 300)]
    actual = compute_chunks(spark, texts)
    assert ["\n".join(chunks) for chunks in actual] == texts
    assert actual == [list(map("\n".join, reference_chunks(text))) for text in texts]
    assert min(chunk.count("\n") for chunk in actual[-1]) == 1
    assert 80 < len(actual[-1]) < 120


def test_inserted_line_changes_only_nearby_chunks(spark):
    lines = make_article(2, 90).split("\n")
    edits = [[*lines[:pos], "a new line", *lines[pos:]] for pos in range(0, 90, 7)]
    original, *edited = compute_chunks(
        spark, ["\n".join(text) for text in (lines, *edits)]
    )
    assert all(len(set(original) - set(chunks)) <= 3 for chunks in edited)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_deduplication_keeps_first_occurrence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("gleanery.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    block = make_article(3, 20)
    texts = [
        f"{make_article(10 + n, n)}\n{block}\n{make_article(30 + n, 3)}"
        for n in range(1, 9)
    ]
    texts += random_texts(60)
    expected = list(brute_force(enumerate(texts)))
    assert_rows_equal(
        remove_repeated_chunks(documents(spark, enumerate(texts))), expected
    )
    assert expected[0][1] == texts[0]
    assert all(removed > len(block) / 2 for *_, removed in expected[1:8])


def test_chunks_remove_long_block_interior_and_line_pairs_remove_edges(
    spark, monkeypatch
):
    block = make_article(3, 60)
    docs = documents(
        spark,
        [
            (n, f"{make_article(10 + n)}\n{block}\n{make_article(20 + n)}")
            for n in (1, 2)
        ],
    )
    deduplicated = remove_repeated_chunks(docs).filter("doc_id = 2").first()
    assert deduplicated.text == f"{make_article(12)}\n{make_article(22)}"
    assert (
        deduplicated.n_chunk_lines >= 48
        and deduplicated.n_chunk_lines + deduplicated.n_edge_lines == 60
    )

    original = chunking._spelled_out
    monkeypatch.setattr(
        chunking, "_spelled_out", lambda *args: original(*args).filter("NOT is_chunk")
    )
    pairs_only = remove_repeated_chunks(docs).filter("doc_id = 2").first()
    assert pairs_only.n_edge_lines < 50


def test_fully_removes_short_passages_duplicated_across_documents(spark):
    texts, expected = [], []
    for n, (size, occurrence) in enumerate(product(range(2, 6), range(26))):
        before = make_article(1000 + n, 1 + n % 5)
        after = make_article(2000 + n, 1 + n % 3)
        texts.append(f"{before}\n{make_article(40 + size, size)}\n{after}")
        expected.append(f"{before}\n{after}" if occurrence else texts[-1])
    actual = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_rows_equal(actual.select("doc_id", "text"), list(enumerate(expected)))


def test_surrounding_blank_lines_do_not_affect_duplicate_detection(spark):
    texts = ["a\nb\n\nc", "d\na\nb\ne", " \na\nb\n", "\nb\n\nf", "\nb\n\ng"]
    deduplicated = deduplicate_chunks(documents(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        deduplicated, [(0, texts[0]), (1, "d\ne"), (3, texts[3]), (4, texts[4])]
    )


def test_chunking_of_identical_lines_is_independent_of_offset(spark):
    block = "\n".join([make_article(4, 6), *["the same line"] * 9, make_article(5, 6)])
    actual = compute_chunks(
        spark, [f"{make_article(6, offset)}\n{block}" for offset in range(1, 5)]
    )
    (run_chunks,) = {
        tuple(chunk for chunk in chunks if "same" in chunk) for chunks in actual
    }
    assert run_chunks.count("the same line\nthe same line") >= 2


def test_collapses_long_run_of_identical_lines(spark):
    text = "\n".join([make_article(7), *["the same line"] * 1000, make_article(8)])
    ((remaining,),) = collect_rows(
        remove_repeated_chunks(documents(spark, [(1, text)])).select("text")
    )
    assert remaining.startswith(make_article(7)) and remaining.endswith(make_article(8))
    assert 2 <= remaining.count("the same line") <= 8


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: F.length(value).cast("long"))
    actual = remove_repeated_chunks(
        documents(spark, enumerate(["a\nb", "a\nc", "a\nb"]))
    )
    assert sorted(collect_rows(actual.select("doc_id", "text"))) == [
        (0, "a\nb"),
        (1, "a\nc"),
        (2, ""),
    ]


def test_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    duplicate = (None, make_article(902))
    unchanged = [row for row in make_edge_case_rows() if row != duplicate]
    assert_rows_equal(
        remove_repeated_chunks(docs).select("doc_id", "text"), [*unchanged, (None, "")]
    )
    deduplicated = deduplicate_chunks(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "row"),
        [(*row, "extra") for row in unchanged],
    )


def test_empty_table(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
