"""Test containment search against a brute-force comparison of documents and benchmark items."""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import functions as F

from gleanery.llm import decontamination
from gleanery.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from gleanery.llm.documents import keyed_texts
from gleanery.session import session_settings
from tests.llm.corpus import (
    make_article,
    documents,
    make_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan_nodes, collect_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id BIGINT, text STRING")
    )


@cache
def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force(docs, items, threshold=0.8):
    pairs = []
    for item_id, item in set(items):
        width = next(
            (width for width in range(5, 0, -1) if shingles(item, width)), None
        )
        for doc_id, text in set(docs) if width else ():
            item_shingles = shingles(item, width)
            pairs.append(
                (
                    doc_id,
                    item_id,
                    len(item_shingles & shingles(text, width)) / len(item_shingles),
                )
            )
    return [pair for pair in pairs if pair[2] >= threshold]


def test_finds_items_shorter_than_a_shingle_in_long_documents(spark):
    items = [
        (4, "Who wrote Moby Dick?"),
        (2, "Moby Dick"),
        (1, "Ishmael"),
        (9, make_prose(2, 9)),
    ]
    quotes = [
        "who wrote MOBY-DICK",
        "Who wrote Dick? Moby!",
        "Call me Ishmael.",
        make_prose(2, 9),
    ]
    docs = [
        (n, f"{make_prose(10, 5000)} {quote} {make_prose(11)}")
        for n, quote in enumerate(quotes)
    ]
    tables = documents(spark, docs), benchmark(spark, items)
    expected = [(0, 4, 1.0), (3, 9, 1.0), (0, 2, 1.0), (2, 1, 1.0)]
    assert_rows_equal(brute_force(docs, items), expected)
    assert_rows_equal(find_contamination(*tables), expected)
    assert_rows_equal(find_contamination(*tables, min_item_words=4), expected[:2])


def test_matches_brute_force_across_item_and_document_sizes(spark):
    items = [(size, make_prose(size, size)) for size in (5, 6, 9, 14, 29, 54, 204)]
    docs = []
    for size, text in items:
        words = text.split()
        min_words = -(-4 * (size - 4) // 5) + 4
        quotes = [text, " ".join(words[:min_words]), " ".join(words[: min_words - 1])]
        quotes.append("!!\n".join(words).upper())
        for padding in (0, 30, 5000):
            filler = make_prose(1000 + len(docs), padding)
            docs += enumerate(
                (f"{filler} {quote} {filler}" for quote in quotes), len(docs)
            )
    expected = brute_force(docs, items)
    assert len(expected) >= len(docs) * 3 // 4
    assert_rows_equal(
        find_contamination(documents(spark, docs), benchmark(spark, items)), expected
    )


def test_shared_template_does_not_inflate_candidates_or_reduce_recall(
    spark, monkeypatch
):
    template, candidates = make_prose(1, 30), []
    items = [(n, f"{template} {make_prose(100 + n, 12)}") for n in range(60)] + [
        (60, template)
    ]
    docs = [(n, f"{template} {make_prose(500 + n)}") for n in range(40)] + [
        (40, items[7][1])
    ]
    find_candidates = decontamination._candidates

    def candidates_spy(*args):
        candidates.append(find_candidates(*args))
        return candidates[0]

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    actual = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows_equal(actual, brute_force(docs, items))
    assert candidates[0].count() < 2 * len(docs)


def test_candidate_search_shingles_each_text_once(spark):
    index = make_df(
        spark, [(1, 1, 0, 0)], "item INT, hash BIGINT, item_level INT, resolution INT"
    )
    candidates = decontamination._candidates(
        keyed_texts(documents(spark, [(1, "a")])), index, 5
    )
    assert (
        candidates._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )


def test_short_item_in_large_benchmark_does_not_shuffle_every_hash(spark, monkeypatch):
    monkeypatch.setattr("gleanery.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "_MAX_PROBED_IN_PLACE", 100)
    items = [(0, make_prose(0, 6)), *((n, make_prose(n, 300)) for n in (1, 2, 3))]
    docs = [(n, f"{make_prose(100 + n, 5000)} {text}") for n, text in items]
    find_candidates = decontamination._candidates
    shuffle_counts = []

    def candidates_spy(*args):
        for node in get_executed_plan_nodes(find_candidates(*args)):
            if node.nodeName() == "Exchange":
                shuffle_counts.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
        return find_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows_equal(actual, brute_force(docs, items))
    assert max(shuffle_counts) < 0.25 * 5000 * len(docs)


def test_signature_resolution_decreases_with_item_length(spark):
    counts = make_df(spark, [(1,), (8,), (40,), (1000,)], "shared BIGINT").orderBy(
        "shared"
    )
    actual = collect_rows(
        counts.select(decontamination._choose_resolution(F.col("shared"), 0.8, 1e-6))
    )
    assert actual == [(20,), (2,), (-1,), (-5,)]


def test_edge_case_rows(spark):
    quoted = make_article(903).split("\n")[1]
    items = [(1, None), (2, ""), (3, "X!"), (5, quoted), (5, quoted), (4, quoted)]
    items += [(None, make_article(902)), (6, make_article(905, 1500).split("\n")[-1])]
    docs = documents(spark, make_edge_case_rows())
    items_df = benchmark(spark, items)
    assert_rows_equal(
        find_contamination(docs, items_df), brute_force(make_edge_case_rows(), items)
    )

    flags = collect_rows(flag_contamination(docs, items_df))
    matches = [(None, None), (4, 4), (4, 4), (-5, None), (6, 3), (2**62, 6)]
    clean = [(doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3, None, None, 4, 7)]
    assert_rows_equal(
        flags, clean + [(doc_id, True, 1, item, 1.0) for doc_id, item in matches]
    )
    decontaminated = drop_contaminated(docs, items_df)
    assert decontaminated.columns == docs.columns
    assert_rows_equal(decontaminated.select("doc_id"), [row[:1] for row in clean])


def test_empty_tables(spark):
    rows = [(1, make_prose(1))]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    flags = flag_contamination(documents(spark, rows), benchmark(spark, []))
    assert collect_rows(flags) == [(1, False, 0, None, 0.0)]
