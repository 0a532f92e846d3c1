"""Test importance resampling and the distributed sort against pure-Python references."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm.importance import HashedNgrams, fit_importance, resample
from gleanery.llm.regular_sort import with_global_rank
from tests.llm.corpus import documents, make_df, make_edge_case_rows, make_prose
from tests.support import assert_rows_equal, describe_executed_plan, collect_rows


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, targets, size=10_000, max_ngram_size=1, percent=10):
    def hash_ngrams(text):
        words = tokenize_words(text)
        sizes = range(1, max_ngram_size + 1)
        ngrams = (words[i : i + n] for n in sizes for i in range(len(words) - n + 1))
        return [zlib.crc32(" ".join(ngram).encode()) % size for ngram in ngrams]

    raw = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw.total() + size
    target_total = target.total() + size
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        ratios = [
            (target[b] + 1) * raw_total / ((raw[b] + 1) * target_total) for b in buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append([doc_id, len(ratios), weight, weight + noise, None])
    candidates = [
        row for row, (_, text) in zip(scored, rows) if len(tokenize_words(text)) >= 20
    ]
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(("segment_rows", "max_samples"), [(10**6, 10**5), (150, 100)])
def test_global_rank_matches_python_sort(spark, segment_rows, max_samples):
    rng = Random(1)
    values = [-(2**63), -256, -1, 0, 1, 255, 256, 2**32, 2**63 - 1]
    rows = [(rng.choice(values), rng.randrange(-50, 50)) for _ in range(2000)]
    ranked = with_global_rank(
        make_df(spark, rows, "serial BIGINT, size INT"), segment_rows, max_samples
    )
    assert ranked.columns == ["serial", "size", "rank"]
    assert_rows_equal(
        ranked, [(*row, rank) for rank, row in enumerate(sorted(rows), 1)]
    )


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 7, xxhash64(id))", "0"])
def test_partitions_are_balanced_regardless_of_key_skew(spark, key):
    ranked = with_global_rank(
        spark.range(0, 60_000, 1, 5).selectExpr(key), segment_rows=5000
    )
    sizes = [
        size for _, size in collect_rows(ranked.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 1.5 * 5000
    assert not [
        node
        for node in describe_executed_plan(ranked)
        if re.search("Window|SinglePartition", node)
    ]


def test_global_rank_handles_single_row_and_rejects_nulls(spark):
    assert collect_rows(with_global_rank(spark.range(1))) == [(0, 1)]
    with pytest.raises(Exception, match="nulls cannot be ranked"):
        with_global_rank(make_df(spark, [(None,)], "key BIGINT"))


def test_resampling_favours_target_distribution_and_matches_reference(spark):
    rows = [
        (n, make_prose(n, 15 + n % 30, "aa" if n % 5 else "bb")) for n in range(400)
    ]
    targets = [make_prose(1000 + n, 200, "bb") for n in range(40)]
    docs = documents(spark, rows)
    model = fit_importance(
        docs, documents(spark, enumerate(targets)), HashedNgrams(20_000, 2)
    )
    actual = collect_rows(resample(docs, model))
    assert_rows_equal(actual, brute_force(rows, targets, 20_000, 2))
    weights = [
        sorted(row[2] for row in actual if (row[0] % 5 == 0) == is_target)
        for is_target in (True, False)
    ]
    assert weights[0][len(weights[0]) // 10] > weights[1][-len(weights[1]) // 10]


@pytest.mark.parametrize("targets", [[None, "", make_prose(1)], []])
def test_edge_case_rows_and_minimum_length(spark, targets):
    rows = [
        *make_edge_case_rows(),
        (8, "a " * 19),
        (9, "a " * 20),
        (10, "ÀB_c-D9\xa0e{F}" * 9),
    ]
    docs = documents(spark, rows)
    actual = resample(
        docs, fit_importance(docs, documents(spark, enumerate(targets))), percent=100
    )
    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert_rows_equal(actual, brute_force(rows, targets, percent=100))


def test_score_ties_are_broken_by_ascending_doc_id(spark, monkeypatch):
    monkeypatch.setattr("gleanery.llm.importance._gumbel_noise", lambda seed: F.lit(0))
    docs = documents(spark, [(doc_id, make_prose(1)) for doc_id in (3, None, -2, 0)])
    actual = resample(docs, fit_importance(docs, docs), percent=75).select(
        "doc_id", "rank"
    )
    assert_rows_equal(actual, [(-2, 1), (0, 2), (3, 3), (None, None)])


def test_empty_table(spark):
    docs = documents(spark, [])
    assert resample(docs, fit_importance(docs, docs)).isEmpty()
