"""Test ranking, frequency, trend, baseline, quantile, sketch, sampling and profile operators."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.operators import frequencies, ranking, trends
from gleanery.operators.baselines import Baseline, baseline_adjusted_mean
from gleanery.operators.profile import profile_fields
from gleanery.operators.quantiles import integer_quantiles
from gleanery.operators.sampling import sample_by_key
from gleanery.operators.sketches import (
    estimate_distinct,
    distinct_sketch,
    frequent_items,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(5000, numPartitions=3).select(
        F.nullif(F.col("id") % 2, F.lit(0)), "id"
    )
    ranked = ranking.top_k(df.toDF("odd", "id"), [F.desc("id")], k, by=["odd"])
    max_ids = [(None, 4998), (1, 4999)]
    assert_rows_equal(
        ranked,
        [(odd, max_id - 2 * n, n + 1) for odd, max_id in max_ids for n in range(k)],
    )


def test_top_k_rejects_zero_k(spark):
    with pytest.raises(ValueError):
        ranking.top_k(spark.range(1), ["id"], 0)


def test_totals_include_items_outside_top_k(spark):
    counts = [(None, "a", 1), (None, "b", 5), (None, "c", 3)]
    items = spark.createDataFrame(counts, "day string, item string, n long")
    ranked = ranking.totals_with_top_k(items, ["day"], [F.desc("n")], 2, {"total": "n"})
    ranked_lists = ranking.collect_ranked_lists(
        ranked, ["day", "total"], F.col("item"), "items"
    )
    assert collect_rows(ranked_lists) == [(None, 9, ["b", "c"])]


def test_match_rate_ignores_null_flags(spark):
    flags = [("a", True), ("a", False), ("a", None), ("b", None)]
    rates = ranking.match_rate(
        spark.createDataFrame(flags, "k string, hit boolean"), ["k"], "hit"
    )
    assert_rows_equal(rates, [("a", 1, 2, 50.0), ("b", 0, 0, None)])


def test_word_associations_match_stepwise_computation(spark):
    texts = spark.createDataFrame(
        [
            ("x", ["aa", "bb", "aa", "c"]),
            ("y", ["bb", "dd"]),
            (None, ["aa", "bb"]),
            ("x", None),
        ],
        "label string, words array<string>",
    )

    def compute_frequencies(df):
        return frequencies.word_frequencies(
            frequencies.word_totals(df, F.col("words"), 2)
        )

    stepwise = frequencies.relative_frequencies(
        compute_frequencies(texts.filter("label = 'y'")),
        compute_frequencies(texts),
        1 / 7,
    )
    assert_rows_equal(stepwise, [("bb", 1, 3, 1 / 2, 3 / 7, 7 / 6)])
    associations = frequencies.word_associations(
        texts, F.col("words"), "label", 1 / 7, 2
    )
    assert_rows_equal(associations.filter("label = 'y'").drop("label"), stepwise)


def test_velocity_handles_increases_decreases_and_missing_periods(spark):
    history = [(1, 0.01), (2, 0.04), (3, 0.01), (5, 0.02), (6, 0.02), (7, 0.0)]
    df = spark.createDataFrame(history, "period int, frequency double").withColumn(
        "w", F.lit(0)
    )
    velocities = trends.velocity(df, "w", F.col("period"))
    assert_rows_equal(
        velocities.select("period", "abs_vel", "rel_vel", "velocity"),
        [
            (1, 0.01, 1.0, 10_000.0),
            (2, 0.03, 2.0, 60_000.0),
            (3, -0.03, -2.0, -60_000.0),
            (5, 0.02, 1.0, 20_000.0),
            (6, 0.0, 1.0, 0.0),
            (7, -0.02, None, None),
        ],
    )
    trending = trends.rank_trending(df, "w", "period", F.col("period"), 5)
    assert_rows_equal(trending.select("period"), [(1,), (2,), (5,)])


def test_baselines_are_subtracted_per_row(spark):
    trips = spark.createDataFrame(
        [("X", "A", "B", 10, 20), ("Y", "B", "A", 0, 300), ("Y", "A", "C", 30, 40)],
        "who string, start string, finish string, wait int, delay int",
    )
    baselines = [Baseline("out", "start", "wait"), Baseline("in", "finish", "delay")]
    adjusted = baseline_adjusted_mean(trips, "who", "delay", baselines)
    assert_rows_equal(adjusted, [("X", 1, -20.0), ("Y", 2, -10.0)])


def test_quantiles_are_exact_across_blocks(spark):
    rng = Random(1)
    groups = {
        "wide": [rng.randint(-(2**31), 2**31 - 1) for _ in range(301)],
        "tied": [0] * 90 + [70_000] * 10,
        None: [5],
    }
    rows = [(name, value) for name in groups for value in [*groups[name], None]]
    quantiles = {"p50": 0.5, "p90": 0.9, "p100": 1.0}
    actual = integer_quantiles(
        spark.createDataFrame(rows, "k string, v int"), ["k"], "v", quantiles
    )
    assert_rows_equal(
        actual,
        [
            (
                name,
                len(v),
                *(sorted(v)[math.ceil(q * len(v)) - 1] for q in quantiles.values()),
            )
            for name, v in groups.items()
        ],
    )


def test_distinct_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    def estimate(num_copies, num_partitions):
        df = spark.range(50_000 * num_copies, numPartitions=num_partitions)
        return df.agg(estimate_distinct(distinct_sketch(F.col("id") % 50_000))).first()[
            0
        ]

    assert estimate(1, 1) == estimate(2, 5) == pytest.approx(50_000, rel=0.03)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    total, error = 300_000, 0.0025
    bucket = F.col("id") % 1000
    item = (
        F.when(bucket < 333, "hot")
        .when(bucket < 343, "edge")
        .when(bucket < 347, "rare")
    )
    df = spark.range(total, numPartitions=6).select(
        item.otherwise(F.col("id").cast("string"))
    )
    actual = collect_rows(frequent_items(df.toDF("x"), "x", 0.01, error))
    assert {row[0] for row in actual} == {"hot", "edge"}
    for name, estimate, row_count in actual:
        assert row_count == total
        assert (
            abs(estimate - {"hot": 0.333, "edge": 0.01}[name] * total) <= error * total
        )
    assert frequent_items(df.toDF("x").filter("x = ''"), "x", 0.01, error).isEmpty()


def test_samples_are_nested_and_depend_only_on_key_and_seed(spark):
    def collect_sample(df, fraction, seed=1):
        return set(collect_rows(sample_by_key(df, "id", fraction, seed)))

    keys = spark.range(20_000)
    small = collect_sample(keys, 0.01)
    medium = collect_sample(keys, 0.1)
    assert small < medium
    assert abs(len(medium) - 2000) < 5 * math.sqrt(2000)
    assert (
        collect_sample(keys.union(keys).repartition(5), 0.1)
        == medium
        != collect_sample(keys, 0.1, seed=2)
    )


def test_profile_finds_fields_in_maps_and_structs(spark):
    schema = "n int, gone string, tags array<string>, m map<string,string>, s struct<`a.b`:string>"
    df = spark.createDataFrame(
        [
            (1, None, ["x"], {"flag": "true", "Flag": "", "void": None}, ("1.5",)),
            (1, None, None, {"flag": "false"}, ("2",)),
            (None, None, [], None, None),
        ],
        schema,
    )
    assert_rows_equal(
        profile_fields(df),
        [
            ("n", 2, 1, 1, "integer"),
            ("gone", 0, 3, 0, "empty"),
            ("m.flag", 2, 1, 2, "boolean"),
            ("m.Flag", 1, 2, 1, "empty"),
            ("m.void", 0, 3, 0, "empty"),
            ("s.a.b", 2, 1, 2, "decimal"),
        ],
    )
    assert_rows_equal(
        profile_fields(df.limit(0)),
        [(name, 0, 0, 0, "empty") for name in ("n", "gone", "s.a.b")],
    )
