"""Test nearest-neighbour search on synthetic words and points against brute-force results."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.models.songs import similar_songs
from gleanery.models.songs_sql import SIMILAR_SONG_DISTANCES
from gleanery.operators import neighbours
from gleanery.operators.neighbours import nearest_neighbours
from gleanery.operators.spelling import correct_spelling
from tests.support import assert_query_matches_sql, assert_rows_equal, data_folder


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 3])
def test_spelling_picks_nearest_then_most_frequent_word_at_any_length(
    spark, max_distance
):
    rng = Random(max_distance)

    def apply_random_edits(word):
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos] + rng.choice(["", *"abc"]) + word[pos + rng.randrange(2) :]
            )
        return word

    lengths = [1, 2, 4, 5, 5, 6, 23, 24, 25, 30] * 5
    counts = {
        "".join(rng.choices("abc", k=length)): rng.randint(1, 3) for length in lengths
    }
    input_words = {apply_random_edits(word) for word in [*counts] * 4}
    expected = []
    for word in input_words - counts.keys():
        distance, neg_count, best = min(
            (edit_distance(word, term), -counts[term], term) for term in counts
        )
        is_match = distance <= max_distance
        expected.append(
            (word, best, distance, -neg_count) if is_match else (word, None, None, None)
        )
    words = spark.createDataFrame(zip([*input_words, "z" * 100_000]), "word STRING")
    dictionary = spark.createDataFrame(
        counts.items(), "word STRING, occurrences BIGINT"
    )
    actual = correct_spelling(words, dictionary, max_distance)
    assert_rows_equal(actual, [*expected, ("z" * 100_000, None, None, None)])


def get_actual_and_expected_neighbours(spark, points, groups, k):
    rows = zip(range(len(points)), groups.tolist(), *points.T.tolist())
    points_df = spark.createDataFrame(rows, "n BIGINT, own BIGINT, x DOUBLE, y DOUBLE")
    expected = []
    for n, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        candidates = np.flatnonzero(groups != groups[n])
        nearest = candidates[
            np.argsort(distances[candidates], kind="stable")[:k]
        ].tolist()
        expected += [
            (n, rank, idx, distances[idx].item()) for rank, idx in enumerate(nearest, 1)
        ]
    return (
        nearest_neighbours(points_df, "n", "own", [F.col("x"), F.col("y")], k, 100),
        expected,
    )


def test_search_is_exact_and_prunes_blocks_with_skewed_points_and_groups(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    query_counts = []
    original_search = neighbours._search
    points = rng.normal(size=(3000, 2)).round(1)
    groups = rng.integers(1, 300, 3000)
    points[:1000] = 0.5
    points[1000:2000], groups[1000:2000] = rng.normal(9, 0.01, (1000, 2)), 0
    points[-1] = 1e6

    def search_spy(queries, **kwargs):
        query_counts.append(queries.count())
        return original_search(queries, **kwargs)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    assert_rows_equal(*get_actual_and_expected_neighbours(spark, points, groups, 5))
    assert query_counts[1] < 2 * len(points)


def test_returns_fewer_than_k_neighbours_when_other_groups_are_too_small(spark):
    points = np.random.default_rng(2).normal(size=(300, 2))
    groups = np.arange(300) // 298
    assert_rows_equal(*get_actual_and_expected_neighbours(spark, points, groups, 5))


def test_similar_song_distances_match_sql(spark, awkward_folder, empty_folder):
    def get_distances(spark, folder):
        return similar_songs(spark, folder).drop("similar_track_id")

    folders = [data_folder("sf0.1"), awkward_folder, empty_folder]
    assert all(
        assert_query_matches_sql(spark, get_distances, SIMILAR_SONG_DISTANCES, folders)[
            :2
        ]
    )
