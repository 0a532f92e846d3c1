"""Tests for session and interval operators against pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.operators import sessions
from gleanery.operators.history import aggregate_as_of
from gleanery.operators.intervals import Instants, Intervals, count_nearby, overlap_join
from tests.support import assert_rows_equal

GAP_SECONDS = 10
GAP = timedelta(seconds=GAP_SECONDS)


def generate_random_events(seed: int) -> list[tuple[str, int, str]]:
    rng = Random(seed)
    keys = rng.choices(["robot", "a", "b"], weights=[6, 2, 1], k=450)
    return [(key, rng.randint(-500, 500), rng.choice("xyz")) for key in keys]


def create_events_df(spark, events):
    df = spark.createDataFrame(events, "key string, second long, item string")
    return df.withColumn("time", F.timestamp_seconds("second"))


def sessionize_events(events):
    """Yield each event with its session ID and position within the session."""
    previous, session_id, position = None, 0, 0
    for event in sorted(events):
        if previous is None or previous[0] != event[0]:
            session_id, position = 1, 0
        elif event[1] - previous[1] > GAP_SECONDS:
            session_id, position = session_id + 1, 0
        else:
            position += 1
        yield *event, session_id, position
        previous = event


def test_inactivity_equal_to_gap_does_not_start_new_session(spark):
    events_df = create_events_df(
        spark, [("a", second, "x") for second in (0, 1800, 3601, None)]
    )
    sessionized_df = sessions.sessionize(events_df, "key", "time")
    assert_rows_equal(
        sessionized_df.select("second", "session_id"), [(0, 1), (1800, 1), (3601, 2)]
    )


@pytest.mark.parametrize("slice_seconds", [1, 7, 600])
def test_sessionize_is_independent_of_slice_width(spark, slice_seconds):
    events = generate_random_events(slice_seconds)
    slice_width = timedelta(seconds=slice_seconds)
    sessionized_df = sessions.sessionize(
        create_events_df(spark, events), "key", "time", GAP, ["item"], slice_width
    )
    assert_rows_equal(sessionized_df.drop("time"), sessionize_events(events))


def test_session_bounds_match_spark_session_window(spark):
    events_df = create_events_df(spark, generate_random_events(1))
    bounds = sessions.session_bounds(
        events_df, "key", "time", GAP, [sessions.count_as("n")]
    )
    windows = events_df.groupBy(
        "key", F.session_window("time", f"{GAP_SECONDS} seconds")
    ).agg(F.min("time"), F.max("time"), F.count("*"))
    assert_rows_equal(bounds.drop("session_id"), windows.drop("session_window"))


def test_merged_batch_sessions_match_full_recompute(spark):
    events = generate_random_events(2)
    measures = [
        sessions.count_as("n"),
        sessions.earliest("first", "time", "item"),
        sessions.latest("last", "time", "item"),
    ]

    def compute_bounds(batch):
        return sessions.session_bounds(
            create_events_df(spark, batch), "key", "time", GAP, measures
        )

    partial_sessions = compute_bounds(events[:300]).union(compute_bounds(events[300:]))
    assert_rows_equal(
        sessions.merge_sessions(partial_sessions, "key", GAP, measures),
        compute_bounds(events),
    )


@pytest.mark.parametrize("slice_seconds", [1, 10, 37])
def test_transitions_cross_slice_boundaries(spark, slice_seconds):
    events = generate_random_events(slice_seconds)
    slice_width = timedelta(seconds=slice_seconds)
    expected = [
        (a[0], a[2], b[2])
        for a, b in pairwise(sorted(events))
        if a[0] == b[0] and b[1] - a[1] <= GAP_SECONDS and a[2] != b[2]
    ]
    actual = sessions.transitions(
        create_events_df(spark, events), "key", "time", "item", GAP, slice_width
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_aggregate_as_of_crosses_slice_boundaries(spark, inclusive):
    events = generate_random_events(9)
    measures = [sessions.count_as("n")]
    events_df = create_events_df(spark, events)
    actual = aggregate_as_of(
        events_df, "key", "time", F.col("item") == "x", measures, inclusive, GAP
    )
    as_of_points = {(key, time) for key, time, item in events if item == "x"}
    expected = [
        (
            key,
            time,
            sum(k == key and t < time + inclusive for k, t, _ in events) or None,
        )
        for key, time in as_of_points
    ]
    assert_rows_equal(actual.select("key", F.unix_seconds("time"), "n"), expected)


LINKS = [("1", "a"), ("1", "b"), ("2", "b"), ("3", "nobody"), (None, "a")]
# Give one ID enough fan-out that its links are resolved from the other side of the join.
LINKS += [("1", f"idle{i}") for i in range(30)]


@pytest.mark.parametrize("equal_starts", [True, False])
def test_overlap_join_returns_each_pair_once(spark, equal_starts):
    rng = Random(3)

    def generate_spans(keys):
        starts = rng.choices(range(-40, 40), k=60)
        return [(rng.choice(keys), s, s + rng.choice([0, 0, 1, 5, 30])) for s in starts]

    def create_intervals(rows, side):
        column_names = [f"{side}_key", f"{side}_start", f"{side}_end"]
        raw_df = spark.createDataFrame(rows, "k string, s long, e long")
        intervals_df = raw_df.select("k", *map(F.timestamp_seconds, "se"))
        return Intervals(intervals_df.toDF(*column_names), *column_names)

    left = generate_spans(["1", "2", "3", None])
    right = generate_spans(["a", "b", "c"])
    expected = [
        (*a, *b)
        for a, b in product(left, right)
        if a[0] and (a[0], b[0]) in LINKS
        if a[1] < b[1] < a[2] or b[1] < a[1] < b[2] or (equal_starts and a[1] == b[1])
    ]
    links = spark.createDataFrame(LINKS, "l_key string, r_key string")
    sides = create_intervals(left, "l"), create_intervals(right, "r")
    pairs = overlap_join(*sides, links, equal_starts, timedelta(seconds=8))
    columns = [
        column
        for side in sides
        for column in (side.key, F.unix_seconds(side.start), F.unix_seconds(side.end))
    ]
    assert_rows_equal(pairs.select(*columns), expected)


def test_count_nearby_uses_inclusive_bounds(spark):
    rng = Random(4)
    anchors = [
        (n, rng.choice("123"), rng.randint(-20, 20) * 1000 + rng.choice([0, 1, 999]))
        for n in range(80)
    ]
    events = [(rng.choice("abc"), rng.randint(-25, 25), item) for item in "xy" * 60]
    expected = Counter(
        (anchor_id, item)
        for (anchor_id, user, millis), (key, second, item) in product(anchors, events)
        if (user, key) in LINKS and abs(millis - 1000 * second) <= 3000
    )
    anchors_df = spark.createDataFrame(anchors, "n long, who string, at long")
    counts = count_nearby(
        Instants(anchors_df.withColumn("at", F.timestamp_millis("at")), "who", "at"),
        Instants(create_events_df(spark, events), "key", "time"),
        spark.createDataFrame(LINKS, "who string, key string"),
        "item",
        timedelta(seconds=3),
    )
    assert_rows_equal(
        counts.select("n", "item", "num_events"), [(*k, n) for k, n in expected.items()]
    )
