"""Tests that streaming jobs match their batch results despite out-of-order data and restarts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import contains_phrase
from gleanery.incremental.compaction import run_compaction
from gleanery.operators.ranking import latest_per_key, match_rate
from gleanery.operators.sessions import count_as, latest, session_bounds
from gleanery.plans import web_sessions
from gleanery.plans.posts import filter_city_posts
from gleanery.plans.traffic import filter_content_requests, aggregate_traffic
from gleanery.sources.datasets import (
    load_lexicon_from_folder,
    resolve_dataset_path,
    table,
)
from gleanery.storage import files
from gleanery.streaming import errors, events, posts, traffic
from gleanery.streaming.sessions import _preaggregate_events, merge_spans
from gleanery.streaming.web_sessions import (
    run_last_action_report,
    run_web_session_stream,
)
from tests.support import assert_rows_equal, read_lines, collect_rows

STREAMING_SOURCES = {"access_log", "app_log", "posts", "user_events"}


@pytest.fixture
def run_with_stops(
    spark, awkward_folder, tmp_path, monkeypatch
) -> Callable[..., DataFrame]:
    """Run a job on three files per stream, failing it before and after its second commit marker."""
    original_write_text = files.write_text
    attempts = count(1)

    def flaky_write_text(*args):
        attempt = next(attempts)
        if attempt != 2:
            original_write_text(*args)
        if attempt in (2, 3):
            raise RuntimeError("stopped")

    def prepare_input(dataset: str) -> str:
        if dataset not in STREAMING_SOURCES:
            return resolve_dataset_path(spark, awkward_folder, dataset)
        arrow_table = pq.read_table(
            resolve_dataset_path(spark, awkward_folder, dataset)
        )
        (tmp_path / dataset).mkdir()
        for part in range(3):
            shard = arrow_table.take(list(range(part, len(arrow_table), 3)))
            pq.write_table(shard, tmp_path / dataset / f"{part}.parquet")
        return str(tmp_path / dataset)

    def run(job, *datasets: str) -> DataFrame:
        job_args = [spark, *map(prepare_input, datasets), f"{tmp_path}/store"]
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(*job_args, files_per_batch=1)
        run_compaction(spark, job_args[-1])
        result = job(*job_args, files_per_batch=1)
        assert not result.isEmpty()
        return result

    monkeypatch.setattr(files, "write_text", flaky_write_text)
    return run


@pytest.fixture
def tracked(spark, awkward_folder):
    return web_sessions.clean_tracked_events(
        table(spark, awkward_folder, "user_events")
    ).distinct()


@pytest.fixture
def failures(spark, awkward_folder):
    error_log_df = (
        table(spark, awkward_folder, "app_log").filter("severity = 'Error'").distinct()
    )
    return web_sessions.extract_web_requests(error_log_df)


@pytest.fixture
def links(spark, awkward_folder):
    return web_sessions.get_identity_links(table(spark, awkward_folder, "id_map"))


def test_daily_traffic(spark, awkward_folder, run_with_stops):
    expected = aggregate_traffic(
        filter_content_requests(table(spark, awkward_folder, "access_log")), "day"
    )
    assert_rows_equal(
        run_with_stops(traffic.run_traffic_stream, "access_log"), expected
    )


def test_topic_share(spark, awkward_folder, run_with_stops):
    on_topic = contains_phrase(
        F.col("text"), load_lexicon_from_folder(spark, awkward_folder).topic
    )
    city_posts = filter_city_posts(table(spark, awkward_folder, "posts")).dropna(
        subset=["text"]
    )
    deduplicated_posts = city_posts.groupBy("state", "id_str").agg(
        F.bool_or(on_topic).alias("hit")
    )
    actual = run_with_stops(posts.run_topic_share_stream, "posts", "lexicon")
    assert_rows_equal(actual, match_rate(deduplicated_posts, ["state"], "hit"))


def test_sliding_window_sentiment(spark, awkward_folder, run_with_stops):
    all_posts = table(spark, awkward_folder, "posts")
    lexicon = load_lexicon_from_folder(spark, awkward_folder)
    actual = run_with_stops(posts.run_mood_stream, "posts", "lexicon")
    assert_rows_equal(actual, posts.compute_sliding_sentiment(all_posts, lexicon))


def test_event_ingest(run_with_stops, tracked):
    assert_rows_equal(run_with_stops(events.run_event_ingest, "user_events"), tracked)


def test_event_sessions(run_with_stops, tracked):
    expected = session_bounds(
        tracked, "user_email", "event_time", measures=[count_as("n")]
    )
    actual = run_with_stops(events.run_session_stream, "user_events")
    assert_rows_equal(actual, expected.drop("session_id"))


def test_last_actions(run_with_stops, tracked):
    first_event_times = tracked.groupBy("user_email").agg(F.min("event_time"))
    latest_events = latest_per_key(
        tracked, "user_email", "event_time", ["event", "url"]
    ).drop("referrer")
    actual = run_with_stops(events.run_last_action_stream, "user_events")
    assert_rows_equal(actual, first_event_times.join(latest_events, "user_email"))


def test_error_alerts(run_with_stops, failures, links):
    link_rows = collect_rows(links)
    expected = [
        (*row, sorted(email for user_id, email in link_rows if user_id == row[2]))
        for row in collect_rows(
            failures.select("log_id", "received_at", "user_id", "path")
        )
    ]
    assert_rows_equal(
        run_with_stops(errors.run_error_alerts, "app_log", "id_map"), expected
    )


def test_errors_join_events_across_batches(run_with_stops, failures, tracked, links):
    joined_df = failures.join(links, "user_id").join(tracked, "user_email")
    nearby_df = joined_df.filter(
        "abs(unix_millis(request_time) - unix_millis(event_time)) <= 30000"
    )
    actual = run_with_stops(
        errors.run_error_context, "app_log", "user_events", "id_map"
    )
    assert_rows_equal(actual, nearby_df.groupBy("log_id", "event").count())


def test_last_web_actions(
    spark, awkward_folder, tmp_path, run_with_stops, tracked, links
):
    measures = [latest("last", "event_time", "event")]
    expected = session_bounds(tracked, "user_email", "event_time", measures=measures)
    stored_sessions = run_with_stops(
        run_web_session_stream, "app_log", "user_events"
    ).drop("deliveries")
    assert_rows_equal(
        stored_sessions,
        expected.select("user_email", "session_start", "session_end", "last.event"),
    )
    requests = web_sessions.extract_user_requests(
        table(spark, awkward_folder, "app_log")
    )
    paths = (
        f"{tmp_path}/store",
        resolve_dataset_path(spark, awkward_folder, "id_map"),
        f"{tmp_path}/out",
    )
    for compat in (False, True):
        actual = run_last_action_report(spark, *paths, compat)
        assert not actual.isEmpty()
        assert_rows_equal(
            actual, web_sessions.last_actions(requests, tracked, links, compat=compat)
        )


def test_late_data_and_new_id_map_update_last_web_action(spark, tmp_path):
    log_dir, events_dir, id_map_path = (
        tmp_path / name for name in ("log", "events", "ids.csv")
    )
    store_path = f"{tmp_path}/store"
    file_ids = count()
    events_dir.mkdir()

    def ingest_batch(request_seconds: list[int], *events: tuple[int, str]) -> None:
        # Synthetic data with times in epoch seconds; requests must fall within the first minute.
        payload_template = (
            'web_request{"user_id"\t"7", "timestamp"\t"1970-01-01T00:00:%02dZ"}'
        )
        log_df = spark.createDataFrame(
            [(payload_template % second,) for second in request_seconds],
            "message STRING",
        )
        log_df.coalesce(1).write.mode("append").parquet(str(log_dir))
        lines = (
            f'{{"_p": "a@x.example", "_n": "{name}", "_t": {t}}}\n'
            for t, name in events
        )
        (events_dir / f"{next(file_ids)}.json").write_text("".join(lines))
        run_web_session_stream(spark, str(log_dir), str(events_dir), store_path)

    def run_report(id_mapping: str) -> list[tuple]:
        id_map_path.write_text(id_mapping)
        run_last_action_report(spark, store_path, str(id_map_path), f"{tmp_path}/out")
        return [
            (row[1], row[2], row[4])
            for row in read_lines(tmp_path / "out/last_actions")
        ]

    ingest_batch([5], (0, "open"), (9, "save"), (9000, "unconfirmed"))
    assert run_report("a@x.example,8") == []
    assert run_report("a@x.example,7") == [("save", "9000", "1")]
    # Late data: a timestamp tie at the session's end, an event within it, and an earlier session.
    ingest_batch([], (9, "pay"), (9, "zoom"))
    ingest_batch([], (8, "add"), (-9000, "open"))
    assert run_report("a@x.example,7") == [("pay", "9000", "2")]


def test_raw_files_are_ingested_incrementally_across_runs(spark, tmp_path):
    (tmp_path / "inbox").mkdir()

    def ingest_file(file_name: str, *event_seconds: int) -> list[tuple]:
        # Synthetic events.
        lines = [
            f'{{"_p": "a@x.example", "_n": "opened", "_t": {t}}}\n'
            for t in event_seconds
        ]
        (tmp_path / "inbox" / file_name).write_text("".join(lines))
        stored_sessions = events.run_session_stream(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/store"
        )
        return sorted(
            collect_rows(
                stored_sessions.select(F.unix_seconds("session_end"), "num_events")
            )
        )

    assert ingest_file("1.json", 0, 3600) == [(0, 1), (3600, 1)]
    assert ingest_file("2.json", 10**9) == [(0, 1), (3600, 1), (10**9, 1)]
    assert ingest_file("thirty years late.json", 1800, 0) == [(3600, 3), (10**9, 1)]


@given(st.lists(st.lists(st.integers(-40, 40), min_size=1), min_size=1))
def test_merge_spans_matches_full_recompute_and_flags_only_changes(batches):
    state = np.empty((0, 3), np.int64)
    event_times = []
    for batch in batches:
        event_times, expected = sorted(event_times + batch), []
        for time in event_times:
            extends_session = expected and time - expected[-1][1] <= 3
            start, _, num_events = (
                expected.pop() if extends_session else (time, time, 0)
            )
            expected.append([start, time, num_events + 1])
        previous_state = state.tolist()
        state, changed = merge_spans(
            state, np.array([[time, time, 1] for time in batch]), 3
        )
        assert state.tolist() == expected
        assert state[changed].tolist() == [
            span for span in expected if span not in previous_state
        ]


def test_hot_key_is_preaggregated_to_one_row_per_slice():
    times = np.arange(30_000)
    labels = [b"open"] * 19_999 + [None] + [b"open"] * 9_999 + [b"quit"]
    hot_key_columns = {
        "key": ["robot"] * len(times),
        "slice": times // 20_000,
        "time": times,
    }
    (spans,) = _preaggregate_events(
        iter(pa.table(hot_key_columns | {"label": labels}).to_batches(7000)), ["key"]
    )
    assert sorted(zip(*spans.to_pydict().values())) == [
        ("robot", 0, 19_999, 20_000, None),
        ("robot", 20_000, 29_999, 10_000, b"quit"),
    ]
