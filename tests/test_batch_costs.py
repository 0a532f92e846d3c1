"""Check on synthetic data that small batches write, shuffle and scan little, regardless of table size."""

from __future__ import annotations

import gzip
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.incremental import posts, sessions, traffic
from gleanery.session import session_settings
from gleanery.sources.datasets import table
from gleanery.storage.scratch import materialize
from gleanery.storage.store import TableStore
from gleanery.streaming import errors, events
from tests.support import assert_rows_equal, data_folder, get_executed_plan_nodes

SECONDS_PER_DAY = 86_400
USERS, DAYS = 1000, 20


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


def count_stored_rows(store) -> int:
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(store.location).rglob("*.parquet")
    )


@pytest.fixture
def measured(spark, store, monkeypatch):
    """Load a batch with auto-broadcast disabled. Return written, shuffled and scanned row counts."""

    def measure_batch(load_batch, *args) -> tuple[int, int, int]:
        plan_nodes = []
        original_write = TableStore._write
        count_before = count_stored_rows(store)

        def spy_write(store, target, df, *write_args):
            plan_nodes.extend(get_executed_plan_nodes(df))
            return original_write(store, target, df, *write_args)

        def spy_materialize(df):
            plan_nodes.extend(get_executed_plan_nodes(df.select("*")))
            return materialize(df)

        def sum_metric(node_pattern: str, metric: str) -> int:
            matching_nodes = (
                node for node in plan_nodes if re.match(node_pattern, node.nodeName())
            )
            return sum(node.metrics().apply(metric).value() for node in matching_nodes)

        monkeypatch.setattr(TableStore, "_write", spy_write)
        monkeypatch.setattr(sessions, "materialize", spy_materialize)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            load_batch(store, "small", *args)
        row_counts = sum_metric("Exchange", "shuffleRecordsWritten"), sum_metric(
            "Scan parquet", "numOutputRows"
        )
        return count_stored_rows(store) - count_before, *row_counts

    return measure_batch


@pytest.fixture
def streamed(spark, store, tmp_path, monkeypatch):
    """Run a streaming job on new events. Return its table, written row count and state update counts."""
    queries, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: queries.append(query) or original_stop(query),
    )

    def run_job(job, new_events_df) -> tuple:
        select_exprs = (
            "user_email AS _p",
            "unix_seconds(event_time) AS _t",
            "event AS _n",
        )
        new_events_df.selectExpr(*select_exprs).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        count_before = count_stored_rows(store)
        result_df = job(spark, f"{tmp_path}/inbox", store.location)
        state_updates = [
            operator.numRowsUpdated
            for operator in queries[-1].lastProgress.stateOperators
        ]
        return result_df, count_stored_rows(store) - count_before, state_updates

    return run_job


def visits(spark, users: range, days: range, second: int = 0):
    """Generate one event per user per day, ``second`` seconds after noon."""
    day = F.explode(F.lit(list(days))).alias("day")
    return (
        spark.range(users.start, users.stop)
        .select("id", day)
        .selectExpr(
            "concat(id, '@x.example') AS user_email",
            f"timestamp_seconds(day * {SECONDS_PER_DAY} + {SECONDS_PER_DAY // 2 + second}) AS event_time",
            "'opened' AS event",
            "string(NULL) AS referrer",
            "string(NULL) AS url",
        )
    )


def to_request_logs(events_df):
    select_exprs = "user_email AS user_id", "event_time AS request_time"
    return events_df.selectExpr(
        "xxhash64(user_email, event_time) AS log_id", *select_exprs
    )


def test_late_request_updates_only_one_session(spark, store, measured):
    sessions.add_requests(
        store, "history", to_request_logs(visits(spark, range(USERS), range(DAYS)))
    )
    late_df = to_request_logs(visits(spark, range(1), range(1), second=9))
    rows_written, rows_shuffled, rows_scanned = measured(sessions.add_requests, late_df)
    assert rows_written == 2 and rows_shuffled < 20 and rows_scanned < 6 * USERS
    session_sizes_df = (
        store.read(sessions.REQUEST_SESSIONS).groupBy("num_requests").count()
    )
    assert_rows_equal(session_sizes_df, [(1, USERS * DAYS - 1), (2, 1)])


def test_late_request_merges_into_session_ending_days_later(spark, store):
    half_hourly_time = F.timestamp_seconds(F.unix_seconds("event_time") / 48)
    long_session_df = visits(spark, range(1), range(201)).withColumn(
        "event_time", half_hourly_time
    )
    morning_df = long_session_df.filter(
        F.unix_seconds("event_time") < SECONDS_PER_DAY // 2
    )
    sessions.add_requests(store, "morning", to_request_logs(morning_df))
    sessions.add_requests(store, "history", to_request_logs(long_session_df))
    sessions.add_requests(
        store, "late", to_request_logs(visits(spark, range(1), range(1), 9))
    )
    assert_rows_equal(
        store.read(sessions.REQUEST_SESSIONS).select("num_requests"), [(202,)]
    )


def test_late_event_updates_only_one_session(spark, streamed):
    streamed(events.run_session_stream, visits(spark, range(USERS), range(DAYS)))
    late_df = visits(spark, range(1), range(1), second=9).union(
        visits(spark, range(5), range(5))
    )
    result_df, rows_written, state_updates = streamed(
        events.run_session_stream, late_df
    )
    assert (rows_written, state_updates) == (1, [1, 1])
    assert_rows_equal(
        result_df.groupBy("num_events").count(), [(1, USERS * DAYS - 1), (2, 1)]
    )


def test_last_action_stream_updates_only_affected_users(spark, streamed):
    job = events.run_last_action_stream
    streamed(job, visits(spark, range(USERS), range(2)))
    result_df, rows_written, state_updates = streamed(
        job, visits(spark, range(100), range(5))
    )
    assert (rows_written, state_updates, result_df.count()) == (100, [100], USERS)


def test_upsert_writes_only_redelivered_posts(spark, store, measured):
    history_df = table(spark, data_folder("sf0.01"), "posts")
    redelivered_df = history_df.filter(F.pmod(F.xxhash64("id_str"), 200) == 0)
    posts.upsert_posts(store, "history", history_df)
    rows_written, _, _ = measured(
        posts.upsert_posts, redelivered_df.withColumn("retweet_count", F.lit(10**9))
    )
    updated_df = store.read(posts.CURRENT_POSTS).filter(f"retweet_count = {10**9}")
    assert (
        0
        < rows_written
        == updated_df.count()
        == redelivered_df.select("id_str").distinct().count()
    )


def test_late_failure_and_event_join_only_affected_users_rows(spark, store, measured):
    ids_df = spark.range(USERS)
    links_df = ids_df.selectExpr(
        "string(id) AS user_id", "concat(id, '@x.example') AS user_email"
    )

    def load_batch(store, batch_id: str, users: range, second: int):
        events_df = visits(spark, users, range(2), second)
        failures_df = events_df.join(links_df, "user_email").selectExpr(
            "xxhash64(user_id, event_time) AS log_id",
            "user_id",
            "event_time AS request_time",
        )
        batch_df = materialize(errors.union_failures_and_events(failures_df, events_df))
        store.append(
            batch_id,
            errors.match_failures(store, batch_df, links_df, timedelta(seconds=30)),
        )

    load_batch(store, "history", range(USERS), 0)
    rows_written, rows_shuffled, _ = measured(load_batch, range(1), 30)
    assert rows_written == 8 and rows_shuffled < 100
    counts_df = store.read(errors.FAILURE_CONTEXT).groupBy("num_events").count()
    assert_rows_equal(counts_df, [(1, 2 * USERS - 2), (2, 4)])


def test_ingested_log_file_is_not_reopened(spark, store, tmp_path):
    gzipped_line = gzip.compress(
        b'h - - [18/May/2013:12:00:00 +0000] "GET /a HTTP/1.0" 200 5\n'
    )
    (tmp_path / "old log.gz").write_bytes(gzipped_line)
    traffic.run_traffic_upsert(spark, f"{tmp_path}/*.gz", store.location)
    # Corrupt the ingested file so that reopening it would fail the job.
    (tmp_path / "old log.gz").write_bytes(b"not gzip")
    (tmp_path / "new log.gz").write_bytes(gzipped_line)
    stored_df = traffic.run_traffic_upsert(spark, f"{tmp_path}/*.gz", store.location)
    assert_rows_equal(stored_df.select("num_requests"), [(2,)])
