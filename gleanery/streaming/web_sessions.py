"""Streaming version of the last action job: sessionize two streams and join them at report time.

A late row can make two sessions overlap or renumber all of a user's later sessions, and the ID map
can also change. Only the sessions are therefore stored, and they are joined when a report runs.
The report reads one row per session and never rescans raw requests or events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.incremental.sessions import define_session_table
from gleanery.operators.sessions import number_sessions
from gleanery.plans.web_sessions import (
    REQUEST_MARKER,
    get_identity_links,
    get_latest_matched_events,
    join_overlapping_sessions,
    clean_tracked_events,
    extract_user_requests,
)
from gleanery.sources.datasets import load, load_stream
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import materialize
from gleanery.storage.store import Table, TableStore
from gleanery.streaming.runner import write_stream_to_store
from gleanery.streaming.sessions import sessionize_stream

# Duplicates do not affect session bounds or the last event, so no deduplication state is needed.
LOGGED_SESSIONS = define_session_table("logged_sessions", "user_id", "deliveries")
TRACKED_SESSIONS = define_session_table(
    "tracked_sessions", "user_email", "deliveries", label="event"
)


def sessionize_web_streams(
    requests: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Sessionize both streams in one stateful operator, keyed by ``is_logged`` and ``user``."""
    logged = requests.select(F.lit(True), "user_id", "request_time", F.lit(None))
    tracked = events.select(F.lit(False), "user_email", "event_time", "event")
    combined_stream = logged.union(tracked).toDF("is_logged", "user", "time", "event")
    return sessionize_stream(
        combined_stream, ["is_logged", "user"], "time", "deliveries", gap, label="event"
    )


def get_stored_last_actions(
    store: TableStore, links: DataFrame, compat: bool = False
) -> DataFrame:
    """Return each user's latest event from stored tracked sessions that overlap a logged session."""
    logged = number_sessions(store.read(LOGGED_SESSIONS), "user_id")
    tracked = number_sessions(store.read(TRACKED_SESSIONS), "user_email")
    return get_latest_matched_events(
        join_overlapping_sessions(logged, tracked, links, compat)
    )


def run_web_session_stream(
    spark: SparkSession,
    log_path: str,
    events_path: str,
    store_path: str,
    marker: str = REQUEST_MARKER,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize the log and event streams, recording the exit event of each tracked session.

    A store is only valid for one session gap. Use a new store when the gap changes.
    """
    updates = sessionize_web_streams(
        extract_user_requests(
            load_stream(spark, "app_log", log_path, files_per_batch), marker
        ),
        clean_tracked_events(
            load_stream(spark, "user_events", events_path, files_per_batch)
        ),
        timedelta(minutes=gap_minutes),
    )
    store = TableStore(spark, store_path)
    write_stream_to_store(store, updates, _split_by_source, interval)
    return store.read(TRACKED_SESSIONS)


def run_last_action_report(
    spark: SparkSession,
    store_path: str,
    id_map_path: str,
    output_path: str,
    compat: bool = False,
) -> DataFrame:
    """Report each user's last action in a web session, from the web-session-stream store.

    The report can run while the stream is active, and the ID map may change between reports.
    """
    store = TableStore(spark, store_path).holding(TRACKED_SESSIONS)
    links = get_identity_links(load(spark, "id_map", id_map_path))
    actions = materialize(get_stored_last_actions(store, links, compat))
    write_outputs({"last_actions": actions}, output_path)
    return actions


def _split_by_source(updates: DataFrame) -> dict[Table, DataFrame]:
    return {
        LOGGED_SESSIONS: updates.filter("is_logged").withColumnRenamed(
            "user", "user_id"
        ),
        TRACKED_SESSIONS: updates.filter("NOT is_logged").withColumnRenamed(
            "user", "user_email"
        ),
    }
