"""Streaming jobs for tracked events: exactly-once ingestion, sessionization and last actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.incremental.sessions import define_session_table
from gleanery.plans.web_sessions import clean_tracked_events
from gleanery.sources.datasets import load_stream
from gleanery.storage.store import Table, utc_day
from gleanery.streaming.distinct import deduplicate_stream
from gleanery.streaming.runner import upsert_stream
from gleanery.streaming.sessions import sessionize_stream

EVENTS = Table(
    "events",
    "user_email STRING, event_time TIMESTAMP, event STRING, referrer STRING, url STRING",
    partitions={"day": utc_day("event_time")},
)

EVENT_SESSIONS = define_session_table("event_sessions", "user_email", "num_events")


def _merge_user_actions(actions: DataFrame) -> DataFrame:
    latest_first = F.struct(-F.unix_micros("last_time"), "event", "url", "last_time")
    return (
        actions.groupBy("user_email")
        .agg(F.min("first_time").alias("first_time"), F.min(latest_first).alias("last"))
        .select("user_email", "first_time", "last.last_time", "last.event", "last.url")
    )


LAST_ACTIONS = Table(
    "last_actions",
    "user_email STRING, first_time TIMESTAMP, last_time TIMESTAMP, event STRING, url STRING",
    resolve=_merge_user_actions,
)


def get_first_and_last_actions(events: DataFrame) -> DataFrame:
    """Return each user's first event time and latest event, for batch or streaming input."""
    event_time = F.col("event_time")
    return _merge_user_actions(
        events.withColumns({"first_time": event_time, "last_time": event_time})
    )


def run_event_ingest(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest events into a table exactly once, dropping anonymous and unnamed events."""
    events = clean_tracked_events(
        load_stream(spark, "user_events", input_path, files_per_batch)
    )
    return upsert_stream(deduplicate_stream(events), EVENTS, store_path, interval)


def run_session_stream(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize a stream of out-of-order events by user, with a 30-minute inactivity gap."""
    events = clean_tracked_events(
        load_stream(spark, "user_events", input_path, files_per_batch)
    )
    sessions = sessionize_stream(
        deduplicate_stream(events), ["user_email"], "event_time", "num_events"
    )
    return upsert_stream(sessions, EVENT_SESSIONS, store_path, interval)


def run_last_action_stream(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each user's most recent action as events arrive."""
    events = clean_tracked_events(
        load_stream(spark, "user_events", input_path, files_per_batch)
    )
    return upsert_stream(
        get_first_and_last_actions(events), LAST_ACTIONS, store_path, interval
    )
