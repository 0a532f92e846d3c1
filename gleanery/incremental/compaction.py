"""Table maintenance: compact many small batches into one."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gleanery.incremental.flights import FLIGHT_MONTHS
from gleanery.incremental.posts import CURRENT_POSTS
from gleanery.incremental.sessions import REQUEST_SESSIONS, REQUESTS
from gleanery.incremental.traffic import LOADED_FILES, RESOURCE_TRAFFIC
from gleanery.incremental.word_counts import WORD_COUNTS
from gleanery.storage.store import TableStore
from gleanery.streaming.errors import ALERTS, FAILURE_CONTEXT, FAILURES
from gleanery.streaming.events import EVENT_SESSIONS, EVENTS, LAST_ACTIONS
from gleanery.streaming.posts import SENTIMENT_WINDOWS, TOPIC_SHARE
from gleanery.streaming.traffic import DAILY_TRAFFIC
from gleanery.streaming.web_sessions import LOGGED_SESSIONS, TRACKED_SESSIONS

STORED_TABLES = (
    *(CURRENT_POSTS, FLIGHT_MONTHS, LOADED_FILES, RESOURCE_TRAFFIC, WORD_COUNTS),
    *(REQUESTS, REQUEST_SESSIONS, EVENTS, EVENT_SESSIONS, LAST_ACTIONS),
    *(LOGGED_SESSIONS, TRACKED_SESSIONS),
    *(ALERTS, FAILURES, FAILURE_CONTEXT, DAILY_TRAFFIC, SENTIMENT_WINDOWS, TOPIC_SHARE),
)


def run_compaction(spark: SparkSession, store_path: str) -> None:
    """Compact each table in a store into one batch of its current rows to speed up reads.

    Run this periodically, while the job that writes to the store is stopped. Afterwards, ``batch=``
    directories older than the compacted one are no longer read and can be deleted.
    """
    store = TableStore(spark, store_path)
    for table in STORED_TABLES:
        store.compact(table)
