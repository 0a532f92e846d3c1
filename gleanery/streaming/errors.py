"""Streaming alerts for failed web requests, and counts of the user events around each failure."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.concurrency import run_concurrently
from gleanery.functions.times import shift
from gleanery.operators.intervals import Instants, count_nearby, prefilter_nearby
from gleanery.operators.joins import join_on_keys, filter_by_keys
from gleanery.plans.web_sessions import (
    ERROR_SEVERITY,
    REQUEST_MARKER,
    get_identity_links,
    clean_tracked_events,
    extract_user_requests,
    extract_web_requests,
)
from gleanery.sources.datasets import load, load_stream
from gleanery.storage.scratch import materialize, save_table
from gleanery.storage.store import (
    Table,
    TableStore,
    list_partition_days,
    sum_by,
    utc_day,
)
from gleanery.streaming.distinct import deduplicate_stream
from gleanery.streaming.events import EVENTS
from gleanery.streaming.runner import write_stream_to_store

ALERTS = Table(
    "alerts",
    "log_id BIGINT, received_at TIMESTAMP, user_id STRING, path STRING, emails ARRAY<STRING>",
    partitions={"day": utc_day("received_at")},
)

FAILURES = Table(
    "failures",
    "log_id BIGINT, user_id STRING, request_time TIMESTAMP",
    partitions={"day": utc_day("request_time")},
)

FAILURE_CONTEXT = Table(
    "failure_context",
    "log_id BIGINT, request_time TIMESTAMP, event STRING, num_events BIGINT",
    partitions={"day": utc_day("request_time")},
    resolve=sum_by(["log_id", "request_time", "event"], "num_events"),
)

_failure_instants = partial(Instants, key="user_id", time="request_time")
_event_instants = partial(Instants, key="user_email", time="event_time")


def _filter_errors(app_log: DataFrame) -> DataFrame:
    return app_log.filter(F.col("severity") == ERROR_SEVERITY)


def _materialize_identity_links(spark: SparkSession, id_map_path: str) -> DataFrame:
    """Materialize the identity lookup table once for reuse across micro-batches."""
    return save_table(get_identity_links(load(spark, "id_map", id_map_path)), "links")


def with_emails(failures: DataFrame, links: DataFrame) -> DataFrame:
    """Add a sorted ``emails`` array of the user's addresses to each failed request in a batch."""
    emails_by_user = (
        filter_by_keys(links, failures, ["user_id"])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("user_email")).alias("emails"))
    )
    alerts = join_on_keys(failures, emails_by_user, ["user_id"], "left")
    return alerts.withColumn("emails", F.coalesce("emails", F.array()))


def union_failures_and_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Union two streams so that each row has either a ``failure`` or an ``event`` struct."""
    failure = F.struct("log_id", "user_id", "request_time").alias("failure")
    event = F.struct(*events.columns).alias("event")
    return requests.select(failure).unionByName(
        events.select(event), allowMissingColumns=True
    )


def match_failures(
    store: TableStore, arrivals: DataFrame, links: DataFrame, reach: timedelta
) -> dict[Table, DataFrame]:
    """Return the rows to append to each table for a batch of :func:`union_failures_and_events`.

    Either side of a match can arrive arbitrarily late, so both are stored. New events are matched
    against stored failures, and new failures against all events, so each pair is counted once.
    This only counts the pairs, whereas a stream-stream join would generate every one of them
    within a high-volume user's time window.
    """
    failures, events = (
        arrivals.filter(F.col(side).isNotNull()).select(f"{side}.*")
        for side in ("failure", "event")
    )

    def read_candidates(
        batch: Instants, table: Table, to_instants: partial
    ) -> tuple[DataFrame, DataFrame]:
        bounds = F.array(
            *(shift(F.col(batch.time), offset) for offset in (-reach, reach))
        )
        days = list_partition_days(
            batch.rows.select(F.explode(bounds).alias("reached")), utc_day("reached")
        )
        stored = table.current(store.scan(table).filter(F.col("day").isin(days)))
        batch_links = materialize(filter_by_keys(links, batch.rows, [batch.key]))
        return (
            prefilter_nearby(to_instants(stored), batch, batch_links, reach),
            batch_links,
        )

    def count_for_stored_failures() -> DataFrame:
        stored_failures, batch_links = read_candidates(
            _event_instants(events), FAILURES, _failure_instants
        )
        return count_nearby(
            _failure_instants(stored_failures),
            _event_instants(events),
            batch_links,
            "event",
            reach,
        )

    def count_for_new_failures() -> DataFrame:
        stored_events, batch_links = read_candidates(
            _failure_instants(failures), EVENTS, _event_instants
        )
        all_events = _event_instants(stored_events.unionByName(events))
        return count_nearby(
            _failure_instants(failures), all_events, batch_links, "event", reach
        )

    counts = DataFrame.union(
        *run_concurrently(
            store.spark, [count_for_stored_failures, count_for_new_failures]
        )
    )
    return {FAILURES: failures, EVENTS: events, FAILURE_CONTEXT: counts}


def run_error_alerts(
    spark: SparkSession,
    input_path: str,
    id_map_path: str,
    store_path: str,
    marker: str = REQUEST_MARKER,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append exactly one alert per failed web request, with the user's email addresses."""
    store = TableStore(spark, store_path)
    links = _materialize_identity_links(spark, id_map_path)
    app_log = load_stream(spark, "app_log", input_path, files_per_batch)
    requests = extract_web_requests(_filter_errors(app_log), marker)
    deduplicated = deduplicate_stream(
        requests.select("log_id", "received_at", "user_id", "path"), ["log_id"]
    )
    write_stream_to_store(
        store,
        deduplicated,
        lambda failures: {ALERTS: with_emails(failures, links)},
        interval,
    )
    return store.read(ALERTS)


def run_error_context(
    spark: SparkSession,
    log_path: str,
    events_path: str,
    id_map_path: str,
    store_path: str,
    marker: str = REQUEST_MARKER,
    reach_seconds: int = 30,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the user's events around each failed web request, from the log and event streams."""
    reach = timedelta(seconds=reach_seconds)
    if not timedelta(0) < reach <= timedelta(hours=12):
        raise ValueError(
            f"the reach must be positive and at most 12 hours, not {reach}"
        )
    store = TableStore(spark, store_path)
    links = _materialize_identity_links(spark, id_map_path)
    combined_stream = union_failures_and_events(
        extract_user_requests(
            _filter_errors(load_stream(spark, "app_log", log_path, files_per_batch)),
            marker,
        ),
        clean_tracked_events(
            load_stream(spark, "user_events", events_path, files_per_batch)
        ),
    )
    transform_batch = partial(match_failures, store, links=links, reach=reach)
    write_stream_to_store(
        store, deduplicate_stream(combined_stream), transform_batch, interval
    )
    return store.read(FAILURE_CONTEXT).drop("request_time")
