"""Incremental sessionization in which late-arriving events extend or merge existing sessions."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.times import shift, utc_date, is_in_date_range
from gleanery.operators.joins import join_on_keys, filter_by_keys
from gleanery.operators.sessions import (
    SESSION_GAP,
    Measure,
    count_as,
    current_sessions,
    merge_sessions,
    session_spans,
)
from gleanery.plans.web_sessions import REQUEST_MARKER, extract_user_requests
from gleanery.sources.datasets import load
from gleanery.storage.scratch import materialize
from gleanery.storage.store import Table, TableStore, list_partition_days, utc_day

# Sessions at least this long go in the null last_day partition, so the rest can be pruned by date.
_LONG_SESSION_THRESHOLD = timedelta(hours=12)


def define_session_table(
    name: str, key: str, size: str, label: str | None = None
) -> Table:
    """Define a table with ``key``, ``session_start``, ``session_end`` and an event count column.

    Each batch appends a full row for every session it changes, superseding the sessions that the
    new one contains. ``label`` names an optional string column describing how a session ends.
    """
    schema = (
        f"{key} STRING, session_start TIMESTAMP, session_end TIMESTAMP, {size} BIGINT"
    )
    duration_sql = "unix_seconds(session_end) - unix_seconds(session_start)"
    last_day_sql = f"if({duration_sql} < {_LONG_SESSION_THRESHOLD.total_seconds()}, {utc_day('session_end')}, NULL)"
    return Table(
        name,
        f"{schema}, {label} STRING" if label else schema,
        partitions={"last_day": last_day_sql},
        resolve=partial(current_sessions, key=key, size=size, label=label),
    )


REQUESTS = Table(
    "requests",
    "log_id BIGINT, user_id STRING, request_time TIMESTAMP",
    partitions={"day": utc_day("request_time")},
)

REQUEST_SESSIONS = define_session_table("request_sessions", "user_id", "num_requests")


def read_sessions_by_start_date(
    store: TableStore,
    table: Table,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the current sessions that started in a UTC date range, using partition pruning.

    Pruning is safe because a superseding session contains the one it replaces and so overlaps the
    same days. It is read even if it started earlier, ends the next day or is now a long session.
    """

    def get_partition_bound(day: date | None, offset: timedelta) -> Column | None:
        if day is None:
            return None
        epoch_seconds = (day - date(1970, 1, 1) + offset) // timedelta(seconds=1)
        return F.expr(utc_day(f"timestamp_seconds({epoch_seconds})"))

    bounds = get_partition_bound(first_day, timedelta(0)), get_partition_bound(
        last_day, timedelta(1) + _LONG_SESSION_THRESHOLD
    )
    candidates = store.scan(table).filter(
        is_in_date_range(F.col("last_day"), *bounds) | F.isnull("last_day")
    )
    start_date = utc_date(F.col("session_start"))
    return table.current(candidates).filter(
        is_in_date_range(start_date, first_day, last_day)
    )


def add_requests(
    store: TableStore, batch: str, requests: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Merge a batch from ``extract_user_requests`` into the sessions, deduplicating on ``log_id``.

    Reads only the partitions the requests can affect, merges only the sessions of the batch's
    users, and writes only the sessions that change.
    """
    if store.has(batch):
        return
    incoming = materialize(REQUESTS.partitioned(requests).distinct())
    # Duplicate requests share a timestamp, so only the batch's own day partitions need checking.
    stored_requests = store.scan(REQUESTS).filter(
        F.col("day").isin(list_partition_days(incoming, "day"))
    )
    existing_ids = filter_by_keys(
        stored_requests.select("log_id"), incoming, ["log_id"]
    )
    new_requests = materialize(
        join_on_keys(incoming, existing_ids, ["log_id"], "left_anti")
    )
    store.append(
        batch,
        {
            REQUESTS: new_requests,
            REQUEST_SESSIONS: _compute_changed_sessions(store, new_requests, gap),
        },
    )


def _compute_changed_sessions(
    store: TableStore, new_requests: DataFrame, gap: timedelta
) -> DataFrame:
    measures = [count_as("num_requests"), Measure("is_changed", F.bool_or, F.lit(True))]
    spans = materialize(
        session_spans(new_requests, "user_id", "request_time", gap, measures)
    )
    search_ranges = spans.select(
        shift(F.col("session_start"), -gap).alias("first"),
        shift(F.col("session_end"), gap + _LONG_SESSION_THRESHOLD).alias("last"),
    )
    days = list_partition_days(
        search_ranges, f"explode(sequence({utc_day('first')}, {utc_day('last')}))"
    )
    candidates = store.scan(REQUEST_SESSIONS).filter(
        F.col("last_day").isin(days) | F.isnull("last_day")
    )
    stored_sessions = REQUEST_SESSIONS.current(
        filter_by_keys(candidates, spans, ["user_id"])
    )
    combined = stored_sessions.unionByName(spans, allowMissingColumns=True)
    return merge_sessions(combined, "user_id", gap, measures).filter("is_changed")


def run_sessions_merge(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    batch_name: str,
    marker: str = REQUEST_MARKER,
) -> DataFrame:
    """Merge a batch of the application log into the stored table of web sessions."""
    store = TableStore(spark, store_path)
    add_requests(
        store,
        batch_name,
        extract_user_requests(load(spark, "app_log", input_path), marker),
    )
    return store.read(REQUEST_SESSIONS)
