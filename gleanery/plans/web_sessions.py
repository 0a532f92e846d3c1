"""Web session analyses based on an application log and tracked events.

The log identifies users by ID and the tracker by email. A many-to-many lookup table links the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.numbers import percent
from gleanery.functions.times import (
    from_epoch_seconds,
    format_iso_time,
    parse_iso_time,
    utc_date,
)
from gleanery.operators import sessions
from gleanery.operators.columns import compute_once
from gleanery.operators.intervals import Intervals, overlap_join
from gleanery.operators.ranking import latest_per_key
from gleanery.operators.sessions import SESSION_GAP, Measure
from gleanery.sources import schemas
from gleanery.sources.app_log import parse_log_payloads
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize

REQUEST_MARKER = "web_request"
ERROR_SEVERITY = "Error"


def extract_web_requests(app_log: DataFrame, marker: str = REQUEST_MARKER) -> DataFrame:
    """Extract web requests from the log, with their ``user_id``, ``path`` and ``request_time``.

    Each of these columns is null if its payload value is missing or invalid.
    """
    payloads = parse_log_payloads(
        app_log, marker, "user_id STRING, PATH_INFO STRING, timestamp STRING"
    )
    requests = compute_once(
        payloads, "request_time", parse_iso_time(F.col("timestamp"))
    )
    return requests.withColumnRenamed("PATH_INFO", "path").drop("timestamp")


def extract_user_requests(
    app_log: DataFrame, marker: str = REQUEST_MARKER
) -> DataFrame:
    """Extract web requests that have the user ID and timestamp required for sessionization."""
    return extract_web_requests(app_log, marker).dropna(
        subset=["user_id", "request_time"]
    )


def clean_tracked_events(user_events: DataFrame) -> DataFrame:
    """Keep events with an email, name and timestamp, and rename columns. Duplicates are kept."""
    identified_events = user_events.filter(
        F.col("_p").contains("@") & F.col("_n").isNotNull()
    )
    return identified_events.select(
        F.col("_p").alias("user_email"),
        from_epoch_seconds(F.col("_t")).alias("event_time"),
        F.col("_n").alias("event"),
        "referrer",
        "url",
    ).filter(F.col("event_time").isNotNull())


def get_identity_links(id_map: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``user_id`` and ``user_email``."""
    pairs = id_map.select(
        F.col("id").alias("user_id"), F.col("email").alias("user_email")
    )
    return pairs.filter("user_id IS NOT NULL AND user_email IS NOT NULL").distinct()


def find_overlapping_sessions(
    requests: DataFrame,
    events: DataFrame,
    links: DataFrame,
    gap: timedelta = SESSION_GAP,
    compat: bool = False,
    event_measures: Sequence[Measure] = (),
) -> DataFrame:
    """Sessionize requests and events, then join linked users' sessions that overlap in time.

    With ``compat``, as in earlier reports, sessions that start at the same instant do not match.
    """
    log_bounds = sessions.session_bounds(requests, "user_id", "request_time", gap)
    event_bounds = sessions.session_bounds(
        events, "user_email", "event_time", gap, event_measures
    )
    return join_overlapping_sessions(log_bounds, event_bounds, links, compat)


def join_overlapping_sessions(
    log_bounds: DataFrame,
    event_bounds: DataFrame,
    links: DataFrame,
    compat: bool = False,
) -> DataFrame:
    """Join sessions as in :func:`find_overlapping_sessions`, using precomputed IDs and bounds."""

    def to_intervals(bounds: DataFrame, key: str, prefix: str) -> Intervals:
        start, end = f"{prefix}_start", f"{prefix}_end"
        renames = {
            "session_id": f"{prefix}_session",
            "session_start": start,
            "session_end": end,
        }
        return Intervals(bounds.withColumnsRenamed(renames), key, start, end)

    intervals = to_intervals(log_bounds, "user_id", "log"), to_intervals(
        event_bounds, "user_email", "event"
    )
    return overlap_join(*intervals, links, equal_starts=not compat)


def last_actions(
    requests: DataFrame,
    events: DataFrame,
    links: DataFrame,
    gap: timedelta = SESSION_GAP,
    compat: bool = False,
) -> DataFrame:
    """Return each user's latest event from the sessions that overlap an application log session.

    The last event is aggregated per session to avoid joining back to the events.
    """
    last_event = sessions.latest("last", "event_time", "event")
    pairs = find_overlapping_sessions(
        requests, events, links, gap, compat, [last_event]
    )
    return get_latest_matched_events(pairs.withColumn("event", F.col("last.event")))


def get_latest_matched_events(session_pairs: DataFrame) -> DataFrame:
    """Return each user's latest event, given matched sessions with their last tracked ``event``."""
    matched_events = session_pairs.select(
        "user_email", "event", "event_end", "event_session"
    )
    return latest_per_key(matched_events, "user_email", "event_end").select(
        "user_email",
        "event",
        F.unix_millis("event_end").alias("unix_time"),
        format_iso_time(F.col("event_end")).alias("iso_time"),
        F.col("event_session").alias("session_id"),
    )


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Deduplicate events and assign each a session ID and a position within that session."""
    detail_cols = ["event", "referrer", "url"]
    sessionized = sessions.sessionize(
        events.distinct(), "user_email", "event_time", gap, detail_cols
    )
    iso_time = format_iso_time(F.col("event_time")).alias("iso_time")
    return sessionized.select(
        "user_email", "session_id", "position", iso_time, *detail_cols
    )


def count_entries_and_exits(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count occurrences, session entries and session exits for each event type."""
    boundary_measures = [
        sessions.earliest("first", "event_time", "event"),
        sessions.latest("last", "event_time", "event"),
    ]
    event_roles = (
        sessions.session_bounds(
            events, "user_email", "event_time", gap, boundary_measures
        )
        .select(F.col("first.event").alias("entry"), F.col("last.event").alias("exit"))
        .unpivot([], ["entry", "exit"], "role", "event")
        .union(events.distinct().select(F.lit("occurrence"), "event"))
    )
    counts = event_roles.groupBy("event").agg(
        F.count_if(F.col("role") == "occurrence").alias("num_events"),
        F.count_if(F.col("role") == "entry").alias("entries"),
        F.count_if(F.col("role") == "exit").alias("exits"),
    )
    return counts.withColumn("exit_pct", percent(F.col("exits"), F.col("num_events")))


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first event.

    Weeks start on Monday, in UTC.
    """
    week = F.trunc(utc_date(F.col("event_time")), "week").alias("week")
    # Each user has one row per active week, so window partitions stay small.
    first_week = F.min("week").over(Window.partitionBy("user_email"))
    cohort_activity = (
        events.select("user_email", week)
        .distinct()
        .withColumn("cohort_week", first_week)
        .withColumn("week_no", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_no")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn(
        "retained_pct", percent(F.col("active_users"), cohort_size)
    )


def find_users_ending_in_error(
    requests: DataFrame, links: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the last session and an email address for each user whose latest request failed."""
    request_cols = ["request_time", "log_id", "severity", "path"]
    measures = [
        sessions.count_as("num_requests"),
        Measure("last", F.max, F.struct(*request_cols)),
    ]
    distinct_requests = requests.select("user_id", *request_cols).distinct()
    bounds = sessions.session_bounds(
        distinct_requests, "user_id", "request_time", gap, measures
    )
    latest_sessions = latest_per_key(bounds, "user_id", "session_end")
    error_sessions = latest_sessions.filter(F.col("last.severity") == ERROR_SEVERITY)
    emails = links.groupBy("user_id").agg(F.min("user_email").alias("email"))
    return error_sessions.join(emails, "user_id", "left").select(
        "user_id",
        "email",
        "session_start",
        F.col("session_end").alias("error_time"),
        "num_requests",
        "last.path",
    )


def run_last_web_action(
    spark: SparkSession,
    log_path: str,
    events_path: str,
    id_map_path: str,
    output_path: str,
    marker: str = REQUEST_MARKER,
    gap_minutes: int = 30,
    compat: bool = False,
) -> DataFrame:
    """Compute and write each user's last web action from the log archive and tracked events."""
    requests = extract_user_requests(load(spark, "app_log", log_path), marker)
    events = clean_tracked_events(load(spark, "user_events", events_path))
    links = get_identity_links(load(spark, "id_map", id_map_path))
    gap = timedelta(minutes=gap_minutes)
    actions = materialize(last_actions(requests, events, links, gap, compat))
    write_outputs({"last_actions": actions}, output_path)
    return actions


def _run_on_tables(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    input_paths = (
        resolve_dataset_path(spark, folder, name)
        for name in ("app_log", "user_events", "id_map")
    )
    return run_last_web_action(
        spark, *input_paths, new_scratch_path(spark, "last-actions"), compat=compat
    )


def last_web_action(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last action job and return one event per user."""
    return _run_on_tables(spark, folder)


def last_web_action_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last action job with the overlap rule of earlier reports."""
    return _run_on_tables(spark, folder, compat=True)


def app_log_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each web request payload in the application log into columns with lowercase names."""
    messages = table(spark, folder, "app_log").select("log_id", "message")
    payloads = parse_log_payloads(messages, REQUEST_MARKER, schemas.WEB_REQUEST)
    renamed = payloads.toDF(*map(str.lower, payloads.columns))
    return renamed.withColumn(
        "unix_time", F.unix_millis(parse_iso_time(F.col("timestamp")))
    )


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each tracked event a session ID and position, using a 30-minute inactivity gap."""
    return sessionize_events(clean_tracked_events(table(spark, folder, "user_events")))


def session_exit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count session entries and exits by event type."""
    return count_entries_and_exits(
        clean_tracked_events(table(spark, folder, "user_events"))
    )


def overlapping_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return overlapping log and event sessions, with their bounds in epoch milliseconds."""
    pairs = find_overlapping_sessions(
        extract_user_requests(table(spark, folder, "app_log")),
        clean_tracked_events(table(spark, folder, "user_events")),
        get_identity_links(table(spark, folder, "id_map")),
    )
    bound_cols = ("log_start", "log_end", "event_start", "event_end")
    millis_cols = (F.unix_millis(name).alias(name) for name in bound_cols)
    return pairs.select(
        "user_id", "log_session", "user_email", "event_session", *millis_cols
    )


def sessions_ending_in_error(spark: SparkSession, folder: str) -> DataFrame:
    """Find the users whose last web session ended with an error."""
    requests = extract_user_requests(table(spark, folder, "app_log"))
    return find_users_ending_in_error(
        requests, get_identity_links(table(spark, folder, "id_map"))
    )


def weekly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention from tracked events."""
    return compute_weekly_retention(
        clean_tracked_events(table(spark, folder, "user_events"))
    )
