"""Date-range reports on stored tables, using partition pruning to read only the days needed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import percent
from gleanery.functions.times import utc_date, is_in_date_range
from gleanery.incremental.sessions import REQUEST_SESSIONS, read_sessions_by_start_date
from gleanery.incremental.traffic import RESOURCE_TRAFFIC
from gleanery.parameters import ParameterError
from gleanery.plans.traffic import rank_resources, collect_top_resources
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import materialize
from gleanery.storage.store import TableStore, sum_by
from gleanery.streaming.events import EVENT_SESSIONS

PERIODS = ("day", "week", "month", "quarter", "year")

# Maps each source to its session table, key column and event count column.
_SESSION_TABLES = {
    "requests": (REQUEST_SESSIONS, "user_id", "num_requests"),
    "events": (EVENT_SESSIONS, "user_email", "num_events"),
}


def read_traffic_by_period(
    store: TableStore,
    period: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Roll up each resource's daily traffic by ``period``, labelled with the period's start date.

    Weeks start on Monday. A period that extends beyond the date range includes only days in range.
    """
    if period not in PERIODS:
        raise ParameterError(
            f"PERIOD must be one of {', '.join(PERIODS)}, not {period!r}"
        )
    traffic = store.holding(RESOURCE_TRAFFIC).scan(RESOURCE_TRAFFIC)
    day = F.col("day")
    in_range = traffic.filter(is_in_date_range(day, first_day, last_day))
    with_period = in_range.withColumn(
        "period", day if period == "day" else F.trunc(day, period)
    )
    # Sums are associative, so a single shuffle aggregates across both batches and days.
    return sum_by(["period", "uri"], "num_requests", "num_bytes")(with_period)


def compute_daily_session_metrics(
    sessions: DataFrame, key: str, size: str
) -> DataFrame:
    """Aggregate session metrics by UTC start date. A bounce is a session with a single action."""
    # Cast to decimal because the difference in microseconds can overflow a BIGINT.
    start, end = (
        F.unix_micros(f"session_{bound}").cast("decimal(20)")
        for bound in ("start", "end")
    )
    return sessions.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct(key).alias("users"),
        F.sum(size).alias("actions"),
        F.avg((end - start).cast("double") / 1e6).alias("avg_seconds"),
        percent(F.count_if(F.col(size) == 1), F.count("*")).alias("bounce_pct"),
    )


def run_traffic_report(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    period: str = "day",
    first_day: date | None = None,
    last_day: date | None = None,
    ordering: str = "num_requests",
    list_size: int = 10,
) -> DataFrame:
    """Report requests, bytes and top resources per period from the traffic-upsert store."""
    traffic = read_traffic_by_period(
        TableStore(spark, store_path), period, first_day, last_day
    )
    ranked = materialize(rank_resources(traffic, "period", ordering, list_size))
    write_outputs({"traffic": collect_top_resources(ranked, "period")}, output_path)
    return ranked


def run_session_report(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    source: str = "requests",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report daily sessions, users, average duration and bounce rate from stored sessions.

    SOURCE is requests for the sessions-merge store, or events for the session-stream store.
    """
    if source not in _SESSION_TABLES:
        raise ParameterError(
            f"SOURCE must be {' or '.join(_SESSION_TABLES)}, not {source!r}"
        )
    table, key, count_col = _SESSION_TABLES[source]
    store = TableStore(spark, store_path).holding(table)
    sessions = read_sessions_by_start_date(store, table, first_day, last_day)
    metrics = materialize(compute_daily_session_metrics(sessions, key, count_col))
    write_outputs({"daily_sessions": metrics.orderBy("day")}, output_path)
    return metrics
