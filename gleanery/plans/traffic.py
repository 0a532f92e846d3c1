"""Web server traffic from raw access log lines: top resources, visits, errors and visitors."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import percent
from gleanery.functions.times import time_bucket_start, time_bucket, utc_date
from gleanery.functions.web import IMAGE_EXTENSIONS, is_image
from gleanery.operators import sessions
from gleanery.operators.columns import compute_once
from gleanery.operators.ranking import collect_ranked_lists, totals_with_top_k
from gleanery.operators.sessions import SESSION_GAP
from gleanery.operators.sketches import (
    estimate_distinct,
    distinct_sketch,
    trailing_distinct,
)
from gleanery.sources.access_log import (
    parse_access_log,
    read_numbered_log_lines,
    parse_valid_requests,
)
from gleanery.sources.datasets import is_parquet, load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs, write_parquet, write_partitioned
from gleanery.storage.scratch import new_scratch_path, materialize

# Maps each daily total column to the per-resource column it sums.
_DAILY_TOTALS = {"num_requests": "uri_requests", "num_bytes": "uri_bytes"}


def filter_content_requests(
    lines: DataFrame,
    compat: bool = False,
    image_extensions: Collection[str] = IMAGE_EXTENSIONS,
) -> DataFrame:
    """Parse log lines, drop image requests (mostly icons) and add the UTC ``day``.

    ``compat`` enables legacy behaviour: the UTC offset is added to the logged timestamp instead of
    subtracted, and URIs without a dot are also dropped.
    """
    requests = compute_once(
        parse_valid_requests(lines, add_offset=compat), "uri", F.col("uri")
    )
    is_content = ~is_image(F.col("uri"), image_extensions)
    if compat:
        is_content &= F.col("uri").contains(".")
    return requests.filter(is_content).withColumn(
        "day", utc_date(F.col("request_time"))
    )


def aggregate_traffic(requests: DataFrame, *keys: str) -> DataFrame:
    """Compute ``num_requests`` and ``num_bytes``, grouped by ``keys``."""
    agg_exprs = F.count("*").alias("num_requests"), F.sum("bytes").alias("num_bytes")
    return requests.groupBy(*keys).agg(*agg_exprs)


def get_top_resources(
    requests: DataFrame, ordering: str = "num_requests", list_size: int = 10
) -> DataFrame:
    """Return each day's top resources by ``num_requests`` or ``num_bytes``, with daily totals."""
    return rank_resources(
        aggregate_traffic(requests, "day", "uri"), "day", ordering, list_size
    )


def rank_resources(
    traffic: DataFrame, period_col: str, ordering: str, list_size: int
) -> DataFrame:
    """Rank resources like :func:`get_top_resources`, from traffic pre-aggregated per period."""
    if ordering not in _DAILY_TOTALS:
        raise ValueError(
            f"ordering must be {' or '.join(_DAILY_TOTALS)}, not {ordering!r}"
        )
    resources = traffic.withColumnsRenamed(_DAILY_TOTALS)
    sort_order = [F.desc(_DAILY_TOTALS[ordering]), "uri"]
    ranked = totals_with_top_k(
        resources, [period_col], sort_order, list_size, _DAILY_TOTALS
    )
    return ranked.select(
        period_col, "rank", "uri", *_DAILY_TOTALS.values(), *_DAILY_TOTALS
    )


def collect_top_resources(ranked: DataFrame, period_col: str) -> DataFrame:
    """Return one row per period with its totals and a ``top_uris`` array, sorted by period."""
    entry = F.struct(
        "uri", *(F.col(uri_col).alias(name) for name, uri_col in _DAILY_TOTALS.items())
    )
    return collect_ranked_lists(
        ranked, [period_col, *_DAILY_TOTALS], entry, "top_uris"
    ).orderBy(period_col)


def visits(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize requests by address, with each visit's time range, totals and entry/exit URIs."""
    measures = [
        sessions.count_as("num_requests"),
        sessions.Measure("num_bytes", F.sum, F.col("bytes")),
        sessions.earliest("entry", "request_time", "uri"),
        sessions.latest("exit", "request_time", "uri"),
    ]
    return sessions.session_bounds(
        requests, "addr", "request_time", gap, measures
    ).select(
        "addr",
        F.col("session_id").alias("visit_no"),
        F.col("session_start").alias("first_time"),
        F.col("session_end").alias("last_time"),
        "num_requests",
        "num_bytes",
        F.col("entry.uri").alias("entry_uri"),
        F.col("exit.uri").alias("exit_uri"),
    )


def rank_resource_transitions(
    requests: DataFrame, list_size: int = 3, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Rank each resource's outgoing transitions by count, with their share of its total."""
    transition_counts = (
        sessions.transitions(requests, "addr", "request_time", "uri", gap)
        .groupBy(F.col("from_item").alias("from_uri"), F.col("to_item").alias("to_uri"))
        .agg(F.count("*").alias("moves"))
    )
    sort_order = [F.desc("moves"), "to_uri"]
    ranked = totals_with_top_k(
        transition_counts, ["from_uri"], sort_order, list_size, {"all_moves": "moves"}
    )
    share = F.col("moves") / F.col("all_moves")
    return ranked.select("from_uri", "rank", "to_uri", "moves", share.alias("share"))


def compute_error_rates(requests: DataFrame) -> DataFrame:
    """Compute the error rate and the URI with the most errors for each UTC hour."""
    hour = time_bucket_start(F.col("request_time"), timedelta(hours=1))
    # Null the URI of non-error requests so they aggregate to one row per hour before the shuffle.
    failed_uri = F.when(F.col("status").between(400, 599), F.col("uri"))
    counts = requests.groupBy(hour.alias("hour"), failed_uri.alias("uri")).count()
    is_error = F.col("uri").isNotNull()
    count = F.col("count")
    error_count = F.sum(F.when(is_error, count).otherwise(0))
    return counts.groupBy("hour").agg(
        F.sum(count).alias("num_requests"),
        error_count.alias("errors"),
        percent(error_count, F.sum(count)).alias("error_pct"),
        F.min(F.when(is_error, F.struct(-count, "uri")))["uri"].alias("worst_uri"),
    )


def summarize_client_activity(requests: DataFrame, min_hours: int = 20) -> DataFrame:
    """Compute active days and request share per address, and flag ``automated`` clients.

    An address active in at least ``min_hours`` distinct hours of one UTC day is unlikely to be a
    person and is assumed to be a bot, monitor or proxy. Its share of all requests shows how much
    it skews the other reports.
    """
    request_time = F.col("request_time")
    hour = F.pmod(time_bucket(request_time, timedelta(hours=1)), F.lit(24))
    # Count distinct hours with a bitmask (one bit per hour) to avoid an extra shuffle.
    active_hours = F.bit_count(F.bit_or(F.pow(2, hour).cast("int")))
    daily_activity = requests.groupBy("addr", utc_date(request_time)).agg(
        F.count("*").alias("requests"), active_hours.alias("hours")
    )
    clients = materialize(
        daily_activity.groupBy("addr").agg(
            F.count("*").alias("active_days"),
            F.max("hours").alias("most_hours"),
            F.sum("requests").alias("num_requests"),
        )
    )
    share = F.col("num_requests") / clients.agg(F.sum("num_requests")).scalar()
    return clients.withColumns(
        {"share": share, "automated": F.col("most_hours") >= min_hours}
    )


def visitor_summaries(requests: DataFrame) -> DataFrame:
    """Compute the request count and a distinct-count sketch of ``addresses`` per UTC day."""
    return requests.groupBy(utc_date(F.col("request_time")).alias("day")).agg(
        F.count("*").alias("num_requests"), distinct_sketch("addr").alias("addresses")
    )


def estimate_visitors(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day unique visitors using only the daily summaries."""
    return trailing_distinct(summaries, "day", "addresses", 7, "visitors_7d").select(
        "day",
        "num_requests",
        estimate_distinct("addresses").alias("visitors"),
        "visitors_7d",
    )


def run_daily_traffic(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    ordering: str = "num_requests",
    list_size: int = 10,
    compat: bool = False,
) -> DataFrame:
    """Read access logs and write daily requests, bytes and top resources, excluding images."""
    requests = filter_content_requests(load(spark, "access_log", input_path), compat)
    ranked = materialize(get_top_resources(requests, ordering, list_size))
    write_outputs({"daily_traffic": collect_top_resources(ranked, "day")}, output_path)
    return ranked


def run_access_log_load(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse access logs into a typed table of requests and quarantine malformed lines."""
    if is_parquet(spark, input_path):
        lines = load(spark, "access_log", input_path)
    else:
        lines = read_numbered_log_lines(spark, input_path)
    is_valid = F.col("valid")
    classified = parse_access_log(lines).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "kind": F.when(is_valid, "requests").otherwise("quarantine"),
        }
    )
    return write_partitioned(classified, f"{output_path}/access_log", "kind")


def run_daily_visitors(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Read access logs and write daily summaries plus daily and 7-day visitor estimates."""
    summaries = visitor_summaries(
        parse_valid_requests(load(spark, "access_log", input_path))
    )
    summaries_path = f"{output_path}/visitor_summaries"
    write_parquet(summaries, summaries_path)
    estimates = materialize(estimate_visitors(spark.read.parquet(summaries_path)))
    write_outputs({"daily_visitors": estimates.orderBy("day")}, output_path)
    return estimates


def _run_on_tables(spark: SparkSession, folder: str, **job_options: Any) -> DataFrame:
    output_path = new_scratch_path(spark, "daily-traffic")
    return run_daily_traffic(
        spark,
        resolve_dataset_path(spark, folder, "access_log"),
        output_path,
        **job_options,
    )


def daily_top_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Run the traffic job and return each day's ten most requested resources."""
    return _run_on_tables(spark, folder)


def daily_top_resources_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the traffic job and return each day's top ten resources by bytes served."""
    return _run_on_tables(spark, folder, ordering="num_bytes")


def daily_top_resources_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the traffic job with legacy UTC offset handling and URI filtering."""
    return _run_on_tables(spark, folder, compat=True)


def access_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the access log and return the parsed fields of both valid and quarantined lines."""
    output_path = new_scratch_path(spark, "access-log")
    lines = run_access_log_load(
        spark, resolve_dataset_path(spark, folder, "access_log"), output_path
    )
    return lines.drop("line", "kind")


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the visitors job and return the daily and trailing 7-day estimates."""
    output_path = new_scratch_path(spark, "daily-visitors")
    return run_daily_visitors(
        spark, resolve_dataset_path(spark, folder, "access_log"), output_path
    )


def site_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize non-image requests into visits."""
    return visits(filter_content_requests(table(spark, folder, "access_log")))


def next_resources(spark: SparkSession, folder: str) -> DataFrame:
    """For each resource, return the three resources most often requested next."""
    return rank_resource_transitions(
        filter_content_requests(table(spark, folder, "access_log"))
    )


def hourly_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request error rate for each hour."""
    return compute_error_rates(parse_valid_requests(table(spark, folder, "access_log")))


def automated_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity per address, flagging those active in 20+ hours of a day as automated."""
    return summarize_client_activity(
        parse_valid_requests(table(spark, folder, "access_log"))
    )
