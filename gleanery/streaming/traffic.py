"""Daily traffic totals from a stream of access log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.traffic import filter_content_requests, aggregate_traffic
from gleanery.sources.datasets import load_stream
from gleanery.storage.store import Table, latest_by
from gleanery.streaming.runner import PERIOD_STATE_SETTINGS, upsert_stream

DAILY_TRAFFIC = Table(
    "daily_traffic",
    "day DATE, num_requests BIGINT, num_bytes BIGINT",
    resolve=latest_by("day"),
)


def run_traffic_stream(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert daily request and byte totals, excluding images, as access logs arrive."""
    lines = load_stream(spark, "access_log", input_path, files_per_batch)
    daily_totals = aggregate_traffic(filter_content_requests(lines), "day")
    return upsert_stream(
        daily_totals, DAILY_TRAFFIC, store_path, interval, PERIOD_STATE_SETTINGS
    )
