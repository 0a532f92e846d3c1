"""Daily traffic per resource, updated incrementally as log files arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.text import is_in
from gleanery.operators.joins import join_on_keys, filter_by_keys
from gleanery.plans.traffic import filter_content_requests, aggregate_traffic
from gleanery.sources.access_log import list_log_files
from gleanery.sources.datasets import is_parquet, load
from gleanery.storage.scratch import temporary_table
from gleanery.storage.store import Table, TableStore, sum_by

LOADED_FILES = Table("loaded_files", "log_file STRING")

RESOURCE_TRAFFIC = Table(
    "resource_traffic",
    "day DATE, uri STRING, num_requests BIGINT, num_bytes BIGINT",
    partitions={"day": "day"},
    resolve=sum_by(["day", "uri"], "num_requests", "num_bytes"),
)


def load_log_files(store: TableStore, lines: DataFrame) -> None:
    """Ingest traffic from a DataFrame of log lines, skipping files that are already loaded."""
    with temporary_table(_find_unloaded_files(store, lines), "log-files") as new_files:
        _ingest_lines(store, filter_by_keys(lines, new_files, ["log_file"]), new_files)


def load_raw_log_files(
    store: TableStore, path: str, files_per_batch: int = 10_000
) -> None:
    """Ingest traffic from the raw log files at ``path``, without opening those already loaded."""
    spark = store.spark
    all_files = list_log_files(spark, path)
    lines = load(spark, "access_log", path)
    while (
        batch := _find_unloaded_files(store, all_files)
        .orderBy("log_file")
        .take(files_per_batch)
    ):
        # Spark pushes this filter down to the file listing instead of evaluating it per line.
        batch_lines = lines.filter(is_in("log_file", [row.log_file for row in batch]))
        _ingest_lines(
            store, batch_lines, spark.createDataFrame(batch, LOADED_FILES.schema)
        )


def run_traffic_upsert(
    spark: SparkSession, input_path: str, store_path: str
) -> DataFrame:
    """Upsert the stored daily traffic per resource from access logs that are not yet loaded."""
    store = TableStore(spark, store_path)
    if is_parquet(spark, input_path):
        load_log_files(store, load(spark, "access_log", input_path))
    else:
        load_raw_log_files(store, input_path)
    return store.read(RESOURCE_TRAFFIC)


def _find_unloaded_files(store: TableStore, incoming: DataFrame) -> DataFrame:
    file_names = incoming.select("log_file").distinct()
    return join_on_keys(file_names, store.read(LOADED_FILES), ["log_file"], "left_anti")


def _ingest_lines(store: TableStore, lines: DataFrame, new_files: DataFrame) -> None:
    """Append the lines' traffic under a new batch id. Tracking loaded files keeps reruns idempotent."""
    traffic = aggregate_traffic(filter_content_requests(lines), "day", "uri")
    store.append(uuid.uuid4().hex, {LOADED_FILES: new_files, RESOURCE_TRAFFIC: traffic})
