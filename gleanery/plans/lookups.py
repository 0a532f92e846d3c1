"""Pre-bucketed lookup tables that daily jobs can join without reshuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.parameters import ParameterError
from gleanery.plans.searches import run_search_stats
from gleanery.plans.web_sessions import run_last_web_action
from gleanery.sources.datasets import LOOKUP_KEYS, load, resolve_dataset_path
from gleanery.storage.lookups import store_lookup
from gleanery.storage.scratch import new_scratch_path


def run_store_lookup(
    spark: SparkSession,
    dataset: str,
    input_path: str,
    output_path: str,
    num_buckets: int | None = None,
) -> None:
    """Write id_map or search_users bucketed by its join key, so joins do not need to shuffle it.

    Pass the output path to any job in place of the raw files. Each bucket is read by one task, and
    ``num_buckets`` defaults to the session's number of shuffle partitions.
    """
    if dataset not in LOOKUP_KEYS:
        raise ParameterError(
            f"DATASET must be one of {', '.join(LOOKUP_KEYS)}, not {dataset!r}"
        )
    bucket_count = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_lookup(
        load(spark, dataset, input_path),
        output_path,
        LOOKUP_KEYS[dataset],
        bucket_count,
    )


def _store_dataset_as_lookup(spark: SparkSession, folder: str, dataset: str) -> str:
    lookup_path = new_scratch_path(spark, dataset)
    run_store_lookup(
        spark, dataset, resolve_dataset_path(spark, folder, dataset), lookup_path
    )
    return lookup_path


def search_stats_from_stored_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store user ages as a bucketed lookup and run the search job against it."""
    input_paths = resolve_dataset_path(
        spark, folder, "searches"
    ), _store_dataset_as_lookup(spark, folder, "search_users")
    return run_search_stats(
        spark, *input_paths, new_scratch_path(spark, "search-stats")
    )


def last_web_action_from_stored_links(spark: SparkSession, folder: str) -> DataFrame:
    """Store the id-to-email mapping as a bucketed lookup and run the last action job against it."""
    log_paths = (
        resolve_dataset_path(spark, folder, name) for name in ("app_log", "user_events")
    )
    links_path = _store_dataset_as_lookup(spark, folder, "id_map")
    return run_last_web_action(
        spark, *log_paths, links_path, new_scratch_path(spark, "last-actions")
    )
