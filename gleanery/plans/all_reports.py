"""Run all ten reports as a single resumable job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import __version__
from gleanery.concurrency import run_concurrently
from gleanery.plans.books import run_dictionary
from gleanery.plans.crawl import run_trending_words
from gleanery.plans.flights import run_carrier_delays
from gleanery.plans.searches import run_search_stats
from gleanery.plans.sentiment import run_sentiment_words
from gleanery.plans.songs import run_densest_songs, run_hottest_songs
from gleanery.plans.topics import run_topic_share
from gleanery.plans.traffic import run_daily_traffic
from gleanery.plans.web_sessions import run_last_web_action
from gleanery.sources.datasets import resolve_dataset_path
from gleanery.storage import files

_COMPLETION_MARKER = "_finished"


class Report(NamedTuple):
    """A job and its input datasets, whose paths are passed before the output path."""

    job: Callable[..., object]
    datasets: Sequence[str]


REPORTS = {
    "carrier_delays": Report(run_carrier_delays, ["flights"]),
    "topic_share": Report(run_topic_share, ["posts", "lexicon"]),
    "trending_words": Report(run_trending_words, ["crawl"]),
    "search_stats": Report(run_search_stats, ["searches", "search_users"]),
    "dictionary": Report(run_dictionary, ["ngrams"]),
    "hottest_songs": Report(run_hottest_songs, ["songs"]),
    "densest_songs": Report(run_densest_songs, ["songs"]),
    "daily_traffic": Report(run_daily_traffic, ["access_log"]),
    "last_web_action": Report(
        run_last_web_action, ["app_log", "user_events", "id_map"]
    ),
    "sentiment_words": Report(run_sentiment_words, ["posts", "lexicon"]),
}


def refresh_report(
    spark: SparkSession, name: str, input_path: str, output_path: str
) -> bool:
    """Run a report unless it already completed for the same input files. Return whether it ran.

    The completion marker is cleared before the job starts and written after the last output, so
    an interruption at any point leaves the report either complete or marked for a rerun.
    """
    job, datasets = REPORTS[name]
    dataset_paths = [
        resolve_dataset_path(spark, input_path, dataset) for dataset in datasets
    ]
    fingerprint = _fingerprint_inputs(spark, dataset_paths)
    marker_path = f"{output_path}/{name}/{_COMPLETION_MARKER}"
    if (
        files.exists(spark, marker_path)
        and files.read_text(spark, marker_path) == fingerprint
    ):
        return False
    files.write_text(spark, marker_path, "")
    job(spark, *dataset_paths, f"{output_path}/{name}")
    files.write_text(spark, marker_path, fingerprint)
    return True


def run_all_reports(
    spark: SparkSession, input_path: str, output_path: str, concurrency: int = 4
) -> DataFrame:
    """Write all ten reports under one directory, skipping those that are complete and up to date.

    ``input_path`` contains each dataset under its name, as a folder of raw files or a Parquet
    table. Reports run concurrently, so that the small final stages of one overlap with the
    scans of others. Returns the line count of every output, including empty ones.
    """
    refreshed_flags = run_concurrently(
        spark,
        [
            partial(refresh_report, spark, name, input_path, output_path)
            for name in REPORTS
        ],
        concurrency,
    )
    outputs = [
        (name, output, refreshed)
        for name, refreshed in zip(REPORTS, refreshed_flags)
        for output in files.list_names(spark, f"{output_path}/{name}")
        if output[0].isalpha()
    ]
    lines = spark.read.text(
        [f"{output_path}/{name}/{output}" for name, output, _ in outputs]
    )
    path_parts = F.split("_metadata.file_path", "/")
    line_counts = lines.groupBy(
        F.element_at(path_parts, -3).alias("report"),
        F.element_at(path_parts, -2).alias("output"),
    ).count()
    outputs_df = spark.createDataFrame(
        outputs, "report STRING, output STRING, refreshed BOOLEAN"
    )
    return outputs_df.join(line_counts, ["report", "output"], "left").select(
        "report",
        "output",
        F.coalesce("count", F.lit(0)).alias("num_lines"),
        "refreshed",
    )


def _fingerprint_inputs(spark: SparkSession, paths: list[str]) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    checksum_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    num_files, checksum = listing.agg(F.count("*"), checksum_expr).first()
    return f"version {__version__}, {num_files} files, checksum {checksum}\n"
