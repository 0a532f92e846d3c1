"""Incremental monthly word counts of crawled articles, for trends without reprocessing old pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.crawl import monthly_word_totals, report_trending_words
from gleanery.sources.datasets import load
from gleanery.storage.store import Table, TableStore, sum_by

WORD_COUNTS = Table(
    "word_counts",
    "period STRING, word STRING, occurrences BIGINT",
    partitions={"period": "period"},
    resolve=sum_by(["period", "word"], "occurrences"),
)


def add_pages(store: TableStore, batch: str, pages: DataFrame) -> None:
    """Append the word counts of ``pages`` by article month, leaving other partitions untouched."""
    store.append(batch, {WORD_COUNTS: monthly_word_totals(pages)})


def run_word_counts_merge(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    output_path: str,
    batch_name: str,
) -> DataFrame:
    """Add a new crawl to the stored monthly word counts, and refresh the trending words."""
    store = TableStore(spark, store_path)
    add_pages(store, batch_name, load(spark, "crawl", input_path))
    return report_trending_words(store.read(WORD_COUNTS), output_path)
