"""Exact substring deduplication: remove long repeated strings from a corpus by suffix sorting.

Spark partitions the suffixes into buckets (``suffix_runs``), and tasks sort the buckets in turn
using a difference cover (``suffix_sort``), which makes duplicates adjacent. No task holds more
than a few megabytes of suffixes, and the full suffix array is never materialized:

* Identical suffix runs are deduplicated and sorted once, keeping their occurrence count.
* A bucket with a single run cannot contain duplicates, so its text is not fetched.
* An oversized bucket, e.g. from a frequent line, is re-bucketed using longer substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import Columns, map_batches, iter_slices, encode_utf8
from gleanery.llm.documents import with_findings
from gleanery.llm.suffix_runs import RANGES_SCHEMA, RUNS_SCHEMA, cut_runs, sort_buckets
from gleanery.operators.columns import let
from gleanery.operators.joins import join_on_keys
from gleanery.storage.scratch import save_table, temporary_table

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

_with_findings_by_source = partial(with_findings, key="source", hashed="source")


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, max_bucket_runs: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are processed as UTF-8. Occurrences may overlap or be in the same document, but never
    cross document boundaries. All occurrences are removed, including the first.
    ``max_bucket_runs`` limits per-task memory and does not affect the result.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open byte ranges, the remaining bytes in ``kept``, and their decoded ``text``, in which
    partially removed characters become U+FFFD. Null text is treated as empty. Ids are only passed
    through, so a duplicate row counts as another occurrence. Each text is split into runs by a
    single task, in linear time and memory. Other columns are ignored. Empty input produces empty
    output.
    """
    if length < 2 or max_bucket_runs < 1:
        raise ValueError("length must be at least 2, and max_bucket_runs at least 1")
    digest = F.unhex(F.substring(F.sha2(encode_utf8("text"), 256), 1, 32))
    keyed_docs = docs.select(
        "doc_id", digest.alias("source"), encode_utf8("text").alias("text")
    )
    texts = keyed_docs.select("source", "text", F.lit(1).alias("copies"))
    ranges = _find_repeated_suffixes(texts, length, length * 5 // 6, max_bucket_runs)
    # A text has fewer ranges than bytes, so the collected list is bounded by the text size.
    ranges_by_source = ranges.groupBy("source").agg(
        F.sort_array(F.collect_list(F.array("start", "size"))).alias("ranges")
    )
    joined = _with_findings_by_source(
        keyed_docs, save_table(ranges_by_source, "repeated-strings")
    )
    id_type = keyed_docs.schema["doc_id"].dataType.simpleString()
    deduplicated = map_batches(
        joined.select("doc_id", "text", "ranges"),
        partial(_remove_spans_in_batches, length=length),
        f"doc_id {id_type}, n_bytes BIGINT, spans {_SPANS_TYPE}, kept BINARY",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_repeated_suffixes(
    texts: DataFrame, length: int, slack: int, max_runs: int
) -> DataFrame:
    """Find the ranges of suffixes in each ``source`` whose ``length``-byte prefix is repeated."""
    runs = _find_colliding_runs(texts, length, slack)
    unique_runs = save_table(_distinct_runs(runs, texts, length), "suffix-buckets")
    # With zero slack the bucket key hashes the whole window, so the bucket cannot be split further.
    is_oversized = (F.col("bucket_runs") > max_runs) & F.lit(slack > 0)
    buckets = unique_runs.filter(~is_oversized).select(
        "bucket", "source", "text", "size", "copies"
    )
    sorted_runs = buckets.repartition("bucket").sortWithinPartitions("bucket")
    ranges = map_batches(
        sorted_runs, partial(sort_buckets, length=length), RANGES_SCHEMA
    )
    oversized = unique_runs.filter(is_oversized).select("source", "text", "copies")
    if not oversized.isEmpty():
        ranges = ranges.union(
            _find_repeated_suffixes(oversized, length, slack // 8, max_runs)
        )
    run_ranges = runs.drop("size").join(ranges.toDF("run", "offset", "size"), "run")
    # A run with consecutive repeats (echo > 0) is duplicated in full, as are all of those repeats.
    return run_ranges.selectExpr(
        "source", "start + offset AS start", "size + echo AS size"
    )


def _find_colliding_runs(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the runs in buckets with more than one run occurrence, without their text."""
    all_runs = map_batches(
        texts, partial(cut_runs, length=length, slack=slack), RUNS_SCHEMA
    )
    copies = F.sum("copies").alias("copies")
    with temporary_table(all_runs, "suffix-runs") as runs:
        shared_buckets = (
            runs.groupBy("bucket").agg(copies).filter("copies > 1").select("bucket")
        )
        candidates = join_on_keys(runs, shared_buckets, ["bucket"], "left_semi")
        merged = candidates.groupBy(
            "source", "start", "size", "echo", "bucket", "run"
        ).agg(copies)
        return save_table(merged, "suffix-runs")


def _distinct_runs(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Deduplicate runs and fetch their text, using each run's digest as its new ``source``."""
    unique_runs = runs.groupBy("bucket", "run", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("source", "start")).alias("first"),
    )
    bucket_sizes = unique_runs.groupBy("bucket").agg(F.count("*").alias("bucket_runs"))
    # Collect each text's runs into one row, since joining per run would copy the full text to each.
    run_info = F.struct("bucket", "run", "first.start", "size", "copies", "bucket_runs")
    by_source = join_on_keys(unique_runs, bucket_sizes, ["bucket"]).groupBy(
        "first.source"
    )
    source_runs = save_table(
        by_source.agg(F.collect_list(run_info).alias("runs")), "suffix-runs"
    )
    unique_texts = texts.select("source", "text").dropDuplicates(["source"])
    joined = _with_findings_by_source(unique_texts, source_runs, keep_others=False)

    def extract_run_texts(text: Column) -> Column:
        def with_text(run: Column) -> Column:
            run_text = F.substring(text, run["start"] + 1, run["size"] + length - 1)
            return run.withField("text", run_text)

        return F.transform("runs", with_text)

    return joined.select(F.inline(let(F.col("text"), extract_run_texts))).select(
        "bucket", F.col("run").alias("source"), "text", "size", "copies", "bucket_runs"
    )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            texts = batch["text"][chunk].to_pylist()
            spans = [
                _merge_ranges(ranges or [], length)
                for ranges in batch["ranges"][chunk].to_pylist()
            ]
            cleaned_texts = list(map(_remove_spans, texts, spans))
            yield batch["doc_id"][chunk], list(map(len, texts)), spans, cleaned_texts


def _merge_ranges(ranges: list[list[int]], length: int) -> list[tuple[int, int]]:
    spans = []
    for start, size in ranges:
        end = start + size + length - 1
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
