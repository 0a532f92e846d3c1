"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each partition is sorted locally into a run. The runs are sampled at regular intervals to choose
splitters, which range-partition every run at the same keys. One task merges all chunks between two
splitters into a segment and offsets its ranks by the total size of the preceding segments. No
segment can be much larger than twice the average size, regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import Columns, map_batches
from gleanery.storage.scratch import save_table, temporary_table

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33
_SIGN_BIT = np.uint64(2**63)

# Sampling more than the segment size bound requires keeps the segments nearly equal in size.
_OVERSAMPLING = 4


def with_global_rank(
    df: DataFrame, segment_rows: int = 1_000_000, max_samples: int = 100_000
) -> DataFrame:
    """Add a 1-based ``rank`` column, ordering by all columns ascending from left to right.

    Columns must be non-null integers and are returned as BIGINT. Duplicate rows get consecutive
    ranks and may be spread across tasks. Each task merges about ``segment_rows`` rows. If there are
    more than ``max_samples`` samples, they are ranked recursively instead of being collected to the
    driver. Neither setting affects the result. Empty input produces empty output.
    """
    if segment_rows < 1 or max_samples < 1:
        raise ValueError("segment_rows and max_samples must be at least 1")
    key_cols = [f"key_{index}" for index in range(len(df.columns))]
    keys = df.toDF(*key_cols).select(*(F.col(name).cast("long") for name in key_cols))
    # The serial number makes every key unique and encodes the row's run and position within it.
    sorted_df = keys.sortWithinPartitions(*key_cols).select(
        "*", F.monotonically_increasing_id()
    )
    with temporary_table(sorted_df.toDF(*key_cols, "serial"), "sorted-runs") as runs:
        splitters = _choose_splitters(runs, segment_rows, max_samples)
        partition_fn = partial(_partition_runs, splitters=splitters)
        chunks = map_batches(
            runs, partition_fn, "segment INT, size BIGINT, keys BINARY"
        )
        chunks = save_table(chunks, "sorted-pieces")

    sizes = np.zeros(len(splitters) + 1, np.int64)
    for segment, size in chunks.groupBy("segment").agg(F.sum("size")).collect():
        sizes[segment] = size
    merge_fn = partial(
        _merge_segment, before=np.cumsum(sizes) - sizes, key_type=splitters.dtype
    )
    schema = ", ".join(f"{name} BIGINT" for name in (*key_cols, "rank"))
    ranked = map_batches(
        chunks.repartitionById(len(sizes), "segment"), merge_fn, schema
    )
    return ranked.toDF(*df.columns, "rank")


def _choose_splitters(
    runs: DataFrame, segment_rows: int, max_samples: int
) -> np.ndarray:
    """Return the inclusive upper-bound key of each segment except the last."""
    row_index = F.col("serial") % 2**_ROW_BITS
    num_rows, num_runs = runs.agg(F.count("*"), F.count_if(row_index == 0)).first()
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_segments = max(parallelism, math.ceil(num_rows / segment_rows))
    sample_step = max(2, num_rows // (_OVERSAMPLING * num_segments * max(num_runs, 1)))
    samples = runs.filter((row_index + 1) % sample_step == 0)
    stride = max(1, math.ceil(num_rows / sample_step / num_segments))
    if num_rows // sample_step <= max_samples:
        return np.sort(_encode_sort_keys(samples.toArrow()))[stride - 1 :: stride]
    ranked = with_global_rank(samples, segment_rows, max_samples)
    return np.sort(
        _encode_sort_keys(
            ranked.filter(F.col("rank") % stride == 0).drop("rank").toArrow()
        )
    )


def _encode_sort_keys(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Encode each row as an order-preserving binary sort key."""
    if any(column.null_count for column in batch.columns):
        raise ValueError("rows with nulls cannot be ranked")
    values = np.column_stack([column.to_numpy() for column in batch.columns]).view(
        np.uint64
    )
    return (values ^ _SIGN_BIT).astype(">u8").view(f"S{8 * batch.num_columns}").ravel()


def _decode_sort_keys(keys: np.ndarray) -> np.ndarray:
    return (keys.view(">u8") ^ _SIGN_BIT).view(np.int64).reshape(len(keys), -1).T


def _partition_runs(
    batches: Iterator[pa.RecordBatch], splitters: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        keys = _encode_sort_keys(batch)
        segment_ids = np.searchsorted(splitters, keys)
        split_points = (
            np.flatnonzero((np.diff(segment_ids) != 0) | (keys[1:] < keys[:-1])) + 1
        )
        bounds = [0, *split_points, len(keys)]
        chunks = [keys[start:end].tobytes() for start, end in pairwise(bounds)]
        yield segment_ids[bounds[:-1]], np.diff(bounds), chunks


def _merge_segment(
    batches: Iterator[pa.RecordBatch], before: np.ndarray, key_type: np.dtype
) -> Iterator[Columns]:
    chunks = [chunk for batch in batches for chunk in batch.to_pylist()]
    if chunks:
        merged = _merge_sorted_runs(
            [np.frombuffer(chunk["keys"], key_type) for chunk in chunks]
        )
        *columns, _ = _decode_sort_keys(merged)
        yield *columns, before[chunks[0]["segment"]] + np.arange(1, len(merged) + 1)


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    if len(runs) == 1:
        return runs[0]
    left = _merge_sorted_runs(runs[::2])
    right = _merge_sorted_runs(runs[1::2])
    return np.insert(left, np.searchsorted(left, right), right)
