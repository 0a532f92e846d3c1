"""Streaming deduplication that handles heavy skew, such as a row delivered millions of times.

In batch queries, Spark deduplicates within each task before the shuffle. In streaming queries it
does not, so every duplicate is shuffled to the single task that holds the key's state. This module
adds a map-side deduplication step first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.shipping import ship_library


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how far apart the duplicates arrive.

    ``keys`` defaults to all columns. Keys may be scalars or structs of scalars, and nulls compare
    equal. No watermark is set, so late rows are kept and state grows with each distinct key.
    """
    keys = list(keys or stream_df.columns)
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle.

    With the default batch size, each key is left with at most about one row per 10,000 input rows.
    """
    ship_library(df.sparkSession)
    return df.mapInArrow(
        partial(_deduplicate_arrow_batches, keys=keys), df.schema.toNullable()
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_arrays = [leaf for key in keys for leaf in _leaves(batch[key])]
        key_names = [str(index) for index in range(len(key_arrays))]
        key_table = pa.table([*key_arrays, np.arange(len(batch))], [*key_names, "row"])
        first_rows = key_table.group_by(key_names, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield (
            batch
            if len(first_rows) == len(batch)
            else batch.take(first_rows["row_min"].to_numpy())
        )


def _leaves(column: pa.Array) -> Iterator[pa.Array]:
    """Flatten structs into leaf arrays, since Arrow cannot group by struct columns.

    Each struct's validity mask is included to distinguish a null struct from a struct of nulls.
    """
    if pa.types.is_struct(column.type):
        yield column.is_valid()
        for field in column.flatten():
            yield from _leaves(field)
    else:
        yield column
