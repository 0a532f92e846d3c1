"""Arrow UDF helpers for processing texts in size-bounded slices and summing the resulting vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gleanery.shipping import ship_library

SLICE_BYTES = 256 * 1024

# Keep batches small: Spark holds several off-heap copies of each one sent to Python and back.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

# Per-row overhead added to each text's size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256

Columns = Sequence[Sequence]


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with an empty byte string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of at most ``max_bytes``, not counting each slice's first text."""
    if len(texts):
        cumulative_bytes = np.cumsum(
            pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(texts)])
        )


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy Arrow binary array of the values between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_numbers(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of ``dtype`` and the offsets delimiting each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    numbers = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return numbers, (offsets - offsets[0]) // numbers.itemsize


def map_texts(
    func: Callable[[list[bytes]], Sequence], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to lists of UTF-8 texts, producing a column of SQL type ``return_type``."""
    return map_columns(
        lambda texts: func(texts.to_pylist()), [encode_utf8(text)], return_type
    )


def map_columns(
    func: Callable[..., Sequence],
    columns: Sequence[Column | str],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, splitting batches with ``iter_slices`` on the first column."""
    ship_library(SparkSession.active())
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_slices(arrays[0], max_bytes)
        )
        chunks = [pa.array(values, arrow_type) for values in results]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_to_slices, sql_type)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column sequences matching ``schema``."""
    ship_library(df.sparkSession)
    sql_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(sql_schema)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_to_batches, sql_schema)


def sum_vectors(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the arrays in the ``vector`` column element-wise, grouped by ``keys``."""
    total = Summarizer.sum(array_to_vector(F.col("vector")))
    return df.groupBy(*keys).agg(vector_to_array(total).alias("vector"))
