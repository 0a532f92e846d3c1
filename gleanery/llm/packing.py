"""Bin-pack pieces into as few sequences as the planner can find, without splitting any piece.

Only the length histogram is collected to the driver. ``packing_plan`` turns it into slots, a
range-partitioned sort numbers the pieces by length, and each piece's row number determines its
slot. Packing is global, yet no task has to hold all the pieces of one length.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.batches import SMALL_BATCH_CONF
from gleanery.llm.packing_plan import Pattern, plan_sequences
from gleanery.session import session_settings
from gleanery.storage.scratch import save_table

# monotonically_increasing_id() stores the row number in this many low bits, the partition id above.
_ROW_BITS = 33


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length is rejected. Existing ``sequence_id`` and ``offset`` columns are replaced. Other columns
    are preserved and shuffled once, in the join with their slots. Pieces of equal length are
    assigned in id order, so the result does not depend on partitioning. Duplicate rows and rows
    with null ids each get their own slot, and empty input produces empty output.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    nested = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("whole"), row_id
    )
    with session_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        rows = save_table(nested, "pieces")
    length_counts = rows.groupBy(F.coalesce("whole.length", F.lit(0))).count()
    patterns = plan_sequences(dict(length_counts.take(capacity + 1)), capacity)
    sort_keys = rows.select("whole.length", "whole.doc_id", "whole.piece", "serial")
    sorted_df = sort_keys.orderBy(*sort_keys.columns).select(
        F.struct("length", "serial").alias("row")
    )

    length, repeats = F.col("length"), F.col("times")
    slot_index = F.col("number") - F.col("first_number")
    matches_slot = (F.col("row.length") == length) & slot_index.between(
        0, F.col("uses") * repeats - 1
    )
    joined = _with_row_number(sorted_df).join(
        F.broadcast(_build_slots(pieces.sparkSession, patterns)), matches_slot
    )
    assignments = joined.select(
        "row.serial",
        (F.col("first_sequence") + F.call_function("div", slot_index, repeats)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_index % repeats * length).alias("offset"),
    )
    return rows.join(assignments.hint("merge"), "serial").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``.

    ``pieces`` lists the ``offset``, ``length``, ``doc_id`` and ``piece`` of each piece in the
    sequence, in order, as needed for attention masks.
    """
    metadata = F.struct("offset", "length", "doc_id", "piece").alias("about")
    parts = F.sort_array(F.collect_list(F.struct(metadata, "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.about").alias("pieces")
    )


def _with_row_number(sorted_df: DataFrame) -> DataFrame:
    """Assign a global zero-based ``number`` to each ``row`` of a sorted DataFrame."""
    row_id = F.col("serial")
    materialized = save_table(
        sorted_df.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    rows = materialized.withColumn("part", F.shiftright(row_id, _ROW_BITS))
    partition_sizes = dict(sorted(rows.groupBy("part").count().collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    offsets_df = F.broadcast(
        _create_dataframe(sorted_df.sparkSession, offsets, ["part", "before"])
    )
    row_number = F.col("before") + row_id % 2**_ROW_BITS
    return rows.join(offsets_df, "part").select("row", row_number.alias("number"))


def _build_slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return one row per part of each pattern, with the row number of its first assigned piece."""
    slots, sequence_id = [], 0
    for parts, num_sequences, _ in patterns:
        offset = 0
        for length, repeats in parts:
            slots.append((length, sequence_id, offset, repeats, num_sequences))
            offset += length * repeats
        sequence_id += num_sequences
    slots.sort()
    start_rows = accumulate(
        (repeats * num_sequences for *_, repeats, num_sequences in slots), initial=0
    )
    column_names = [
        "length",
        "first_sequence",
        "first_offset",
        "times",
        "uses",
        "first_number",
    ]
    return _create_dataframe(
        spark, [(*slot, start) for slot, start in zip(slots, start_rows)], column_names
    )


def _create_dataframe(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: list[str]
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, column_names))
