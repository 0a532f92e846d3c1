"""Line numbering for text files that are read in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import attach_totals
from gleanery.storage.scratch import save_table


def number_lines(text_df: DataFrame, line_col: Column | None = None) -> DataFrame:
    """Return ``file``, ``line_no`` (1-based) and ``line`` for each line of a text file scan.

    ``line_col`` defaults to the ``value`` column and may be a generator expression that splits it.

    Large files are read in parallel splits. Line numbers are derived from per-split line counts,
    which avoids moving a whole file into one partition. The scan is materialized once because
    Spark may choose different splits on a rescan if executors have been added or removed.
    """
    scanned_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.col("value") if line_col is None else line_col).alias("line"),
    )
    lines_df = save_table(
        scanned_df.withColumn("serial", F.monotonically_increasing_id()), "lines"
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    offset = (last_line_no - F.col("last_serial")).alias("shift")
    joined_df = attach_totals(
        lines_df, blocks_df.select("file", "block", offset), ["file", "block"]
    )
    return joined_df.select(
        "file", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )
