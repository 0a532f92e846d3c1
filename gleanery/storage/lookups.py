"""Lookup tables bucketed by join key, so that only the other side of a join is shuffled.

This helps when a table is joined repeatedly but is too large to broadcast, such as a table of all
users. The files are plain Parquet. Spark only uses bucketing declared in a catalog, so the bucket
spec is stored in a sidecar file and registered in each session that reads the table.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from gleanery.storage import files

_LAYOUT_FILE = "_buckets.json"


def store_lookup(df: DataFrame, location: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by ``key``, with one file per bucket."""
    spark = df.sparkSession
    if files.exists(spark, location):
        raise FileExistsError(
            f"{location} exists; store each edition of a lookup in a new folder"
        )
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    qualified_path = files.qualify_path(spark, location)
    writer.saveAsTable(_table_name(spark, location), "parquet", path=qualified_path)
    layout = {
        "schema": df.schema.toNullable().toDDL(),
        "key": key,
        "buckets": num_buckets,
    }
    files.write_text(spark, f"{location}/{_LAYOUT_FILE}", json.dumps(layout))


def is_lookup(spark: SparkSession, location: str) -> bool:
    """Return whether a location contains a fully written lookup table."""
    return files.exists(spark, f"{location}/{_LAYOUT_FILE}")


def read_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Read a bucketed lookup table that can be grouped or joined on its key without a shuffle."""
    layout = json.loads(files.read_text(spark, f"{location}/{_LAYOUT_FILE}"))
    table_name = _table_name(spark, location)
    quoted_key = f"`{layout['key']}`"
    escaped_path = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["schema"]}) USING parquet
        CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {layout["buckets"]:d} BUCKETS
        LOCATION '{escaped_path}'"""
    )
    return spark.table(table_name)


def _table_name(spark: SparkSession, location: str) -> str:
    return f"lookup_{hashlib.sha256(files.qualify_path(spark, location).encode()).hexdigest()[:24]}"
