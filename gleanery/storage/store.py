"""Append-only partitioned Parquet tables, with one directory per batch.

    <store>/<table>/batch=<number>-<name>/<column>=<value>/part-*.parquet
    <store>/_finished/<name>

The empty commit marker is written last. Readers ignore uncommitted batches, and appending an
already committed batch is a no-op. Spark handles file listing and partition pruning. Existing data
is never modified or deleted, and a store supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.concurrency import run_concurrently
from gleanery.operators.joins import join_on_keys
from gleanery.sources.text_files import as_struct
from gleanery.storage import files

_MAX_EPOCH_DAY = (date(2100, 1, 1) - date(1970, 1, 1)).days
_BATCH_FOLDER = re.compile(r"batch=(?P<number>\d+)-(?P<name>.+)")

# Name prefix reserved for compacted batches, which contain a full snapshot of a table.
_COMPACTED_PREFIX = "compacted."


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, schema, and the SQL expression for each partition column.

    Each batch appends only its changes, and ``resolve`` merges the rows of all batches into the
    current state. It can use the ``batch`` column for ordering.
    """

    name: str
    schema: str
    partitions: Mapping[str, str] = field(default_factory=dict)
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and add the partition columns."""
        partition_cols = {
            name: F.expr(expression) for name, expression in self.partitions.items()
        }
        return df.to(as_struct(self.schema)).withColumns(partition_cols)

    def current(self, df: DataFrame) -> DataFrame:
        """Merge stored rows into the current state and select the schema's columns."""
        return (self.resolve(df) if self.resolve else df).select(
            as_struct(self.schema).names
        )


def sum_by(keys: list[str], *value_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a resolver that sums ``value_cols`` for each key."""
    return lambda df: df.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a resolver that keeps each key's rows from the latest batch containing that key."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        latest_batch_df = df.groupBy(*keys).agg(F.max("batch").alias("batch"))
        return join_on_keys(df, latest_batch_df, latest_batch_df.columns, "left_semi")

    return get_latest_rows


def utc_day(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column, for use in partitioning.

    Out-of-range dates are clamped so that bad timestamps cannot create unbounded partitions.
    """
    days = f"least(greatest(floor(unix_seconds({timestamp_col}) / 86400), 0), {_MAX_EPOCH_DAY})"
    return f"date_from_unix_date(int({days}))"


def list_partition_days(df: DataFrame, day_expr: str) -> list[date]:
    """Collect the distinct values of a ``utc_day`` expression, for use in partition pruning."""
    return [day for (day,) in df.selectExpr(day_expr).distinct().collect()]


class TableStore:
    """A directory on shared storage that contains a job's tables."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return files.exists(self.spark, self._marker(_to_safe_file_name(batch_name)))

    def holding(self, table: Table) -> TableStore:
        """Return this store, or raise if the table has no committed batch (e.g. a wrong path)."""
        if not self._finished_folders(table):
            raise FileNotFoundError(f"{self.location} holds no table {table.name}")
        return self

    def append(self, batch_name: str, changes: Mapping[Table, DataFrame]) -> None:
        """Append a batch's rows to its tables, unless the batch is already committed.

        Every attempt at a batch must include the same tables, even if some have no rows.
        """
        if not self.has(batch_name):
            self._add(_to_safe_file_name(batch_name), changes)

    def scan(self, table: Table) -> DataFrame:
        """Read the committed batches, including ``batch`` and the partition columns."""
        # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins on it.
        empty_df = table.partitioned(
            self.spark.createDataFrame([], table.schema).limit(0)
        )
        empty_df = empty_df.withColumn("batch", F.lit(""))
        batch_dirs = self._finished_folders(table)
        reader = self.spark.read.schema(empty_df.schema).option(
            "basePath", self._folder(table)
        )
        return reader.parquet(*batch_dirs) if batch_dirs else empty_df

    def read(self, table: Table) -> DataFrame:
        """Read the current state of a table."""
        return table.current(self.scan(table))

    def compact(self, table: Table) -> None:
        """Write a table's current state as one batch. Earlier batches can then be deleted."""
        if len(self._finished_folders(table)) > 1:
            self._add(_COMPACTED_PREFIX + uuid.uuid4().hex, {table: self.read(table)})

    def _add(self, name: str, changes: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            [partial(self._write, *change, name) for change in changes.items()],
        )
        files.write_text(self.spark, self._marker(name), "")

    def _write(self, table: Table, df: DataFrame, name: str) -> None:
        batch_number = max(
            (int(match["number"]) + 1 for match in self._attempts(table)), default=0
        )
        batch_dir = f"{self._folder(table)}/batch={batch_number:010d}-{name}"
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = table.partitioned(df).hint("rebalance", *table.partitions)
        rebalanced_df.write.partitionBy(*table.partitions).parquet(batch_dir)

    def _finished_folders(self, table: Table) -> list[str]:
        """List the latest attempt directory per committed batch, from the last compaction on."""
        batch_dirs: dict[str, str] = {}
        for match in reversed(self._attempts(table)):
            name = match["name"]
            if name not in batch_dirs and files.exists(self.spark, self._marker(name)):
                batch_dirs[name] = f"{self._folder(table)}/{match[0]}"
                if name.startswith(_COMPACTED_PREFIX):
                    break
        return list(batch_dirs.values())

    def _attempts(self, table: Table) -> list[re.Match]:
        names = files.list_names(self.spark, self._folder(table))
        return list(filter(None, map(_BATCH_FOLDER.fullmatch, names)))

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _marker(self, name: str) -> str:
        return f"{self.location}/_finished/{name}"


def _to_safe_file_name(batch_name: str) -> str:
    """Sanitize a batch name for use in a path, adding a hash suffix to keep it unique."""
    slug = "_".join(re.findall("[A-Za-z0-9]+", batch_name))[:40]
    return f"{slug}_{hashlib.sha256(batch_name.encode()).hexdigest()[:16]}"
