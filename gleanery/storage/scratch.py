"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.session import session_settings
from gleanery.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Tables up to this row count are coalesced to one partition, since scheduling a shuffle would take
# longer than the work itself. The final iterations of most algorithms are this small.
_SMALL_TABLE_ROWS = 50_000


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, ready for checkpoints.

    A local session without the setting gets a temporary folder. A cluster must have it, as no
    folder that all its machines can see could be guessed.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        root = Path(tempfile.mkdtemp(prefix="gleanery-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused without recomputation."""
    get_checkpoint_root(rows.sparkSession)
    saved_df = rows.checkpoint()
    # If the result has a single partition, coalesce(1) makes that explicit to the planner, which
    # can then skip the shuffle in downstream sorts and aggregations.
    return saved_df.coalesce(1) if saved_df.rdd.getNumPartitions() == 1 else saved_df


def save_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, enabling downstream column pruning.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough local
    disk for its largest step rather than for all steps combined.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def temporary_table(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Save a DataFrame as ``save_table`` does, and delete it when the context exits.

    The table is read back in the ``reader`` session if given, otherwise in the original session.
    """
    location = new_scratch_path(rows.sparkSession, purpose)
    try:
        saved_df = _write_and_read(rows, location)
        yield (
            reader.read.schema(saved_df.schema).parquet(location)
            if reader
            else saved_df
        )
    finally:
        fs, path = files.resolve(rows.sparkSession, location)
        fs.delete(path, True)


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@dataclass(frozen=True)
class WorkTable:
    """A materialized intermediate result, with its row count and requested aggregate metrics."""

    number: int
    rows: DataFrame
    size: int
    figures: dict[str, Any]


class WorkArea:
    """Manages the intermediate tables of an iterative algorithm in a new scratch directory.

    Writing a table truncates lineage like a checkpoint. It also gives the planner accurate size
    statistics, whereas estimates grow without bound across repeated self-joins. Each table can be
    deleted as soon as the next iteration has replaced it.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._written: list[str] = []

    def save(self, rows: DataFrame, **metrics: Column) -> WorkTable:
        """Write ``rows`` and compute the aggregates in ``metrics`` over the saved data."""
        index = len(self._written)
        location = f"{self._folder}/{index}"
        rows.write.parquet(location)
        self._written.append(location)
        saved_df = self._spark.read.schema(rows.schema).parquet(location)
        row_count, *metric_values = saved_df.agg(
            F.count("*"), *metrics.values()
        ).first()
        if row_count <= _SMALL_TABLE_ROWS:
            saved_df = saved_df.coalesce(1)
        return WorkTable(index, saved_df, row_count, dict(zip(metrics, metric_values)))

    def discard(self, *tables: WorkTable) -> None:
        """Delete tables saved by this work area. They must not be read afterwards."""
        for table in tables:
            fs, path = files.resolve(self._spark, self._written[table.number])
            fs.delete(path, True)
