"""Common loaders for all datasets, in either raw or Parquet format."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.terms import AnyLexicon, as_lexicon
from gleanery.sources import schemas
from gleanery.sources.access_log import read_log_lines
from gleanery.sources.app_log import read_app_log
from gleanery.sources.arc import read_arc
from gleanery.sources.text_files import Reader, read_csv, read_json, read_tsv
from gleanery.storage import files
from gleanery.storage.lookups import is_lookup, read_lookup

# Below this size on disk, parsing the input in a single task is faster than repartitioning it.
_MIN_REPARTITION_BYTES = 512 * 1024

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class Dataset(NamedTuple):
    """A dataset's schema, its raw file reader, and whether its text is expensive to parse."""

    schema: str
    read_raw: Callable[[Reader, str], DataFrame]
    costly: bool = False


def _read_posts(reader: Reader, path: str) -> DataFrame:
    """Read posts from JSON Lines. Raw feeds store the author in the ``user`` field."""
    posts = read_json(reader, path, f"{schemas.POSTS}, user MAP<STRING,STRING>")
    return posts.withColumn("author", F.coalesce(posts["author"], posts["user"])).drop(
        "user"
    )


def _tsv_dataset(schema: str) -> Dataset:
    return Dataset(schema, partial(read_tsv, schema=schema))


def _csv_dataset(schema: str, header: bool) -> Dataset:
    return Dataset(schema, partial(read_csv, schema=schema, header=header))


def _json_dataset(schema: str, costly: bool = False) -> Dataset:
    return Dataset(schema, partial(read_json, schema=schema), costly)


DATASETS = {
    "access_log": Dataset(schemas.ACCESS_LOG, read_log_lines, costly=True),
    "app_log": Dataset(schemas.APP_LOG, read_app_log, costly=True),
    "crawl": Dataset(schemas.CRAWL, read_arc, costly=True),
    "documents": _json_dataset(schemas.DOCUMENTS, costly=True),
    "flights": _csv_dataset(schemas.FLIGHTS, header=True),
    "id_map": _csv_dataset(schemas.ID_MAP, header=False),
    "lexicon": _tsv_dataset(schemas.LEXICON),
    "ngrams": _tsv_dataset(schemas.NGRAMS),
    "posts": Dataset(schemas.POSTS, _read_posts, costly=True),
    "search_users": _tsv_dataset(schemas.SEARCH_USERS),
    "searches": _tsv_dataset(schemas.SEARCHES),
    "songs": _tsv_dataset(schemas.SONGS),
    "user_events": _json_dataset(schemas.USER_EVENTS),
}

# The join key of each dataset that is used as a lookup table.
LOOKUP_KEYS = {"id_map": "id", "search_users": "user_id"}


def load(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Load a dataset from a file, directory or glob, detecting the format from the file names."""
    dataset = DATASETS[name]
    if name in LOOKUP_KEYS and is_lookup(spark, location):
        return read_lookup(spark, location)
    if is_parquet(spark, location):
        df = spark.read.parquet(location)
    else:
        df = dataset.read_raw(spark.read, location)
    return spread(df, location) if dataset.costly else df


def spread(
    df: DataFrame, location: str, min_bytes: int = _MIN_REPARTITION_BYTES
) -> DataFrame:
    """Repartition ``df`` if its input files would leave at least half the cores idle.

    This happens with a few non-splittable files, such as one large gzip file. Inputs with enough
    files or splits are returned without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    data_files = files.list_data_files(spark, location, num_cores // 2 + 1)
    if (
        2 * len(data_files) > num_cores
        or sum(file.size for file in data_files) < min_bytes
    ):
        return df
    total_splits = sum(_num_splits(spark, file) for file in data_files)
    return df if 2 * total_splits > num_cores else df.repartition(num_cores)


def load_stream(
    spark: SparkSession, name: str, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load a dataset as a streaming DataFrame from the files arriving at ``location``."""
    dataset = DATASETS[name]
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_parquet(spark, location):
        return reader.schema(dataset.schema).parquet(location)
    return dataset.read_raw(reader, location)


def load_lexicon(spark: SparkSession, location: str) -> AnyLexicon:
    """Load a lexicon from a dataset with ``term`` and ``kind`` columns."""
    return as_lexicon(load(spark, "lexicon", location))


def resolve_dataset_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the raw path ``<folder>/<name>`` if it exists, else ``<folder>/<name>.parquet``."""
    raw_path = f"{folder}/{name}"
    return raw_path if files.exists(spark, raw_path) else f"{raw_path}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a dataset by name from a data directory."""
    return load(spark, name, resolve_dataset_path(spark, folder, name))


def load_lexicon_from_folder(spark: SparkSession, folder: str) -> AnyLexicon:
    """Load the lexicon from a data directory."""
    return load_lexicon(spark, resolve_dataset_path(spark, folder, "lexicon"))


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the location or its first data file has a ``.parquet`` extension."""
    paths = [
        location.rstrip("/"),
        *(file.path for file in files.list_data_files(spark, location, 1)),
    ]
    return any(path.endswith(".parquet") for path in paths)


def _num_splits(spark: SparkSession, file: files.DataFile) -> int:
    if file.path.endswith((".gz", ".arc")):
        return 1
    max_splits = math.ceil(file.size / _MIN_SPLIT_BYTES)
    if max_splits > 1 and file.path.endswith(".parquet"):
        return min(max_splits, files.count_row_groups(spark, file.path))
    return max_splits
