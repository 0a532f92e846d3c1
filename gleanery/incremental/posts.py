"""Maintain one current row per post as posts are redelivered with updated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.ranking import first_per_group
from gleanery.sources import schemas
from gleanery.sources.datasets import load
from gleanery.sources.text_files import as_struct
from gleanery.storage.store import Table, TableStore


def newest_copies(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id, keeping the version with the highest retweet count.

    Ties are broken by content only, so the result does not depend on arrival order.
    """
    posts = posts.drop("batch")
    hash_cols = (
        F.map_entries(name) if "map<" in dtype else name for name, dtype in posts.dtypes
    )
    content_hash = F.xxhash64(*hash_cols)
    order_by = [
        F.desc("retweet_count"),
        F.desc("text"),
        F.desc("created_at"),
        content_hash,
    ]
    return first_per_group(posts, ["id_str"], order_by)


CURRENT_POSTS = Table("posts", schemas.POSTS, resolve=newest_copies)


def upsert_posts(store: TableStore, batch: str, posts: DataFrame) -> None:
    """Insert new posts and update existing ones. An older version never replaces a newer one."""
    valid_posts = posts.filter(F.col("id_str").isNotNull()).to(as_struct(schemas.POSTS))
    store.append(batch, {CURRENT_POSTS: newest_copies(valid_posts)})


def run_post_upsert(
    spark: SparkSession, input_path: str, store_path: str, batch_name: str
) -> DataFrame:
    """Upsert a batch of incoming posts into the stored table of current posts."""
    store = TableStore(spark, store_path)
    upsert_posts(store, batch_name, load(spark, "posts", input_path))
    return store.read(CURRENT_POSTS)
