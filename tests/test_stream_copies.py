"""Tests for map-side deduplication of streams before the shuffle. All data is synthetic."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from gleanery.streaming.distinct import deduplicate_stream, deduplicate_within_batches
from tests.support import assert_rows_equal, describe_executed_plan


def test_most_hot_key_duplicates_are_dropped_before_state_store(spark, tmp_path):
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS n"
    )
    df.write.parquet(f"{tmp_path}/inbox")
    stream = deduplicate_stream(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
    )
    writer = stream.writeStream.option("checkpointLocation", f"{tmp_path}/progress")
    query = writer.trigger(availableNow=True).start(f"{tmp_path}/out")
    query.awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), df.distinct())
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 20


def test_batch_deduplication_matches_distinct_without_shuffle(spark):
    texts = [None, "", "a", "A", "a "]
    structs = [None, (None, None), (None, (None,)), (0, None), (0, (0,))]
    schema = "text STRING, nested STRUCT<n: BIGINT, inner: STRUCT<n: INT>>"
    df = spark.createDataFrame(list(product(texts, structs)) * 3, schema).coalesce(1)
    deduplicated_df = deduplicate_within_batches(df, df.columns)
    assert_rows_equal(deduplicated_df, df.distinct())
    assert not any(
        "Exchange" in node for node in describe_executed_plan(deduplicated_df)
    )
    assert deduplicate_within_batches(df.limit(0), ["text"]).isEmpty()


def test_deduplication_by_subset_preserves_other_columns(spark):
    # Invalid UTF-8 bytes and the maximum representable timestamp.
    edge_case_exprs = (
        "string(X'FF41') AS text",
        f"timestamp_micros({2**63 - 1}) AS time",
    )
    df = spark.range(0, 6, numPartitions=1).selectExpr(
        "id % 2 AS key", "id", *edge_case_exprs
    )
    actual = deduplicate_within_batches(df, ["key", "text"]).select(
        "id", F.hex("text"), F.unix_micros("time")
    )
    assert_rows_equal(actual, [(0, "FF41", 2**63 - 1), (1, "FF41", 2**63 - 1)])
