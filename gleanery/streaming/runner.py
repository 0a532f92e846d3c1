"""Write streams to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from gleanery.session import session_settings
from gleanery.storage.scratch import temporary_table
from gleanery.storage.store import Table, TableStore

# Keep state that grows with the data on disk in RocksDB, and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Partial aggregation reduces each task's input to one row per period, regardless of volume. A few
# partitions are enough, and each extra one would write more files in every micro-batch.
PERIOD_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def write_stream_to_store(
    store: TableStore,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], Mapping[Table, DataFrame]],
    interval: str | None = None,
    settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
) -> None:
    """Apply ``transform_batch`` to each micro-batch and append the results to the store's tables.

    Without ``interval``, the query stops after processing all available data. With a trigger
    interval such as ``"1 minute"``, it keeps running. Stateful queries emit the rows that each
    micro-batch inserted or updated.

    The checkpoint, including state, is kept inside the store. On restart, Spark replays the
    unfinished micro-batch with the same batch ID, and it is skipped if it was already written.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch computes the state exactly once, even if the batch is skipped. Read it
        # back in the caller's session, because a stateful stream's session has AQE disabled.
        with temporary_table(batch_df, "stream-batch", store.spark) as staged_df:
            if not store.has(batch_name := f"stream {batch_id}"):
                store.append(batch_name, transform_batch(staged_df))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_progress")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session settings when it starts.
    with session_settings(stream.sparkSession, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    table: Table,
    store_path: str,
    interval: str | None = None,
    settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
) -> DataFrame:
    """Upsert a stream of new and updated rows into a table, then return the table's contents."""
    store = TableStore(stream.sparkSession, store_path)
    write_stream_to_store(
        store, stream, lambda batch_df: {table: batch_df}, interval, settings
    )
    return store.read(table)
