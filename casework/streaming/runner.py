"""Run streaming queries that publish each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casework.session import set_if_unset
from casework.sources.exports import stream_export
from casework.sources.files import Folder
from casework.sources.snapshots import Snapshot

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A sink consumes an entire micro-batch and writes it to an unpublished copy of the snapshot.
Sink = Callable[[Snapshot, DataFrame], Snapshot]


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger and batch size settings for a stream.

    ``files_per_batch`` limits the size of a micro-batch, and therefore the work repeated after a
    restart. With an ``interval``, such as '1 minute', the stream polls for new files until it is
    stopped, rather than terminating once it has processed all available input.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, folder: str, table: str) -> DataFrame:
        return stream_export(spark, folder, table, self.files_per_batch)


AVAILABLE_NOW = StreamTrigger()


def upsert_stream(
    store: str | None,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    trigger: StreamTrigger,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``table``, and return that table."""

    def upsert_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        return snapshot.upsert(table, batch_df, key)

    snapshot = Snapshot.open(updates.sparkSession, store)
    return run_stream(snapshot, table, updates, upsert_batch, trigger).read(table)


def run_stream(
    snapshot: Snapshot,
    name: str,
    updates: DataFrame,
    sink: Sink,
    trigger: StreamTrigger,
) -> Snapshot:
    """Write the changed rows of ``updates`` to ``sink``, and return the last published snapshot.

    Each batch id is published atomically with its rows, which makes writes idempotent. If the
    application stops before Spark commits the batch, Spark replays it, and the stored id shows
    that it has already been written.
    """
    spark, progress_key = snapshot.spark, f"{name} stream"
    checkpoint_path = f"{snapshot.store}/_streams/{name}"
    if progress_key in snapshot.marks and not Folder(spark, checkpoint_path).names():
        # Batch ids would restart from zero, and new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"the stream has run on this store, but {checkpoint_path} is missing"
        )
    set_if_unset(spark, _STATE_SETTINGS)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        if batch_id > snapshot.marks.get(progress_key, -1):
            snapshot = (
                sink(snapshot, batch_df).with_mark(progress_key, batch_id).publish()
            )
        else:
            # A replayed batch must still be fully consumed so that its state is committed.
            batch_df.write.format("noop").mode("append").save()

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress_key not in snapshot.marks:
        empty_df = spark.createDataFrame([], updates.schema)
        snapshot = sink(snapshot, empty_df).with_mark(progress_key, -1).publish()
    return snapshot
