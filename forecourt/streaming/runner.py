"""Run streaming queries that write each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.session import defaults
from forecourt.sources import files
from forecourt.sources.batches import BatchTable, KeyedTable
from forecourt.sources.scratch import scratch_scope

_STREAM_SETTINGS = {
    # These queries never evict keys, so keep state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """The trigger interval and maximum number of files per trigger."""

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    stream: DataFrame,
    table: BatchTable | KeyedTable,
    store_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``store_batch(batch_df, batch_id)`` for each micro-batch.

    The callback's last write must be to ``table``. If ``every`` is a trigger interval such as
    '30 seconds', the query runs until stopped; otherwise it ends once all available data is
    processed. The checkpoint is stored in the table's directory to keep the two consistent. After a
    restart, Spark replays the last batch with the same id, and it is written only if missing from
    the table. Scratch space is released after each batch.
    """
    spark = stream.sparkSession
    checkpoint = files.join(table.path, "_checkpoint")
    if table.next_batch() > 0 and not files.exists(spark, checkpoint):
        raise ValueError(
            f"{table.path} has batches but no checkpoint; use a new output folder."
        )

    def store_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits state only when the rows are consumed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(spark):
                store_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(store_batch_once)
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts.
    with defaults(spark, _STREAM_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
