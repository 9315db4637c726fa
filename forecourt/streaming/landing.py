"""Continuously ingest a feed's CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.file_ingest import FeedStore
from forecourt.session import defaults
from forecourt.sources.drops import (
    SMALL_FILE_SETTINGS,
    find_empty_files,
    stream_landing_files,
)
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_all,
    start_stream,
)


def load_landed_files(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    output_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> FeedStore:
    """Append each file in ``<landing_dir>/<feed>`` to the feed's typed table exactly once.

    Rejected files and records with extra fields are quarantined. Rerunning with the same
    ``output_dir``, including after an interruption, resumes with the files not yet loaded.
    Spark's file source tracks files by name; if names are reused, use ``FeedStore.load_new``.
    """
    store = FeedStore(spark, output_dir, feed)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.load_batch(
            batch_df.union(store.unloaded(find_empty_files(spark, landing_dir, feed))),
            batch_id,
        )

    with defaults(spark, SMALL_FILE_SETTINGS):
        file_stream = stream_landing_files(spark, landing_dir, feed, trigger.max_files)
        await_all([start_stream(file_stream, store.rows, process_batch, trigger.every)])
    return store
