"""Validate branch CSV files and load them into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt.operators.actions import run_concurrently, persisted
from forecourt.operators.frames import union_by_name
from forecourt.session import defaults
from forecourt.sources import drops, files
from forecourt.sources.batches import BatchTable
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import table_path, write_parquet

_ARCHIVE_SCHEMA = """
    file_id bigint, feed string, content string, digest string,
    header array<string>, missing_columns string, status string
"""
_QUARANTINE_SCHEMA = "file_id bigint, reason string, text string"
_RECORD_COUNT_COLUMNS = ("record_count", "short_records", "long_records")


def validate_files(input_files: DataFrame, output_dir: str) -> DataFrame:
    """Validate each file and quarantine those that cannot be loaded, with the rejection reason.

    Returns one row per file: its status, missing columns, record counts and ``resend_of``.
    """
    validated = drops.with_validation_status(input_files)
    rejected = validated.filter(col("status") != drops.ACCEPTED).select(
        *input_files.columns, drops.rejection_reason().alias("reason")
    )
    report_cols = [
        "file_id",
        "feed",
        "status",
        "missing_columns",
        *_RECORD_COUNT_COLUMNS,
    ]
    file_stats, _ = run_concurrently(
        input_files.sparkSession,
        lambda: materialize(
            drops.with_record_counts(validated).select(*report_cols, "digest")
        ),
        lambda: write_parquet(rejected, table_path(output_dir, "quarantined_files")),
    )
    return drops.with_resend_of(file_stats).select(*report_cols, "resend_of")


class FeedStore:
    """The typed table, quarantine table and source file archive for one feed.

    The many small source files are read once into the archive and parsed from there. The typed
    rows are written last and commit the batch; until then, its files do not count as loaded.
    """

    def __init__(self, spark: SparkSession, base_dir: str, feed: str):
        self._feed = feed
        self.archive = BatchTable(
            spark, files.join(base_dir, feed, "files"), _ARCHIVE_SCHEMA
        )
        self.quarantine = BatchTable(
            spark, files.join(base_dir, feed, "quarantine"), _QUARANTINE_SCHEMA
        )
        self.rows = BatchTable(
            spark, files.join(base_dir, feed, "rows"), drops.typed_schema(feed)
        )

    def load_new(self, input_files: DataFrame, *, skip_resent: bool = False) -> None:
        """Load the files that have not been loaded yet."""
        with defaults(input_files.sparkSession, drops.SMALL_FILE_SETTINGS):
            self.load_batch(
                self.unloaded(input_files),
                self.rows.next_batch(),
                skip_resent=skip_resent,
            )

    def unloaded(self, input_files: DataFrame) -> DataFrame:
        """Return files with a new ``file_id``, or with new content for an existing one."""
        hashed = input_files.withColumn("digest", drops.content_digest())
        new_files = hashed.join(self._loaded(), ["file_id", "digest"], "left_anti")
        return new_files.select(*input_files.columns)

    def load_batch(
        self, input_files: DataFrame, batch_id: int, *, skip_resent: bool = False
    ) -> None:
        """Load files as the given batch, quarantining bad files and records with surplus fields.

        With ``skip_resent``, a file is not parsed if an earlier batch, or a file with a smaller
        id in this one, had the same content.
        """
        self.archive.write(drops.with_validation_status(input_files), batch_id)
        validated = self.archive.read([batch_id])
        accepted = validated.filter(col("status") == drops.ACCEPTED)
        if skip_resent:
            deduplicated = accepted.groupBy("digest").agg(
                F.min("file_id").alias("file_id")
            )
            new_files = deduplicated.join(self._loaded(), "digest", "left_anti")
            accepted = accepted.join(new_files, "file_id", "left_semi")

        bad_files = validated.filter(col("status") != drops.ACCEPTED).select(
            "file_id",
            drops.rejection_reason().alias("reason"),
            col("content").alias("text"),
        )
        surplus = col("surplus_record")
        with persisted(drops.parse_records(accepted, self._feed)) as records:
            bad_records = records.filter(surplus.isNotNull()).select(
                "file_id", lit("surplus fields").alias("reason"), surplus.alias("text")
            )
            self.quarantine.write(union_by_name([bad_files, bad_records]), batch_id)
            self.rows.write(records.filter(surplus.isNull()), batch_id)

    def _loaded(self) -> DataFrame:
        return self.archive.read(self.rows.batches())
