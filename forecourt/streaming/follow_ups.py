"""Queue and monitor the follow-up email due within two hours of each test drive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.times import elapsed_seconds, minute_interval
from forecourt.operators.intervals import earliest_date_with_margin
from forecourt.operators.skew import lookup_join, prefilter_by_key_hash
from forecourt.rules import FOLLOW_UP_MINUTES, TEST_DRIVE
from forecourt.sources import files
from forecourt.sources.batches import BatchTable, KeyedTable
from forecourt.sources.scratch import materialize
from forecourt.sources.webhooks import ARRIVAL_ORDER, EMAIL_SENT, valid_events
from forecourt.streaming.feeds import deduplicate_stream
from forecourt.streaming.runner import start_stream
from forecourt.warehouse.cleaning import one_row_per_id

_REQUESTS_SCHEMA = """
    transaction_id string, customer_id string, email string, test_drive_at timestamp_ntz,
    due_at timestamp_ntz, received_at timestamp_ntz, already_late boolean
"""
_DEADLINE_RESULTS_SCHEMA = """
    transaction_id string, test_drive_at timestamp_ntz, emailed_at timestamp_ntz,
    wait_seconds bigint, deadline_met boolean
"""
_EMAILS_SCHEMA = "transaction_id string, sent_at timestamp_ntz"


class FollowUpOutbox:
    """Append one email request per test drive, in the batch where the drive first appears.

    This job does not send emails: a separate mailer consumes the outbox batches in order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, files.join(folder, "follow_up_outbox"), _REQUESTS_SCHEMA
        )

    def start(
        self, deliveries: DataFrame, customer_dim: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the stream. Test drives are included even if the customer has no known email."""
        addresses = materialize(
            one_row_per_id(customer_dim.filter(col("email") != ""), "email")
        )
        drives = deduplicate_stream(
            extract_test_drives(deliveries), ["transaction_id"], ARRIVAL_ORDER
        )
        requests = drives.withColumn("already_late", col("received_at") > col("due_at"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            candidates = prefilter_by_key_hash(addresses, batch_df, "customer_id")
            self.table.write(
                lookup_join(batch_df, candidates, "customer_id", "left"), batch_id
            )

        return [start_stream(requests, self.table, process_batch, every)]


class DeadlineMonitor:
    """Track whether each test drive's email met its deadline, updating results as emails arrive.

    A drive is evaluated on arrival and marked as not met if no email is known yet. Email events are
    also stored, because they can arrive before the matching test drive event.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def build_daily_table(name: str, schema: str, timestamp_col: str) -> KeyedTable:
            key_cols = ["transaction_id", timestamp_col]
            return KeyedTable(
                spark,
                files.join(folder, name),
                schema,
                key_cols,
                by_day_of=timestamp_col,
            )

        self.table = build_daily_table(
            "follow_up_verdicts", _DEADLINE_RESULTS_SCHEMA, "test_drive_at"
        )
        self._emails = build_daily_table("sent_emails", _EMAILS_SCHEMA, "sent_at")

    def start(
        self, deliveries: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the stream, keeping only the first event for each test drive and each email."""
        events = (
            valid_events(deliveries)
            .filter(col("event_type").isin(TEST_DRIVE, EMAIL_SENT))
            .withColumn(
                "sent_at", when(col("event_type") == EMAIL_SENT, col("occurred_at"))
            )
            .select("transaction_id", "sent_at", "occurred_at", *ARRIVAL_ORDER)
        )
        new_events = deduplicate_stream(
            events, ["transaction_id", "sent_at"], ARRIVAL_ORDER
        )
        return [
            start_stream(
                new_events.drop(*ARRIVAL_ORDER), self.table, self._store_batch, every
            )
        ]

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_email = col("sent_at").isNotNull()
        join_key = "transaction_id"
        batch_df = materialize(batch_df)
        new_emails = batch_df.filter(is_email)
        self._emails.upsert(new_emails, batch_id)

        # Drives before this date cannot be affected, and matching emails never precede their drive.
        min_date = earliest_date_with_margin(
            batch_df, "occurred_at", minute_interval(FOLLOW_UP_MINUTES)
        )
        affected = self.table.lookup(new_emails, join_key, batch_id, min_date).select(
            join_key, "test_drive_at"
        )
        drives = materialize(
            affected.union(batch_df.filter(~is_email).select(join_key, "occurred_at"))
        )
        emails = self._emails.lookup(drives, join_key, batch_id + 1, min_date)
        self.table.upsert(evaluate_deadlines(drives, emails), batch_id)


def extract_test_drives(deliveries: DataFrame) -> DataFrame:
    """Return all valid test drive events with their follow-up email deadlines."""
    return (
        valid_events(deliveries)
        .filter(col("event_type") == TEST_DRIVE)
        .withColumnRenamed("occurred_at", "test_drive_at")
        .select("transaction_id", "customer_id", "test_drive_at", *ARRIVAL_ORDER)
        .withColumn("due_at", col("test_drive_at") + minute_interval(FOLLOW_UP_MINUTES))
    )


def evaluate_deadlines(drives: DataFrame, emails: DataFrame) -> DataFrame:
    """Match each test drive to its earliest email sent between the drive and the deadline."""
    drive_time = col("test_drive_at")
    on_time_emails = (
        lookup_join(emails, drives, "transaction_id")
        .filter(
            col("sent_at").between(
                drive_time, drive_time + minute_interval(FOLLOW_UP_MINUTES)
            )
        )
        .groupBy("transaction_id")
        .agg(F.min("sent_at").alias("emailed_at"))
    )
    return drives.join(on_time_emails, "transaction_id", "left").withColumns(
        {
            "wait_seconds": elapsed_seconds(drive_time, "emailed_at").cast("long"),
            "deadline_met": col("emailed_at").isNotNull(),
        }
    )
