"""Follow-up requests without an email address, released once the customer sync provides one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.contacts import normalized_email_or_null
from forecourt.identity.shadows import SYNC_VERSION
from forecourt.operators.frames import union_by_name
from forecourt.operators.sequences import with_running_aggregates
from forecourt.operators.skew import lookup_join, prefilter_by_key_hash
from forecourt.sources import files
from forecourt.sources.batches import BatchTable, KeyedTable
from forecourt.sources.scratch import materialize
from forecourt.sources.webhooks import ARRIVAL_ORDER
from forecourt.streaming.feeds import deduplicate_stream
from forecourt.streaming.follow_ups import extract_test_drives
from forecourt.streaming.runner import start_stream
from forecourt.warehouse.cleaning import distinct_customer_ids

_REQUEST_COLUMNS = ("transaction_id", "customer_id", "received_at", "due_at")
_PENDING_SCHEMA = """
    transaction_id string, customer_id string, received_at timestamp_ntz, due_at timestamp_ntz,
    sync_id bigint, email string, ready_at timestamp_ntz, status string
"""
_ADDRESSES_SCHEMA = (
    "customer_id string, synced_at timestamp_ntz, sync_id bigint, email string"
)


class PendingFollowUps:
    """Track test drives whose customer had no email, with status 'waiting', 'in_time' or 'late'.

    ``table`` is corrected when a sync record arrives out of order. Each request is written to
    ``outbox`` once, in the batch that first resolves its address. This job does not send emails.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        def build_table(name: str, schema: str, key: str) -> KeyedTable:
            return KeyedTable(
                spark, files.join(output_dir, name), schema, ["customer_id", key]
            )

        self.table = build_table(
            "pending_follow_ups", _PENDING_SCHEMA, "transaction_id"
        )
        self._addresses = build_table("synced_addresses", _ADDRESSES_SCHEMA, "sync_id")
        self.outbox = BatchTable(
            spark, files.join(output_dir, "released_follow_ups"), _PENDING_SCHEMA
        )

    def start(
        self,
        deliveries: DataFrame,
        sync: DataFrame,
        dimension: DataFrame,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Start a single query over both feeds, deduplicating test drives and sync records."""
        ids_with_email = materialize(
            distinct_customer_ids(dimension.filter(col("email") != ""))
        )
        sync_records = sync.select(
            "customer_id",
            *SYNC_VERSION,
            normalized_email_or_null("email").alias("email"),
        )
        combined = union_by_name(
            [extract_test_drives(deliveries), sync_records.dropna()]
        )
        deduplicated = deduplicate_stream(
            combined, ["transaction_id", "sync_id"], ARRIVAL_ORDER
        )

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            test_drives = batch_df.filter(col("sync_id").isNull())
            candidate_ids = prefilter_by_key_hash(
                ids_with_email, test_drives, "customer_id"
            )
            without_email = lookup_join(
                test_drives, candidate_ids, "customer_id", "left_anti"
            )
            self._update(
                without_email, batch_df.filter(col("sync_id").isNotNull()), batch_id
            )

        return [start_stream(deduplicated, self.table, store_batch, every)]

    def _update(
        self, test_drives: DataFrame, sync_records: DataFrame, batch_id: int
    ) -> None:
        self._addresses.upsert(sync_records, batch_id)
        existing = materialize(
            self.table.lookup(sync_records, "customer_id", before=batch_id)
        )
        requests = union_by_name([test_drives, existing]).select(*_REQUEST_COLUMNS)
        addresses = self._addresses.lookup(requests, "customer_id", before=batch_id + 1)
        updated = materialize(with_email_address(requests, materialize(addresses)))

        has_address = col("email").isNotNull()
        released = existing.filter(has_address)
        self.outbox.write(
            updated.filter(has_address).join(released, "transaction_id", "anti"),
            batch_id,
        )
        self.table.upsert(updated, batch_id)


def with_email_address(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the customer's latest email as of each request's arrival, or else their earliest."""
    sync_record = when(col("sync_id").isNotNull(), struct(*SYNC_VERSION, "email"))
    timeline = with_running_aggregates(
        union_by_name([requests, addresses]),
        "customer_id",
        [coalesce("synced_at", "received_at"), asc_nulls_last("sync_id")],
        latest={"current": sync_record},
    )
    null_id_requests = requests.filter(col("customer_id").isNull())
    enriched = union_by_name(
        [timeline.filter(col("sync_id").isNull()), null_id_requests]
    )
    earliest_addresses = addresses.groupBy("customer_id").agg(
        F.min(sync_record).alias("first")
    )

    address = coalesce("current", "first")
    ready_at = when(address.isNotNull(), greatest("received_at", address["synced_at"]))
    status = when(address.isNull(), "waiting").when(
        ready_at <= col("due_at"), "in_time"
    )
    return lookup_join(enriched, earliest_addresses, "customer_id", "left").select(
        *_REQUEST_COLUMNS,
        address["sync_id"].alias("sync_id"),
        address["email"].alias("email"),
        ready_at.alias("ready_at"),
        status.otherwise("late").alias("status"),
    )
