"""Stream webhook deliveries into a typed event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources import files, webhooks
from forecourt.sources.batches import BatchTable
from forecourt.streaming.feeds import deduplicate_stream
from forecourt.streaming.runner import start_stream

_EVENTS_SCHEMA = """
    event_id string, event_type string, occurred_at timestamp_ntz, transaction_id string,
    customer_id string, amount decimal(18,2), delivery_id bigint, received_at timestamp_ntz
"""
_QUARANTINE_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, payload string, reason string"
)


class EventLog:
    """Store the first valid delivery of each event and quarantine invalid deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, files.join(folder, "events"), _EVENTS_SCHEMA)
        self.quarantine = BatchTable(
            spark, files.join(folder, "invalid_deliveries"), _QUARANTINE_SCHEMA
        )

    def start(
        self, deliveries: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start two streams, so that invalid payloads never enter the deduplication state."""
        valid = webhooks.valid_events(deliveries)
        events = deduplicate_stream(valid, ["event_id"], webhooks.ARRIVAL_ORDER)
        invalid = webhooks.parse_deliveries(deliveries).filter(
            col("reason").isNotNull()
        )
        return [
            start_stream(events, self.table, self.table.write, every),
            start_stream(invalid, self.quarantine, self.quarantine.write, every),
        ]
