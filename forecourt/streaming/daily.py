"""Daily metrics computed incrementally from the interaction stream.

Each micro-batch is aggregated with the batch operators, which spread skewed accounts across all tasks.
Its counts are then added to the stored totals for the same days. The output table is the only state.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, some
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions import events
from forecourt.functions.times import to_calendar_date, minute_interval
from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import lookup_join, prefilter_by_key_hash
from forecourt.sources import files
from forecourt.sources.batches import KeyedTable
from forecourt.sources.scratch import materialize
from forecourt.streaming.runner import start_stream
from forecourt.warehouse.campaigns import active_periods
from forecourt.warehouse.cleaning import distinct_customer_ids

log = logging.getLogger(__name__)

ORPHAN_ALERT_PERCENT = 15
LATE_AFTER_MINUTES = 120

_RESPONSE_SCHEMA = """
    channel string, event_day date, contacts bigint, positive_responses bigint, response_rate double
"""
_QUALITY_SCHEMA = """
    load_day date, row_count bigint, orphan_count bigint, missing_customer_ids bigint,
    undated bigint, negative_durations bigint, late_rows bigint, alert boolean
"""


class CampaignResponse:
    """Track active campaign response rates per channel and day. Late rows update their event day."""

    def __init__(self, spark: SparkSession, folder: str):
        path = files.join(folder, "campaign_response")
        self.table = KeyedTable(spark, path, _RESPONSE_SCHEMA, ["channel", "event_day"])

    def start(
        self,
        interactions: DataFrame,
        customer_dim: DataFrame,
        campaigns: DataFrame,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the stream. An interaction counts once for each channel its campaign is on."""
        customer_ids = materialize(distinct_customer_ids(customer_dim))
        periods = active_periods(campaigns, ["campaign_id", "channel"])
        contacts = interactions.filter(events.is_campaign_contact()).select(
            "customer_id", "campaign_id", "interaction_date", "outcome"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            candidates = prefilter_by_key_hash(customer_ids, batch_df, "customer_id")
            matched = lookup_join(
                batch_df, candidates, "customer_id", "left_semi", null_safe=True
            )
            counts = (
                lookup_join(matched, periods, "campaign_id")
                .filter(events.in_campaign_period())
                .groupBy(
                    "channel", to_calendar_date("interaction_date").alias("event_day")
                )
                .agg(
                    count("*").alias("contacts"),
                    count_if(events.is_interested()).alias("positive_responses"),
                )
            )
            totals = _add_counts(
                self.table.read(before=batch_id), counts, self.table.key
            )
            response_rate = col("positive_responses") / col("contacts")
            self.table.upsert(
                totals.withColumn("response_rate", response_rate), batch_id
            )

        return [start_stream(contacts, self.table, process_batch, every)]


class QualityMonitor:
    """Count orphaned, invalid and late rows per load day, and alert on a high orphan rate."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alert_percent: int = ORPHAN_ALERT_PERCENT,
    ):
        self.table = KeyedTable(
            spark, files.join(folder, "daily_quality"), _QUALITY_SCHEMA, ["load_day"]
        )
        self._alert_percent = alert_percent

    def start(
        self, interactions: DataFrame, customers: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the stream. Orphans are detected by a null-safe join to the raw customer master."""
        customer_ids = materialize(distinct_customer_ids(customers)).withColumn(
            "known", lit(True)
        )
        event_time = col("interaction_date")
        quality_checks = {
            "missing_customer_ids": col("customer_id").isNull(),
            "undated": event_time.isNull(),
            "negative_durations": col("duration_seconds") < 0,
            "late_rows": col("loaded_at")
            > event_time + minute_interval(LATE_AFTER_MINUTES),
        }
        flagged = interactions.withColumns(quality_checks).select(
            "customer_id", "loaded_at", *quality_checks
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            candidates = prefilter_by_key_hash(customer_ids, batch_df, "customer_id")
            counts = (
                lookup_join(batch_df, candidates, "customer_id", "left", null_safe=True)
                .groupBy(to_calendar_date("loaded_at").alias("load_day"))
                .agg(
                    count("*").alias("row_count"),
                    count_if(col("known").isNull()).alias("orphan_count"),
                    *(count_if(check).alias(check) for check in quality_checks),
                )
            )
            totals = _add_counts(
                self.table.read(before=batch_id), counts, self.table.key
            )
            exceeds_threshold = (
                col("orphan_count") * 100 > col("row_count") * self._alert_percent
            )
            self.table.upsert(totals.withColumn("alert", exceeds_threshold), batch_id)
            self._raise_alert(batch_id)

        return [start_stream(flagged, self.table, process_batch, every)]

    def _raise_alert(self, batch_id: int) -> None:
        alerts = self.table.changed_rows(batch_id).filter("alert")
        alert_count, latest_day = alerts.agg(count("*"), F.max("load_day")).first()
        if alert_count:
            log.warning(
                "over %d%% of interactions lack a customer on %d load day(s), most recently %s",
                self._alert_percent,
                alert_count,
                latest_day,
            )


def _add_counts(
    existing: DataFrame, counts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``counts``. ``existing`` has only a few rows per day."""
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in key_cols)
    combined = union_by_name([existing, counts.withColumn("changed", lit(True))])
    return (
        combined.groupBy(*key_cols)
        .agg(*sums, some("changed").alias("changed"))
        .filter("changed")
    )
