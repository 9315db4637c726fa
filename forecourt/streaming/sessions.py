"""Sessionize each customer's interactions across channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode_outer,
    some,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.events import is_interested
from forecourt.functions.times import minute_bucket, minute_interval
from forecourt.operators.intervals import earliest_date_with_margin, merge_intervals
from forecourt.operators.skew import find_hot_keys, null_safe_isin
from forecourt.sources import files
from forecourt.sources.batches import KeyedTable
from forecourt.sources.scratch import materialize
from forecourt.streaming.runner import start_stream

SESSION_GAP_MINUTES = 30

_SESSIONS_SCHEMA = """
    customer_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    interactions bigint, channels bigint, any_interested boolean, channel_names array<string>
"""


class ContactSessions:
    """Maintain one row per session: a customer's interactions at most ``gap_minutes`` apart.

    Spark's ``session_window`` requires a watermark, which drops late rows, and sends all of a
    customer's rows to one task. Instead, hot keys are pre-aggregated into time buckets as long as
    the gap. A bucket cannot span two sessions, and the default gap leaves at most 48 rows per key,
    day and channel. Each batch is then merged with nearby stored sessions, so a late row can merge
    two existing sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap_minutes: int = SESSION_GAP_MINUTES,
    ):
        path = files.join(output_dir, "contact_sessions")
        keys = ["customer_id", "session_start", "session_end"]
        self.table = KeyedTable(
            spark, path, _SESSIONS_SCHEMA, keys, by_day_of="session_end"
        )
        self._gap_minutes = gap_minutes

    def start(
        self, interactions: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query, dropping rows with a null customer id or interaction date."""
        contacts = interactions.select(
            "customer_id", "interaction_date", "channel", "outcome"
        )
        valid_contacts = contacts.dropna(subset=["customer_id", "interaction_date"])
        return [start_stream(valid_contacts, self.table, self._store_batch, every)]

    def _store_batch(self, contacts: DataFrame, batch_id: int) -> None:
        existing_sessions = self._sessions_within_reach(contacts, batch_id)
        sessions = merge_intervals(
            self._pieces(contacts).unionByName(_explode_channels(existing_sessions)),
            ["customer_id"],
            "session_start",
            "session_end",
            *_session_aggregates(),
            sort_array(collect_set("channel")).alias("channel_names"),
            gap=minute_interval(self._gap_minutes),
        )
        sessions = sessions.withColumn("channels", array_size("channel_names"))
        self.table.upsert(sessions, batch_id, remove=existing_sessions)

    def _pieces(self, contacts: DataFrame) -> DataFrame:
        """Build one partial session per contact, or per time bucket and channel for hot keys."""
        partial_sessions = contacts.select(
            "customer_id",
            "channel",
            col("interaction_date").alias("session_start"),
            col("interaction_date").alias("session_end"),
            lit(1).alias("interactions"),
            coalesce(is_interested(), lit(False)).alias("any_interested"),
        )
        is_hot_key = null_safe_isin(
            "customer_id", find_hot_keys(contacts, "customer_id")
        )
        time_bucket = minute_bucket("session_start", self._gap_minutes).alias("slot")
        bucketed_sessions = (
            partial_sessions.filter(is_hot_key)
            .groupBy("customer_id", "channel", time_bucket)
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *_session_aggregates(),
            )
        )
        return partial_sessions.filter(~is_hot_key).unionByName(
            bucketed_sessions.drop("slot")
        )

    def _sessions_within_reach(self, contacts: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.table.read(before=batch_id)
        gap = minute_interval(self._gap_minutes)
        min_date = earliest_date_with_margin(contacts, "interaction_date", gap)
        time_bounds = contacts.groupBy("customer_id").agg(
            (F.min("interaction_date") - gap).alias("earliest"),
            (F.max("interaction_date") + gap).alias("latest"),
        )
        return materialize(
            self.table.lookup(time_bounds, "customer_id", batch_id, min_date)
            .join(time_bounds, "customer_id")
            .filter(col("session_end") >= col("earliest"))
            .filter(col("session_start") <= col("latest"))
            .drop("earliest", "latest")
        )


def _session_aggregates() -> list[Column]:
    return [
        F.sum("interactions").alias("interactions"),
        some("any_interested").alias("any_interested"),
    ]


def _explode_channels(sessions: DataFrame) -> DataFrame:
    """Explode sessions by channel, keeping the count on the first row to avoid double counting."""
    exploded = sessions.select(
        "*", posexplode_outer("channel_names").alias("place", "channel")
    )
    interaction_count = when(col("place") > 0, 0).otherwise(col("interactions"))
    return exploded.withColumn("interactions", interaction_count).drop(
        "place", "channels", "channel_names"
    )
