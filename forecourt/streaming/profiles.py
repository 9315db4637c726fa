"""Per-customer tables updated from the interaction stream.

Both jobs aggregate before joining. The state store then holds one small row per id, hot keys are
partially aggregated within each task, and only changed customers are joined to the customer master.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.contacts import normalize_email
from forecourt.functions.times import instant
from forecourt.identity.shadows import latest_official_record
from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import prefilter_by_key_hash
from forecourt.rules import AS_OF
from forecourt.sources import files
from forecourt.sources.batches import KeyedTable
from forecourt.sources.scratch import materialize
from forecourt.streaming.runner import start_stream
from forecourt.warehouse.cleaning import distinct_customer_ids
from forecourt.warehouse.features import engagement_columns, interaction_aggregates

_ENGAGEMENT_SCHEMA = """
    customer_id string, last_interaction_at timestamp_ntz, recency_days bigint,
    interaction_count_90d bigint, campaign_response_rate double
"""
_SHADOW_PROFILES_SCHEMA = """
    customer_id string, status string, interaction_count bigint, first_seen timestamp_ntz,
    last_seen timestamp_ntz, sync_id bigint, email string, state string, segment string
"""


class EngagementFeatures:
    """Maintain the recency, recent activity and campaign response churn features per customer."""

    def __init__(self, spark: SparkSession, output_dir: str, as_of: datetime = AS_OF):
        path = files.join(output_dir, "engagement_features")
        self.table = KeyedTable(spark, path, _ENGAGEMENT_SCHEMA, ["customer_id"])
        self._as_of = as_of

    def start(
        self, interactions: DataFrame, dimension: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query, keeping only customers in ``dimension``."""
        as_of = instant(self._as_of)
        known_ids = materialize(distinct_customer_ids(dimension))
        totals = interactions.groupBy("customer_id").agg(*interaction_aggregates(as_of))

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            candidate_ids = prefilter_by_key_hash(known_ids, batch_df, "customer_id")
            customers = batch_df.join(candidate_ids, "customer_id", "left_semi")
            self.table.upsert(
                customers.withColumns(engagement_columns(as_of)), batch_id
            )

        return [start_stream(totals, self.table, store_batch, every)]


class ShadowProfiles:
    """Create a placeholder at an unknown id's first interaction and merge its official record."""

    def __init__(self, spark: SparkSession, output_dir: str):
        path = files.join(output_dir, "shadow_profiles")
        self.table = KeyedTable(spark, path, _SHADOW_PROFILES_SCHEMA, ["customer_id"])

    def start(
        self,
        interactions: DataFrame,
        sync: DataFrame,
        customers: DataFrame,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Start a single query over both feeds. Early sync records are kept in the state store."""
        known_ids = materialize(distinct_customer_ids(customers))
        identified = interactions.filter(col("customer_id").isNotNull())
        sync_records = sync.withColumn("email", normalize_email("email"))
        profiles = (
            union_by_name(
                [identified.select("customer_id", "interaction_date"), sync_records]
            )
            .groupBy("customer_id")
            .agg(
                count_if(col("sync_id").isNull()).alias("interaction_count"),
                F.min("interaction_date").alias("first_seen"),
                F.max("interaction_date").alias("last_seen"),
                latest_official_record("email", "state", "segment").alias("record"),
            )
            .filter(col("interaction_count") > 0)
            .select("*", "record.*")
            .withColumn(
                "status", when(col("record").isNull(), "shadow").otherwise("merged")
            )
            .drop("record")
        )

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            candidate_ids = prefilter_by_key_hash(known_ids, batch_df, "customer_id")
            self.table.upsert(
                batch_df.join(candidate_ids, "customer_id", "left_anti"), batch_id
            )

        return [start_stream(profiles, self.table, store_batch, every)]
