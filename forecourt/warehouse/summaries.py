"""Per-customer aggregates that support the whole audit with one scan of each fact table."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from forecourt.functions import events
from forecourt.functions.times import day_bucket
from forecourt.operators.actions import run_concurrently
from forecourt.operators.skew import fits_broadcast
from forecourt.rules import FIRST_SERVICE_DAYS
from forecourt.sources.scratch import materialize


class FactSummaries(NamedTuple):
    """The results of ``contact_summary`` and ``sales_summary``."""

    contacts: DataFrame
    sales: DataFrame


def summarize_facts(interactions: DataFrame, transactions: DataFrame) -> FactSummaries:
    """Build and materialize both summaries so that all metrics share one scan of each table.

    Materialization is skipped if both tables are small enough to broadcast, as rescanning is faster.
    """
    summaries = FactSummaries(
        contact_summary(interactions), sales_summary(transactions)
    )
    if fits_broadcast(interactions) and fits_broadcast(transactions):
        return summaries
    jobs = (partial(materialize, summary) for summary in summaries)
    return FactSummaries(*run_concurrently(interactions.sparkSession, *jobs))


def contact_summary(interactions: DataFrame) -> DataFrame:
    """Aggregate interactions by customer and channel."""
    is_response = events.is_campaign_contact() & events.is_interested()
    return interactions.groupBy("customer_id", "channel").agg(
        count("*").alias("fact_rows"),
        count_if(col("duration_seconds") < 0).alias("negative_durations"),
        F.max("interaction_date").alias("last_interaction_at"),
        count("campaign_id").alias("linked_interactions"),
        count_if(is_response).alias("positive_responses"),
    )


def sales_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by customer and time bucket of ``FIRST_SERVICE_DAYS`` days."""
    transaction_date = col("transaction_date")
    time_bucket = day_bucket(transaction_date, FIRST_SERVICE_DAYS).alias("stretch")
    return transactions.groupBy("customer_id", time_bucket).agg(
        count("*").alias("fact_rows"),
        count_if(events.is_purchase()).alias("purchases"),
        F.sum(events.revenue()).alias("revenue"),
        F.sum(when(events.is_purchase(), col("amount"))).alias("net_amount"),
        F.min(when(events.is_purchase(), transaction_date)).alias("first_purchase"),
        F.min(when(events.is_service(), transaction_date)).alias("first_service"),
        F.max(when(events.is_service(), transaction_date)).alias("last_service"),
    )
