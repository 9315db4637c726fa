"""Entry points that compute the star schema and its reports from a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.rules import AS_OF
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import RawTables
from forecourt.warehouse import cleaning, evidence, features, reports
from forecourt.warehouse.cleaning import build_dimension, registrations


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, keeping the earliest record per normalised email."""
    return build_dimension(RawTables(spark, data_dir).customers)


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions of deduplicated customers, with negative durations set to null."""
    raw = RawTables(spark, data_dir)
    return cleaning.clean_interactions(raw.interactions, registrations(raw.customers))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions of deduplicated customers, with zero-amount purchases flagged."""
    raw = RawTables(spark, data_dir)
    return cleaning.clean_transactions(raw.transactions, registrations(raw.customers))


def churn_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute recency, frequency, revenue, response and service features for every customer."""
    raw = RawTables(spark, data_dir)
    dimension = registrations(raw.customers)
    return features.churn_features(dimension, raw.interactions, raw.transactions, as_of)


def service_after_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a service visit within a year of their first purchase."""
    raw = RawTables(spark, data_dir)
    return reports.service_after_purchase(
        registrations(raw.customers), raw.transactions
    )


def channel_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate per campaign channel, within each campaign's period."""
    raw = RawTables(spark, data_dir)
    return reports.channel_response(
        registrations(raw.customers), raw.interactions, raw.campaigns
    )


def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return customers with no interaction for more than 180 days, longest inactive first."""
    raw = RawTables(spark, data_dir)
    return reports.inactive_customers(
        build_dimension(raw.customers), raw.interactions, as_of
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend in each state, including ties."""
    raw = RawTables(spark, data_dir)
    return reports.top_customers(build_dimension(raw.customers), raw.transactions)


def audit_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the audit metrics: conversions, inactivity, best channel and top spender."""
    raw = RawTables(spark, data_dir)
    dimension = build_dimension(raw.customers)
    return evidence.audit_evidence(dimension, raw.interactions, raw.transactions, as_of)


def interaction_channel_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the interaction channels used for campaign contacts by response rate."""
    raw = RawTables(spark, data_dir)
    return evidence.channel_ranking(registrations(raw.customers), raw.interactions)


def report_cross_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each standard report's key metric with the audit's independently computed value."""
    raw = RawTables(spark, data_dir)
    dimension = build_dimension(raw.customers)
    dimension = materialize(dimension.select("customer_id", "state", "segment"))
    return evidence.cross_check(
        dimension, raw.interactions, raw.transactions, raw.campaigns, as_of
    )
