"""Customer analytics queries, each computed from a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.analytics import (
    attribution,
    audiences,
    campaigns,
    retention,
    sales,
    timeline,
    workshop,
)
from forecourt.functions.times import month_start
from forecourt.rules import AS_OF
from forecourt.sources.csv import write_csv
from forecourt.sources.schemas import with_optional_columns
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.tables import RawTables, table_path, write_parquet
from forecourt.warehouse.cleaning import build_dimension, registrations


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the monthly retention rate of each signup cohort."""
    raw = RawTables(spark, data_dir)
    return retention.cohort_retention(
        registrations(raw.customers), raw.interactions, as_of
    )


def inactivity_spells(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find inactivity periods longer than 180 days and the contact that ended each, if any."""
    raw = RawTables(spark, data_dir)
    return retention.inactivity_spells(
        registrations(raw.customers), raw.interactions, as_of
    )


def rolling_active_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count seen, active and inactive customers per day over the year leading up to ``as_of``."""
    raw = RawTables(spark, data_dir)
    first_day = month_start(as_of, months_back=12).date()
    last_day = as_of.date()
    dimension = registrations(raw.customers)
    return retention.compute_rolling_activity(
        dimension, raw.interactions, first_day, last_day
    )


def winback_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export inactive past buyers as one CSV table per contact channel, highest revenue first."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    dimension = build_dimension(raw.customers)
    audience = write_parquet(
        retention.winback_audience(
            dimension, raw.interactions, raw.transactions, as_of
        ),
        table_path(folder, "winback_audience"),
    )
    for channel in retention.CONTACT_CHANNELS:
        export = audience.filter(col("contact_channel") == channel).orderBy(
            "priority", "address"
        )
        write_csv(export, table_path(folder, f"winback_{channel}", "csv"))
    return audience


def service_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute service interval statistics and flag customers past their own mean interval."""
    raw = RawTables(spark, data_dir)
    return workshop.compute_service_cadence(
        registrations(raw.customers), raw.transactions, as_of
    )


def service_return_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the distribution of time from first purchase to first service per segment."""
    raw = RawTables(spark, data_dir)
    return workshop.estimate_service_return_curve(
        build_dimension(raw.customers), raw.transactions, as_of
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    raw = RawTables(spark, data_dir)
    return sales.rfm_scores(registrations(raw.customers), raw.transactions, as_of)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and buyers by state, segment and month, with all subtotals."""
    raw = RawTables(spark, data_dir)
    return sales.build_revenue_cube(build_dimension(raw.customers), raw.transactions)


def drive_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day test drive conversion rate and median days to purchase per month."""
    raw = RawTables(spark, data_dir)
    return sales.drive_conversion(registrations(raw.customers), raw.transactions)


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment at each funnel stage: interest, test drive, purchase, service."""
    raw = RawTables(spark, data_dir)
    return sales.build_lead_funnel(
        build_dimension(raw.customers), raw.interactions, raw.transactions
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's interactions and transactions, with gaps and running revenue."""
    raw = RawTables(spark, data_dir)
    dimension = registrations(raw.customers)
    transactions = with_optional_columns(raw.transactions, "raw_transactions")
    return timeline.customer_timeline(dimension, raw.interactions, transactions)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contacts, reach, responses and duration per campaign, even those with no contacts."""
    raw = RawTables(spark, data_dir)
    dimension = registrations(raw.customers)
    return campaigns.compute_campaign_performance(
        dimension, raw.interactions, raw.campaigns
    )


def contact_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven-day window with the most campaign contacts for each customer."""
    raw = RawTables(spark, data_dir)
    return campaigns.compute_peak_contact_frequency(
        registrations(raw.customers), raw.interactions
    )


def contacts_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's contacts with customers who had already opted out."""
    raw = RawTables(spark, data_dir)
    return campaigns.count_contacts_after_opt_out(
        registrations(raw.customers), raw.interactions
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per campaign using last-touch attribution with a 90-day lookback."""
    raw = RawTables(spark, data_dir)
    return attribution.attribute_last_touch(
        registrations(raw.customers), raw.interactions, raw.transactions
    )


def channel_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first purchases to channels using Markov chain removal effects."""
    raw = RawTables(spark, data_dir)
    dimension = registrations(raw.customers)
    transitions = attribution.count_channel_transitions(
        dimension, raw.interactions, raw.transactions
    )
    return attribution.compute_removal_effects(transitions)


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL summaries and use them to estimate monthly and cumulative reach per channel."""
    raw = RawTables(spark, data_dir)
    summaries = audiences.reach_summaries(
        registrations(raw.customers), raw.interactions
    )
    path = table_path(resolve_output_folder(spark, output_dir), "reach_summaries")
    return audiences.monthly_reach(write_parquet(summaries, path))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of campaigns."""
    raw = RawTables(spark, data_dir)
    return audiences.estimate_audience_overlap(
        registrations(raw.customers), raw.interactions, raw.campaigns
    )
