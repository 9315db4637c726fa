"""Detect records that pass cleaning but are inconsistent or unusable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    length,
    lit,
    struct,
    when,
)

from forecourt.functions import events
from forecourt.functions.contacts import extract_phone_digits
from forecourt.functions.times import elapsed_days
from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import lookup_join
from forecourt.rules import PHONE_DIGITS
from forecourt.sources.scratch import materialize
from forecourt.warehouse.campaigns import active_periods


def audit_campaign_links(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count each campaign's interactions by their timing relative to its active periods.

    ``other_channel`` counts interactions on a channel the campaign does not use. The calendar is
    aggregated to one row per campaign, so repeated entries do not double-count interactions.
    """
    channels = campaigns.groupBy("campaign_id").agg(
        collect_set("channel").alias("channels")
    )
    period_list = collect_list(struct("start_date", "end_date")).alias("periods")
    periods = active_periods(campaigns).groupBy("campaign_id").agg(period_list)
    calendar = materialize(channels.join(periods, "campaign_id", "left"))
    event_time = col("interaction_date")
    in_period = exists(
        "periods", lambda p: event_time.between(p.start_date, p.end_date)
    )
    status = (
        when(col("channels").isNull(), "unknown_campaign")
        .when(col("periods").isNull(), "no_period")
        .when(event_time.isNull(), "undated")
        .when(in_period, "in_period")
        .when(event_time > array_max("periods.end_date"), "after_end")
        .otherwise("before_start")
    )
    is_campaign_channel = coalesce(
        array_contains("channels", col("channel")), lit(False)
    )
    is_other_channel = col("channel").isNotNull() & ~is_campaign_channel
    contacts = interactions.select("campaign_id", "channel", event_time)
    return (
        lookup_join(
            contacts.filter(events.is_campaign_contact()),
            calendar,
            "campaign_id",
            "left",
        )
        .groupBy("campaign_id", status.alias("status"))
        .agg(
            count("*").alias("interactions"),
            count_if(is_other_channel).alias("other_channel"),
        )
    )


def phone_validity(
    customers: DataFrame, expected_digits: int = PHONE_DIGITS
) -> DataFrame:
    """Count records by state and phone status: valid for SMS, or the reason it is invalid."""
    digit_count = length("number")
    status = (
        when(digit_count.isNull(), "missing")
        .when(digit_count == 0, "no_digits")
        .when(digit_count < expected_digits, "too_short")
        .when(digit_count == expected_digits, "valid")
        .otherwise("too_long")
    )
    return (
        customers.select("state", extract_phone_digits("phone").alias("number"))
        .groupBy("state", status.alias("status"))
        .agg(
            count("*").alias("records"),
            count_distinct(when(digit_count > 0, col("number"))).alias(
                "distinct_numbers"
            ),
        )
        .withColumn(
            "share", col("records") / F.sum("records").over(Window.partitionBy("state"))
        )
    )


def find_pre_registration_events(
    customers: DataFrame, interactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return customers with events before their first registration, and the lead time in days."""
    first_registrations = (
        customers.filter(col("created_at").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("registered_at"))
    )
    event_times = union_by_name(
        facts.select(
            "customer_id",
            col(date_column).alias("event_at"),
            lit(is_contact).alias("is_contact"),
        )
        for facts, date_column, is_contact in [
            (interactions, "interaction_date", True),
            (transactions, "transaction_date", False),
        ]
    )
    return (
        lookup_join(event_times, first_registrations, "customer_id")
        .filter(col("event_at") < col("registered_at"))
        .groupBy("customer_id", "registered_at")
        .agg(
            count_if("is_contact").alias("early_interactions"),
            count_if(~col("is_contact")).alias("early_transactions"),
            F.min("event_at").alias("first_event_at"),
        )
        .withColumn("lead_days", elapsed_days("first_event_at", "registered_at"))
    )
