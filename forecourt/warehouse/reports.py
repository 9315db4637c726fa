"""The four standard reports.

Each takes the customer dimension and returns the same rows for raw and cleaned fact tables.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    rank,
    try_divide,
    when,
)

from forecourt.functions import events
from forecourt.functions.columns import MONEY_TOTAL_TYPE, zero_if_null
from forecourt.functions.times import days, elapsed_days, instant
from forecourt.operators.frames import null_safe_join
from forecourt.operators.skew import lookup_join
from forecourt.rules import AS_OF, FIRST_SERVICE_DAYS, INACTIVE_DAYS, TOP_RANK
from forecourt.warehouse.cleaning import (
    distinct_customer_ids,
    filter_to_known_customers,
)


def first_purchases(transactions: DataFrame) -> DataFrame:
    """Return each buyer's ``first_purchase_date``, regardless of the purchase amount."""
    return (
        transactions.filter(events.is_purchase() & col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("first_purchase_date"))
    )


def first_transaction_after(
    start_dates: DataFrame,
    start_col: str,
    transactions: DataFrame,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the date of each customer's first matching transaction after ``start_col``.

    ``start_dates`` must have one row per customer. Customers with no strictly later transaction
    matching ``condition`` are dropped.
    """
    candidates = transactions.filter(condition).select(
        "customer_id", "transaction_date"
    )
    return (
        lookup_join(candidates, start_dates, "customer_id")
        .filter(col("transaction_date") > col(start_col))
        .groupBy(*start_dates.columns)
        .agg(F.min("transaction_date").alias(output_col))
    )


def service_after_purchase(
    dimension: DataFrame, transactions: DataFrame, within_days: int = FIRST_SERVICE_DAYS
) -> DataFrame:
    """Return customers with a service visit at most ``within_days`` after their first purchase."""
    purchase_col = "first_purchase_date"
    service_col = "first_service_after_purchase_date"
    buyers = filter_to_known_customers(first_purchases(transactions), dimension)
    first_services = first_transaction_after(
        buyers, purchase_col, transactions, events.is_service(), service_col
    )
    return first_services.filter(
        col(service_col) <= col(purchase_col) + days(within_days)
    )


def channel_response(
    dimension: DataFrame, interactions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute the response rate per campaign channel from interactions in the campaign period.

    A duplicated campaign row counts its interactions twice. Duplicates are collapsed into one
    weighted period to avoid join fan-out. Contacts are filtered by campaign period and aggregated
    per customer before the join to the dimension.
    """
    contacts = interactions.filter(events.is_campaign_contact()).select(
        "customer_id",
        "campaign_id",
        "interaction_date",
        col("interaction_id").isNotNull().alias("has_id"),
        events.is_interested().alias("is_positive"),
    )
    periods = campaigns.groupBy("campaign_id", "channel", "start_date", "end_date").agg(
        count("*").alias("listings")
    )
    per_customer = (
        lookup_join(contacts, periods, "campaign_id")
        .filter(events.in_campaign_period())
        .groupBy("customer_id", "channel")
        .agg(
            F.sum(when(col("has_id"), col("listings"))).alias("linked"),
            F.sum(when(col("is_positive"), col("listings"))).alias("positive"),
        )
    )
    responses = (
        null_safe_join(
            per_customer, distinct_customer_ids(dimension), ["customer_id"], "inner"
        )
        .groupBy("channel")
        .agg(F.sum("linked").alias("linked"), F.sum("positive").alias("positive"))
    )
    channels = campaigns.groupBy("channel").agg(
        count_distinct("campaign_id").alias("campaigns_in_channel")
    )
    linked = zero_if_null("linked")
    positive = zero_if_null("positive")
    rate_pct = try_divide(
        (positive * 100).cast("decimal(18,0)"), linked.cast("decimal(18,0)")
    )
    return null_safe_join(channels, responses, ["channel"], "left").select(
        "channel",
        "campaigns_in_channel",
        linked.alias("total_linked_interactions"),
        positive.alias("positive_responses"),
        F.round(rate_pct, 2).cast("decimal(18,2)").alias("response_rate_pct"),
    )


def inactive_customers(
    dimension: DataFrame,
    interactions: DataFrame,
    as_of: datetime = AS_OF,
    silent_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return customers with no interaction for more than ``silent_days``, longest inactive first.

    Customers with no dated interaction are excluded because their inactivity cannot be measured.
    """
    inactive = (
        interactions.groupBy("customer_id")
        .agg(F.max("interaction_date").alias("last_interaction_at"))
        .filter(col("last_interaction_at") < instant(as_of) - days(silent_days))
    )
    days_inactive = elapsed_days("last_interaction_at", instant(as_of))
    return (
        dimension.select("customer_id", "segment")
        .distinct()
        .join(inactive, "customer_id")
        .select(
            "customer_id", "segment", days_inactive.alias("days_since_last_interaction")
        )
        .orderBy(desc("days_since_last_interaction"), "customer_id", "segment")
    )


def top_customers(
    dimension: DataFrame, transactions: DataFrame, last_rank: int = TOP_RANK
) -> DataFrame:
    """Return the top customers by spend in each state.

    Ties share a rank, so a state may have more than ``last_rank`` rows. An id that appears twice
    in the dimension for the same state has its revenue counted twice.
    """
    spend = (
        transactions.filter(events.is_revenue())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    profile_counts = dimension.groupBy("state", "customer_id").agg(
        count("*").alias("profiles")
    )
    total = (col("revenue") * col("profiles")).cast(MONEY_TOTAL_TYPE)
    # Spark applies the rank limit in every task before the shuffle, so large states stay cheap.
    spend_window = Window.partitionBy("state").orderBy(desc("total_purchase_amount"))
    return (
        profile_counts.join(spend, "customer_id")
        .select("state", "customer_id", total.alias("total_purchase_amount"))
        .withColumn("rank_in_state", rank().over(spend_window))
        .filter(col("rank_in_state") <= last_rank)
    )
