"""The churn feature table.

Facts are first aggregated into *activity*: counts, sums, minimums and maximums that can be merged
with those of other facts. Features are derived only from activity, so the nightly batch, the
incremental update, the historical snapshots and the engagement stream share one definition.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from forecourt.functions import events
from forecourt.functions.columns import MONEY_TOTAL_TYPE, money_total, zero_if_null
from forecourt.functions.times import days, elapsed_days, instant
from forecourt.operators.frames import union_by_name
from forecourt.rules import ACTIVE_DAYS, AS_OF
from forecourt.sources.schemas import CHURN_FEATURES
from forecourt.warehouse.services import (
    mean_service_gap,
    service_days,
    with_service_gaps,
)

FEATURES = tuple(name for name in CHURN_FEATURES.names if name != "customer_id")

# Functions that merge partial aggregates for the same customer or service day.
_TOTALS_MERGE_FUNCTIONS = {
    "last_interaction_at": F.max,
    "recent_interactions": F.sum,
    "campaign_contacts": F.sum,
    "campaign_responses": F.sum,
    "purchases": F.sum,
    "last_purchase_at": F.max,
    "revenue": money_total,
    "test_drives": F.sum,
}
_SERVICE_DAY_MERGE_FUNCTIONS = {
    "services": F.sum,
    "first_service_at": F.min,
    "last_service_at": F.max,
}


def churn_features(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    as_of: datetime = AS_OF,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute eight features per dimension row, followed by the dimension columns in ``keep``.

    The facts may be raw or cleaned. ``as_of`` is the reference time for day counts, not a cutoff:
    later events are included too. For training data use ``snapshots.feature_snapshots``.
    """
    activity = summarize_activity(interactions, transactions, as_of)
    return features_from_activity(dimension, activity, as_of, keep)


def interaction_aggregates(as_of: Column) -> list[Column]:
    """Return the aggregate expressions for a group of interactions."""
    is_recent = col("interaction_date") >= as_of - days(ACTIVE_DAYS)
    is_response = events.is_campaign_contact() & events.is_interested()
    return [
        F.max("interaction_date").alias("last_interaction_at"),
        count_if(is_recent).alias("recent_interactions"),
        count("campaign_id").alias("campaign_contacts"),
        count_if(is_response).alias("campaign_responses"),
    ]


def transaction_aggregates() -> list[Column]:
    """Return the aggregate expressions for a group of purchases and test drives."""
    return [
        count_if(events.is_purchase()).alias("purchases"),
        F.max(when(events.is_purchase(), col("transaction_date"))).alias(
            "last_purchase_at"
        ),
        F.sum(events.revenue()).alias("revenue"),
        count_if(events.is_test_drive()).alias("test_drives"),
    ]


def summarize_activity(
    interactions: DataFrame, transactions: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate facts into per-customer totals, plus one row per customer and service day."""
    contacts = interactions.groupBy("customer_id").agg(
        *interaction_aggregates(instant(as_of))
    )
    sales = (
        transactions.filter(events.is_purchase() | events.is_test_drive())
        .groupBy("customer_id")
        .agg(*transaction_aggregates())
    )
    totals = union_by_name([contacts, sales]).withColumn("is_service_day", lit(False))
    return union_by_name(
        [totals, service_days(transactions).withColumn("is_service_day", lit(True))]
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Merge partial activity aggregates computed from separate sets of facts."""
    merge_functions = _TOTALS_MERGE_FUNCTIONS | _SERVICE_DAY_MERGE_FUNCTIONS
    return activity.groupBy("customer_id", "is_service_day", "service_day").agg(
        *(merge_fn(name).alias(name) for name, merge_fn in merge_functions.items())
    )


def combined_aggregates() -> list[Column]:
    """Return the aggregates that combine a customer's totals and service gaps into one row."""
    totals = [
        merge_fn(name).alias(name) for name, merge_fn in _TOTALS_MERGE_FUNCTIONS.items()
    ]
    return [*totals, mean_service_gap().alias("avg_days_between_services")]


def features_from_activity(
    dimension: DataFrame,
    activity: DataFrame,
    as_of: datetime = AS_OF,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute features for the dimension's customers from their activity aggregates."""
    is_service_day = col("is_service_day")
    dfs = [
        activity.filter(~is_service_day),
        with_service_gaps(activity.filter(is_service_day)),
    ]
    totals = union_by_name(dfs).groupBy("customer_id").agg(*combined_aggregates())
    profiles = dimension.select("customer_id", *keep)
    has_id = col("customer_id").isNotNull()
    # Facts with a null id are not attributed to any customer. The test drive flag is the exception:
    # it is a membership check and uses null-safe matching, as cleaning does.
    null_id_activity = activity.filter(~has_id & col("test_drives").isNotNull())
    null_id_drives = null_id_activity.agg(F.sum("test_drives")).scalar()
    identified = profiles.filter(has_id).join(totals, "customer_id", "left")
    combined = union_by_name(
        [identified, profiles.filter(~has_id).withColumn("test_drives", null_id_drives)]
    )
    return combined.withColumns(feature_columns(instant(as_of))).select(
        "customer_id", *FEATURES, *keep
    )


def engagement_columns(as_of: Column) -> dict[str, Column]:
    """Return the three feature expressions derived from a customer's interaction totals.

    The response rate is null rather than 0 for customers with no positive campaign response.
    """
    responses = col("campaign_responses")
    return {
        "recency_days": elapsed_days("last_interaction_at", as_of),
        "interaction_count_90d": zero_if_null("recent_interactions"),
        "campaign_response_rate": when(
            responses > 0, responses / col("campaign_contacts")
        ),
    }


def feature_columns(as_of: Column) -> dict[str, Column]:
    """Return the feature expressions derived from the output of ``combined_aggregates``."""
    return engagement_columns(as_of) | {
        "purchase_count": zero_if_null("purchases"),
        "days_since_last_purchase": elapsed_days("last_purchase_at", as_of),
        "total_revenue": zero_if_null("revenue").cast(MONEY_TOTAL_TYPE),
        "has_test_drive": (zero_if_null("test_drives") > 0).cast("int"),
    }
