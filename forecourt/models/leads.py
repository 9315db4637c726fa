"""Lead scoring: the probability that a test drive converts to a purchase."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from forecourt.analytics.sales import get_test_drive_outcomes
from forecourt.functions import events
from forecourt.functions.times import elapsed_days, instant
from forecourt.models.classifier import (
    fit_classifier,
    log_scale_inputs,
    with_probability,
)
from forecourt.operators.frames import union_by_name
from forecourt.operators.sequences import with_running_aggregates
from forecourt.operators.skew import lookup_join
from forecourt.rules import CONVERSION_DAYS
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import distinct_customer_ids, one_row_per_id

_COUNT_EVENT_TYPES = ("contacts", "responses", "purchases", "drives")
_RECENCY_EVENT_TYPES = ("responses", "purchases", "drives")
_INPUTS = log_scale_inputs(
    *(f"earlier_{event_type}" for event_type in _COUNT_EVENT_TYPES),
    *(f"days_since_{event_type}" for event_type in _RECENCY_EVENT_TYPES),
) | {
    "response_share": "(zeroifnull(earlier_responses) + 1) / (zeroifnull(earlier_contacts) + 4)"
}


def build_lead_features(
    dimension: DataFrame, interactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each test drive with its ``converted`` label and features from strictly earlier events."""
    outcomes = materialize(get_test_drive_outcomes(dimension, transactions))
    drives = lookup_join(
        outcomes, one_row_per_id(dimension, "segment"), "customer_id"
    ).select(
        "customer_id",
        "segment",
        col("test_drive_at").alias("at"),
        col("purchased_at").isNotNull().alias("converted"),
        lit(1).alias("drives"),
    )
    contacts = interactions.select(
        "customer_id",
        col("interaction_date").alias("at"),
        lit(1).alias("contacts"),
        when(events.is_interested(), 1).alias("responses"),
    )
    purchases = transactions.filter(events.is_purchase()).select(
        "customer_id", col("transaction_date").alias("at"), lit(1).alias("purchases")
    )
    # Sort test drives first on timestamp ties so simultaneous events don't leak into the features.
    history = with_running_aggregates(
        union_by_name([drives, contacts, purchases]).filter(col("at").isNotNull()),
        "customer_id",
        ["at", asc_nulls_last("drives")],
        totals={
            f"earlier_{event_type}": col(event_type)
            for event_type in _COUNT_EVENT_TYPES
        },
        latest={
            f"last_{event_type}": when(col(event_type) == 1, col("at"))
            for event_type in _RECENCY_EVENT_TYPES
        },
        among=distinct_customer_ids(outcomes),
    )
    return history.filter(col("drives") == 1).select(
        "customer_id",
        col("at").alias("test_drive_at"),
        "converted",
        "segment",
        *(f"earlier_{event_type}" for event_type in _COUNT_EVENT_TYPES),
        *(
            elapsed_days(f"last_{event_type}", "at").alias(f"days_since_{event_type}")
            for event_type in _RECENCY_EVENT_TYPES
        ),
    )


def score_leads(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    score_from: datetime,
) -> DataFrame:
    """Score test drives at or after ``score_from``.

    The model is trained on test drives whose conversion window had closed by then.
    """
    drives = materialize(build_lead_features(dimension, interactions, transactions))
    drive_time = col("test_drive_at")
    train_df = drives.filter(
        drive_time < instant(score_from - timedelta(days=CONVERSION_DAYS))
    )
    model = fit_classifier(train_df, "converted", _INPUTS, categories=["segment"])
    scored = with_probability(
        drives.filter(drive_time >= instant(score_from)), model, "lead_score"
    )
    return scored.select("customer_id", "test_drive_at", "lead_score", "converted")
