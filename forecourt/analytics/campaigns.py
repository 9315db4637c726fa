"""Campaign performance, contact frequency and opt-out compliance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from forecourt.functions import events
from forecourt.functions.times import days
from forecourt.operators.frames import null_safe_join
from forecourt.operators.sequences import with_running_aggregates
from forecourt.operators.skew import lookup_join
from forecourt.rules import OPT_OUT
from forecourt.warehouse.campaigns import active_periods
from forecourt.warehouse.cleaning import (
    distinct_customer_ids,
    filter_to_known_customers,
    valid_duration,
)


def filter_valid_contacts(interactions: DataFrame) -> DataFrame:
    """Return interactions that have a customer id, a campaign and a date."""
    return interactions.filter(
        col("customer_id").isNotNull()
        & events.is_campaign_contact()
        & col("interaction_date").isNotNull()
    )


def compute_campaign_performance(
    dimension: DataFrame, interactions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute contacts, reach, responses and contact duration over each campaign's active period.

    Pre-aggregating by campaign and customer yields both distinct counts from one shuffle and
    prevents large campaigns or high-volume customers from becoming hot keys.
    """
    per_customer = (
        lookup_join(interactions, active_periods(campaigns), "campaign_id")
        .filter(events.in_campaign_period())
        .groupBy("campaign_id", "customer_id")
        .agg(
            count("*").alias("contacts"),
            count_if(events.is_interested()).alias("responses"),
            F.sum(valid_duration()).alias("seconds"),
            count(valid_duration()).alias("timed"),
        )
    )
    is_interested_customer = (col("responses") > 0) & col("customer_id").isNotNull()
    count_exprs = {
        "contacts": F.sum("contacts"),
        "positive_responses": F.sum("responses"),
        "customers_reached": count("customer_id"),
        "customers_interested": count_if(is_interested_customer),
    }
    metrics = (
        null_safe_join(
            per_customer, distinct_customer_ids(dimension), ["customer_id"], "inner"
        )
        .groupBy("campaign_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            (F.sum("responses") / F.sum("contacts")).alias("response_rate"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration_seconds"),
        )
    )
    campaign_ids = campaigns.select("campaign_id").dropna().distinct()
    return campaign_ids.join(metrics, "campaign_id", "left").fillna(
        0, list(count_exprs)
    )


def compute_peak_contact_frequency(
    dimension: DataFrame, interactions: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return the contact count, end time and campaign count of each customer's peak sliding window.

    Each contact emits +1 at its timestamp and -1 ``window_days`` later, so the window count is a
    running sum. A range frame would recompute the window for every contact.
    """
    contacts = filter_valid_contacts(interactions).select(
        "customer_id", "interaction_date", "campaign_id"
    )
    event_time = col("interaction_date")
    window_size = days(window_days)
    entry_event = struct(event_time.alias("at"), lit(1).alias("step"))
    exit_event = struct((event_time + window_size).alias("at"), lit(-1).alias("step"))
    running_counts = with_running_aggregates(
        contacts.select("customer_id", inline(array(entry_event, exit_event))),
        "customer_id",
        ["at", "step"],
        totals={"others": col("step")},
        among=distinct_customer_ids(dimension),
    )
    peaks = (
        running_counts.filter(col("step") > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("contacts"),
            (F.max("others") + 1).alias("peak_contacts"),
            F.min(struct(-col("others"), "at"))["at"].alias("peak_at"),
        )
    )
    return (
        lookup_join(contacts, peaks, "customer_id")
        .filter(
            (event_time > col("peak_at") - window_size) & (event_time <= col("peak_at"))
        )
        .groupBy(*peaks.columns)
        .agg(count_distinct("campaign_id").alias("peak_campaigns"))
    )


def count_contacts_after_opt_out(
    dimension: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Count each campaign's contacts made strictly after the customer's first opt-out."""
    opt_outs = (
        interactions.filter(col("outcome") == OPT_OUT)
        .groupBy("customer_id")
        .agg(F.min("interaction_date").alias("opted_out_at"))
    )
    contacts = filter_valid_contacts(interactions).select(
        "customer_id", "interaction_date", "campaign_id"
    )
    return (
        lookup_join(
            contacts, filter_to_known_customers(opt_outs, dimension), "customer_id"
        )
        .filter(col("interaction_date") > col("opted_out_at"))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("contacts"),
            count_distinct("customer_id").alias("customers"),
            F.max("interaction_date").alias("last_contact_at"),
        )
    )
