"""Business metrics for the audit, and their reconciliation with the standard reports.

The metrics share no code with the reports, so a bug in either layer shows up as a mismatch.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    every,
    inline,
    lit,
    struct,
)

from forecourt.functions import events
from forecourt.functions.columns import money_total
from forecourt.functions.times import days, instant
from forecourt.operators.frames import null_safe_join, join_single_rows
from forecourt.operators.sequences import with_running_aggregates
from forecourt.rules import AS_OF, AUDITED_STATE, FIRST_SERVICE_DAYS, INACTIVE_DAYS
from forecourt.sources.scratch import materialize
from forecourt.warehouse import reports
from forecourt.warehouse.cleaning import (
    distinct_customer_ids,
    filter_to_known_customers,
)
from forecourt.warehouse.summaries import (
    FactSummaries,
    contact_summary,
    summarize_facts,
)


def audit_evidence(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    as_of: datetime = AS_OF,
    state: str = AUDITED_STATE,
) -> DataFrame:
    """Return one row: conversion and inactive counts, best channel and a state's top spender."""
    return evidence_from_summaries(
        dimension, summarize_facts(interactions, transactions), as_of, state
    )


def evidence_from_summaries(
    dimension: DataFrame, summaries: FactSummaries, as_of: datetime, state: str
) -> DataFrame:
    """Compute ``audit_evidence`` from fact summaries."""
    return join_single_rows(
        conversion_count(dimension, summaries.sales),
        inactive_count(dimension, summaries.contacts, as_of),
        best_channel(dimension, summaries.contacts),
        top_spender(dimension, summaries.sales, state),
    )


def conversion_count(dimension: DataFrame, sales: DataFrame) -> DataFrame:
    """Count customers with a service within ``FIRST_SERVICE_DAYS`` after their first purchase.

    The summary's time buckets are as long as this conversion window, so the window covers one end
    of every bucket it overlaps. Only each bucket's first and last service need to be checked.
    """
    first_purchase = F.min("first_purchase").over(Window.partitionBy("customer_id"))

    def is_in_window(service_col: str) -> Column:
        purchased_at = col("bought")
        return (col(service_col) > purchased_at) & (
            col(service_col) <= purchased_at + days(FIRST_SERVICE_DAYS)
        )

    buckets = sales.withColumn("bought", first_purchase)
    converted = buckets.filter(
        is_in_window("first_service") | is_in_window("last_service")
    )
    count = count_distinct("customer_id").alias("conversion_count")
    return filter_to_known_customers(converted, dimension).agg(count)


def inactive_count(
    dimension: DataFrame, contacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Count customers whose latest dated interaction is older than ``INACTIVE_DAYS``."""
    is_before_cutoff = col("last_interaction_at") < instant(as_of) - days(INACTIVE_DAYS)
    inactivity = contacts.groupBy("customer_id").agg(
        every(is_before_cutoff).alias("silent")
    )
    return filter_to_known_customers(inactivity.filter("silent"), dimension).agg(
        F.count("*").alias("inactive_count")
    )


def channel_response_rates(dimension: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute campaign response rates by the channel recorded on the interaction.

    Unlike ``reports.channel_response``, this does not require the campaign to exist or be active.
    """
    campaign_contacts = contacts.filter(
        col("channel").isNotNull() & (col("linked_interactions") > 0)
    )
    return (
        null_safe_join(
            campaign_contacts,
            distinct_customer_ids(dimension),
            ["customer_id"],
            "inner",
        )
        .groupBy("channel")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("linked_interactions", "positive_responses")
            )
        )
        .withColumn(
            "response_rate", col("positive_responses") / col("linked_interactions")
        )
    )


def channel_ranking(dimension: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add a ``position`` rank to ``channel_response_rates``, distributed across tasks if needed."""
    contacts = contact_summary(interactions.filter(events.is_campaign_contact()))
    rates = materialize(
        channel_response_rates(dimension, contacts).withColumn("ranking", lit(0))
    )
    sort_order = [desc("response_rate"), "channel"]
    ranked = with_running_aggregates(
        rates, "ranking", sort_order, totals={"position": lit(1)}
    )
    return ranked.withColumn("position", (col("position") + 1).cast("int")).drop(
        "ranking"
    )


def best_channel(dimension: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the interaction channel with the highest response rate; empty if none qualifies."""
    top_channel = _top_by_score(
        channel_response_rates(dimension, contacts), "channel", "response_rate"
    )
    return top_channel.toDF("best_channel", "best_channel_rate")


def top_spender(dimension: DataFrame, sales: DataFrame, state: str) -> DataFrame:
    """Return the state's top customer by purchases net of refunds; empty if there are no buyers."""
    net_spend = (
        sales.filter(col("purchases") > 0)
        .groupBy("customer_id")
        .agg(money_total("net_amount").alias("net_amount"))
    )
    state_spend = filter_to_known_customers(
        net_spend, dimension.filter(col("state") == state)
    )
    return _top_by_score(state_spend, "customer_id", "net_amount").toDF(
        "top_spender", "top_spender_amount"
    )


def cross_check(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    campaigns: DataFrame,
    as_of: datetime = AS_OF,
    state: str = AUDITED_STATE,
) -> DataFrame:
    """Compare each report's key metric with the corresponding audit metric.

    The two counts must match. The best channel and top spender may differ, because the audit uses
    the interaction's channel and deducts refunds.
    """
    conversions = reports.service_after_purchase(dimension, transactions)
    channels = reports.channel_response(dimension, interactions, campaigns)
    inactive = reports.inactive_customers(dimension, interactions, as_of)
    spenders = reports.top_customers(dimension, transactions).filter(
        col("state") == state
    )
    report_metrics = {
        "service_after_purchase": (conversions.agg(F.count("*")), "conversion_count"),
        "channel_response": (
            _top_by_score(channels, "channel", "response_rate_pct").select("channel"),
            "best_channel",
        ),
        "inactive_customers": (
            inactive.agg(count_distinct("customer_id")),
            "inactive_count",
        ),
        "top_customers": (
            _top_by_score(spenders, "customer_id", "total_purchase_amount").select(
                "customer_id"
            ),
            "top_spender",
        ),
    }
    metrics = join_single_rows(
        audit_evidence(dimension, interactions, transactions, as_of, state),
        *(metric_df.toDF(report) for report, (metric_df, _) in report_metrics.items()),
    )
    comparisons = [
        struct(
            lit(report).alias("report"),
            col(report).cast("string").alias("report_value"),
            col(audit_col).cast("string").alias("audit_value"),
        )
        for report, (_, audit_col) in report_metrics.items()
    ]
    values_match = col("report_value").eqNullSafe(col("audit_value"))
    return metrics.select(inline(array(*comparisons))).withColumn(
        "agrees", values_match
    )


def _top_by_score(df: DataFrame, key_col: str, score_col: str) -> DataFrame:
    """Return the highest-scoring key and its score, ignoring nulls. Ties go to the smallest key."""
    return (
        df.select(key_col, score_col)
        .dropna()
        .orderBy(desc(score_col), key_col)
        .limit(1)
    )
