"""Purchase attribution to campaigns and channels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc_nulls_last,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from forecourt.analytics.campaigns import filter_valid_contacts
from forecourt.functions import events
from forecourt.functions.columns import money_total
from forecourt.functions.times import days, instant
from forecourt.operators.chains import expected_visits
from forecourt.operators.frames import union_by_name
from forecourt.operators.sequences import with_running_aggregates
from forecourt.operators.skew import lookup_join
from forecourt.rules import ATTRIBUTION_DAYS
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import distinct_customer_ids
from forecourt.warehouse.reports import first_purchases


def attribute_last_touch(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    lookback_days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Compute revenue per campaign, attributing each purchase to the buyer's last prior contact.

    Purchases with no contact in the lookback window are grouped under a null campaign. Contacts
    and purchases are unioned and sorted instead of joined. On timestamp ties, contacts sort before
    purchases and by descending campaign id, so the smallest id receives the credit.
    """
    contacts = filter_valid_contacts(interactions).select(
        "customer_id", col("interaction_date").alias("at"), "campaign_id"
    )
    purchases = transactions.filter(
        events.is_revenue() & col("transaction_date").isNotNull()
    )
    purchases = purchases.select(
        "customer_id", col("transaction_date").alias("at"), "amount"
    )
    history = with_running_aggregates(
        union_by_name([contacts, purchases]),
        "customer_id",
        ["at", desc_nulls_last("campaign_id")],
        latest={
            "last_campaign": col("campaign_id"),
            "last_contact_at": when(events.is_campaign_contact(), col("at")),
        },
        among=distinct_customer_ids(dimension),
    )
    in_lookback = col("last_contact_at") >= col("at") - days(lookback_days)
    return (
        history.filter(col("amount").isNotNull())
        .groupBy(when(in_lookback, col("last_campaign")).alias("campaign_id"))
        .agg(
            count("*").alias("purchases"),
            count_distinct("customer_id").alias("buyers"),
            money_total("amount").alias("revenue"),
        )
    )


def count_channel_transitions(
    dimension: DataFrame, interactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count ``origin`` to ``channel`` transitions in customer journeys up to the first purchase.

    A null origin marks the start of a journey. A null channel marks the end, where ``bought``
    indicates whether the customer converted.
    """
    customer_ids = distinct_customer_ids(dimension)
    touchpoints = interactions.select(
        "customer_id", col("interaction_date").alias("at"), "channel"
    ).dropna()
    first_purchase_at = col("first_purchase_date")
    terminal_events = union_by_name(
        [
            first_purchases(transactions).select(
                "customer_id", first_purchase_at.alias("at"), lit(True).alias("bought")
            ),
            customer_ids.withColumns(
                {"at": instant(datetime.max), "bought": lit(False)}
            ),
        ]
    )
    steps = with_running_aggregates(
        union_by_name([touchpoints, terminal_events]),
        "customer_id",
        ["at", asc_nulls_first("channel")],
        totals={"earlier_ends": col("channel").isNull().cast("int")},
        latest={"origin": col("channel")},
        among=customer_ids,
    )
    return (
        steps.filter(
            (col("earlier_ends") == 0) & coalesce("origin", "channel").isNotNull()
        )
        .groupBy("origin", "channel", "bought")
        .agg(count("*").alias("moves"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each channel's Markov removal effect from ``count_channel_transitions`` output.

    The chain is solved once for all channels: the conversion probability lost by removing a
    channel is the probability of reaching that channel and then converting.
    """
    transitions = materialize(transitions)
    start = lit("start")
    conversion = lit("bought")
    channel = _state("channel")
    edges = transitions.select(
        coalesce(_state("origin"), start).alias("origin"),
        when(col("bought"), conversion).otherwise(channel).alias("target"),
        "moves",
    )
    outgoing_totals = edges.groupBy("origin").agg(F.sum("moves").alias("leaving"))
    transition_probs = lookup_join(edges.dropna(), outgoing_totals, "origin")
    transition_probs = transition_probs.withColumn(
        "chance", col("moves") / col("leaving")
    )

    walks = {
        "base": (start, conversion),
        "to": (start, channel),
        "back": (channel, channel),
        "on": (channel, conversion),
    }
    state_pairs = [
        struct(lit(walk).alias("walk"), origin.alias("origin"), target.alias("target"))
        for walk, (origin, target) in walks.items()
    ]
    channels = (
        transitions.groupBy("channel").agg(F.sum("moves").alias("touches")).dropna()
    )
    losses = materialize(
        expected_visits(
            transition_probs, channels.select("*", inline(array(*state_pairs)))
        )
        .groupBy("channel", "touches")
        .pivot("walk", list(walks))
        .sum("visits")
        .withColumn("loss", least(col("to") / col("back") * col("on"), "base"))
    )
    (total_loss,) = losses.agg(F.sum("loss")).first()
    return losses.select(
        "channel",
        "touches",
        col("base").alias("base_probability"),
        (col("base") - col("loss")).alias("probability_without"),
        try_divide("loss", "base").alias("removal_effect"),
        try_divide("loss", lit(total_loss)).alias("credit_share"),
    )


def _state(channel_col: str) -> Column:
    return concat(lit("channel "), channel_col)
