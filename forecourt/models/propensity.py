"""Campaign response propensity: the probability of an interested response per customer and channel."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from forecourt.analytics.campaigns import filter_valid_contacts
from forecourt.functions.columns import zero_if_null
from forecourt.functions.events import is_interested
from forecourt.functions.times import instant
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import (
    distinct_customer_ids,
    filter_to_known_customers,
)

_MAX_PROPENSITY = 0.99
_CHANNELS_PER_BATCH = 128


def estimate_response_propensity(
    dimension: DataFrame, interactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``past_contacts`` and ``propensity`` for each customer and observed channel.

    Propensity is the channel's response rate times a customer factor: the ratio of observed
    responses to those expected from the customer's channel mix. For customers with few contacts,
    the factor is shrunk towards 1 according to the between-customer variance (empirical Bayes).
    """
    contact_counts = (
        filter_valid_contacts(interactions)
        .filter(
            col("channel").isNotNull() & (col("interaction_date") < instant(cutoff))
        )
        .groupBy("customer_id", "channel")
        .agg(count("*").alias("contacts"), count_if(is_interested()).alias("responses"))
    )
    history = materialize(filter_to_known_customers(contact_counts, dimension))
    smoothed_rate = (F.sum("responses") + 1) / (F.sum("contacts") + 2)
    rates = materialize(history.groupBy("channel").agg(smoothed_rate.alias("rate")))
    rate = col("rate")
    history_with_rates = lookup_join(history, rates, "channel")
    customer_stats = history_with_rates.groupBy("customer_id").agg(
        F.sum("responses").alias("observed"),
        F.sum(col("contacts") * rate).alias("expected"),
        F.sum(col("contacts") * rate * (1 - rate)).alias("chance_variance"),
    )
    variance = _estimate_factor_variance(customer_stats)
    factor = (1 + variance * zero_if_null("observed")) / (
        1 + variance * zero_if_null("expected")
    )
    all_customers = (
        distinct_customer_ids(dimension)
        .dropna()
        .join(customer_stats, "customer_id", "left")
    )
    return _cross_join_channels(all_customers, rates, history).select(
        "customer_id",
        "channel",
        "past_contacts",
        least(rate * factor, lit(_MAX_PROPENSITY)).alias("propensity"),
    )


def _cross_join_channels(
    customers: DataFrame, rates: DataFrame, history: DataFrame
) -> DataFrame:
    """Pair each customer with every ``channel``, adding its ``rate`` and their ``past_contacts``.

    Channels are batched into maps and exploded after the joins, so the full cross product is
    never shuffled and row size does not grow with the number of channels.
    """
    num_batches = max(math.ceil(rates.count() / _CHANNELS_PER_BATCH), 1)
    batch_id = pmod(F.hash("channel"), lit(num_batches)).alias("bundle")

    def collect_by_channel(value_col: str) -> Column:
        return map_from_entries(collect_list(struct("channel", value_col)))

    rate_batches = materialize(
        rates.groupBy(batch_id).agg(collect_by_channel("rate").alias("rates"))
    )
    contacts = history.groupBy("customer_id", batch_id).agg(
        collect_by_channel("contacts").alias("contacts")
    )
    customer_batches = customers.withColumn(
        "bundle", explode(sequence(lit(0), lit(num_batches - 1)))
    )
    return (
        lookup_join(
            customer_batches.join(contacts, ["customer_id", "bundle"], "left"),
            rate_batches,
            "bundle",
        )
        .select("*", explode("rates").alias("channel", "rate"))
        .withColumn(
            "past_contacts", zero_if_null(try_element_at("contacts", "channel"))
        )
    )


def _estimate_factor_variance(customer_stats: DataFrame) -> float:
    """Estimate the variance of the customer factors by the method of moments.

    Each account has an effective weight of at most 1.
    """
    expected = col("expected")
    excess_variance = (col("observed") - expected) ** 2 - col("chance_variance")
    weight = (1 + expected) ** -2
    (variance,) = customer_stats.agg(
        F.sum(weight * excess_variance) / F.sum(weight * expected**2)
    ).first()
    return max(variance or 0.0, 0.0)
