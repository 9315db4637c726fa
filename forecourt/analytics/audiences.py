"""Approximate campaign reach and audience overlap using HyperLogLog and Theta sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_estimate,
)

from forecourt.analytics.campaigns import filter_valid_contacts
from forecourt.functions.sketches import hll_sketch, theta_sketch
from forecourt.functions.times import month_of
from forecourt.operators.skew import lookup_join, shuffle_partitions
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import drop_orphans

_CAMPAIGNS_PER_TILE = 48


def reach_summaries(dimension: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the campaign contact count and an HLL sketch of customers per channel and month."""
    return (
        drop_orphans(filter_valid_contacts(interactions), dimension)
        .groupBy("channel", month_of("interaction_date").alias("month"))
        .agg(count("*").alias("contacts"), hll_sketch("customer_id").alias("customers"))
    )


def monthly_reach(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per channel."""
    cumulative_sketch = hll_union_agg("customers").over(
        Window.partitionBy("channel").orderBy("month")
    )
    return summaries.select(
        "channel",
        "month",
        "contacts",
        hll_sketch_estimate("customers").alias("monthly_reach"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_reach"),
    )


def estimate_reach_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct customers per channel over a month range without rescanning the facts."""
    return (
        summaries.filter(col("month").between(first_month, last_month))
        .groupBy("channel")
        .agg(
            F.sum("contacts").alias("contacts"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("reach"),
        )
    )


def estimate_audience_overlap(
    dimension: DataFrame, interactions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns.

    The fact table is scanned once to build a fixed-size sketch per campaign. There is no self-join
    on customer id, so the remaining cost depends only on the number of campaigns.
    """
    campaign_ids = campaigns.select("campaign_id").distinct()
    contacts = lookup_join(
        interactions.dropna(subset="customer_id"), campaign_ids, "campaign_id"
    )
    audiences = materialize(
        drop_orphans(contacts, dimension)
        .groupBy(col("campaign_id").alias("campaign"))
        .agg(theta_sketch("customer_id").alias("sketch"))
        .withColumn("size", theta_sketch_estimate("sketch"))
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    shared_count = col("shared_customers")
    return (
        _build_campaign_pairs(audiences)
        .withColumn("shared_customers", least(intersection_size, "size_a", "size_b"))
        .withColumn("combined_customers", col("size_a") + col("size_b") - shared_count)
        .select("campaign_a", "campaign_b", "combined_customers", shared_count)
    )


def _build_campaign_pairs(audiences: DataFrame) -> DataFrame:
    """Return one row per unordered pair of distinct campaigns.

    The campaign-by-campaign matrix is partitioned into square tiles, one task each. Each sketch is
    replicated across its row and column of tiles instead of once per pair, with no broadcast.
    """
    grid_size = max(math.ceil(audiences.count() / _CAMPAIGNS_PER_TILE), 1)
    num_partitions = min(
        grid_size * grid_size, shuffle_partitions(audiences.sparkSession)
    )
    bucket = pmod(F.hash("campaign"), lit(grid_size))
    replicated = audiences.withColumn(
        "other", explode(sequence(lit(0), lit(grid_size - 1)))
    )

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        renamed = (col(name).alias(f"{name}_{suffix}") for name in audiences.columns)
        return replicated.select(tile.alias("tile"), *renamed).repartition(
            num_partitions, "tile"
        )

    left = build_join_side("a", bucket * grid_size + col("other"))
    right = build_join_side("b", col("other") * grid_size + bucket)
    pairs = left.join(right.hint("shuffle_hash"), "tile")
    return pairs.filter(col("campaign_a") < col("campaign_b"))
