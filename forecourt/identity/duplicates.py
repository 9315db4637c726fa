"""Map duplicate records to their survivors to recover the history lost in deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    some,
    when,
)

from forecourt.functions.columns import money_total, nulls_last_key, zero_if_null
from forecourt.functions.contacts import normalized_email_or_null
from forecourt.functions.events import is_revenue
from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import lookup_join


def build_email_crosswalk(customers: DataFrame) -> DataFrame:
    """Map each record with a non-null id to the earliest record with the same normalised email.

    Unlike in the dimension, records without an email are not treated as duplicates of each other.
    """
    records = customers.filter(col("customer_id").isNotNull()).select(
        "customer_id", normalized_email_or_null("email").alias("email"), "created_at"
    )
    email_groups = records.groupBy("email").agg(
        min_by("customer_id", nulls_last_key("created_at", "customer_id")).alias(
            "survivor_id"
        ),
        count("*").alias("group_size"),
    )
    group_size = coalesce("group_size", lit(1))
    return lookup_join(records, email_groups, "email", "left").select(
        "customer_id",
        "email",
        coalesce("survivor_id", "customer_id").alias("survivor_id"),
        group_size.alias("group_size"),
        (group_size > 1).alias("is_duplicate_email"),
    )


def resolve_owner_ids(crosswalk: DataFrame) -> DataFrame:
    """Map each id to one ``owner_id``: itself if it is a survivor, else its lowest survivor id."""
    own_id = when(some(col("survivor_id") == col("customer_id")), col("customer_id"))
    owner_id = coalesce(own_id, F.min("survivor_id"))
    return crosswalk.groupBy("customer_id").agg(owner_id.alias("owner_id"))


def remap_to_owner_ids(facts: DataFrame, owner_mapping: DataFrame) -> DataFrame:
    """The facts of known ids under their owner's id, with ``original_customer_id`` beside it."""
    joined = lookup_join(facts, owner_mapping, "customer_id")
    id_columns = {
        "customer_id": col("owner_id"),
        "original_customer_id": col("customer_id"),
    }
    return joined.withColumns(id_columns).drop("owner_id")


def summarize_merged_history(
    owner_mapping: DataFrame,
    remapped_interactions: DataFrame,
    remapped_transactions: DataFrame,
) -> DataFrame:
    """Aggregate interactions and revenue per owner, both total and recovered from merged ids."""
    is_recovered = col("original_customer_id") != col("customer_id")
    member_counts = owner_mapping.groupBy(col("owner_id").alias("customer_id")).agg(
        count("*").alias("member_ids")
    )
    interaction_stats = remapped_interactions.groupBy("customer_id").agg(
        count("*").alias("interaction_count"),
        count_if(is_recovered).alias("recovered_interactions"),
        F.max("interaction_date").alias("last_interaction_at"),
    )
    revenue_stats = (
        remapped_transactions.filter(is_revenue())
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("total_revenue"),
            F.sum(when(is_recovered, col("amount"))).alias("recovered_revenue"),
        )
    )
    return (
        union_by_name([member_counts, interaction_stats, revenue_stats])
        .groupBy("customer_id")
        .agg(
            F.sum("member_ids").alias("member_ids"),
            zero_if_null(F.sum("interaction_count")).alias("interaction_count"),
            money_total("total_revenue").alias("total_revenue"),
            zero_if_null(F.sum("recovered_interactions")).alias(
                "recovered_interactions"
            ),
            money_total("recovered_revenue").alias("recovered_revenue"),
            F.max("last_interaction_at").alias("last_interaction_at"),
        )
    )
