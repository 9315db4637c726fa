"""Measure data loss from cleaning: dropped facts, lost revenue and survivorship bias."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from forecourt.functions import events
from forecourt.functions.columns import money_total, zero_if_null
from forecourt.functions.times import days, instant, month_of
from forecourt.operators.frames import null_safe_join, union_by_name
from forecourt.operators.membership import filter_by_keys, requires_large_shuffle
from forecourt.operators.skew import lookup_join
from forecourt.rules import AS_OF, INACTIVE_DAYS
from forecourt.sources.schemas import EVENT_DATE_COLUMNS, with_optional_columns
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import (
    distinct_customer_ids,
    registrations,
    with_known_flag,
)
from forecourt.warehouse.features import interaction_aggregates

log = logging.getLogger(__name__)


def surviving_profile_counts(customers: DataFrame) -> DataFrame:
    """Count the dimension rows for each id in the raw customer master, including the null id."""
    return profile_counts(customers, registrations(customers))


def profile_counts(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each id in ``records``, including null, with its dimension row count, ``profiles``."""
    record_ids = records.select("customer_id", lit(0).alias("profiles"))
    dimension_ids = dimension.select("customer_id", lit(1).alias("profiles"))
    grouped = union_by_name([record_ids, dimension_ids]).groupBy("customer_id")
    return grouped.agg(F.sum("profiles").alias("profiles"))


def orphan_summary(customers: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row counting all interactions, orphan interactions and distinct unknown ids.

    An orphan is an interaction whose customer id is not in the raw master. Interactions of a
    dropped duplicate are not orphans, although cleaning drops them too.
    """
    id_counts = interactions.groupBy("customer_id").count()
    is_orphan = ~col("is_known")
    return with_known_flag(id_counts, customers).agg(
        zero_if_null(F.sum("count")).alias("interaction_count"),
        zero_if_null(F.sum(when(is_orphan, col("count")))).alias("orphan_count"),
        count_if(is_orphan & col("customer_id").isNotNull()).alias("unknown_ids"),
    )


def warn_of_orphans(summary: Row) -> None:
    """Log a warning if the ``orphan_summary`` row reports any orphans."""
    if summary.orphan_count:
        log.warning(
            "%d of %d interactions have no customer in the master (%d unknown ids)",
            summary.orphan_count,
            summary.interaction_count,
            summary.unknown_ids,
        )


def dropped_facts(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the full fact rows dropped by cleaning, with a ``reason`` column.

    ``profiles`` is the output of ``surviving_profile_counts`` or ``profile_counts``.
    """
    if requires_large_shuffle(facts, profiles):
        # Most facts are retained and need no reason, so filter them out before the join.
        has_profile = col("profiles") > 0
        facts = filter_by_keys(
            facts, profiles.filter(has_profile), "customer_id", "left_anti"
        )
        profiles = materialize(profiles.filter(~has_profile))
    joined = lookup_join(facts, profiles, "customer_id", "left", null_safe=True)
    reason = (
        when(col("customer_id").isNull(), "missing_id")
        .when(col("profiles").isNotNull(), "dropped_duplicate")
        .otherwise("unknown_customer")
    )
    return (
        joined.filter(zero_if_null("profiles") == 0)
        .withColumn("reason", reason)
        .drop("profiles")
    )


def to_common_fact_schema(
    facts: DataFrame, name: str, *extra_columns: str
) -> DataFrame:
    """Project 'interactions' or 'transactions' to a common schema, plus any ``extra_columns``."""
    return with_optional_columns(facts, f"raw_{name}").select(
        lit(name).alias("table_name"),
        col(f"{name.removesuffix('s')}_id").alias("fact_id"),
        "customer_id",
        col(EVENT_DATE_COLUMNS[name]).alias("event_date"),
        "loaded_at",
        *extra_columns,
    )


def trace_revenue(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile monthly revenue from the raw transactions to the feature table.

    Raw revenue is split into unknown-id, dropped-duplicate and clean revenue. The feature table
    excludes clean revenue with a null id, and counts the revenue of an id with several dimension
    rows once per row.
    """
    monthly_revenue = (
        transactions.filter(events.is_revenue())
        .groupBy("customer_id", month_of("transaction_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    profile_count = col("profiles")
    has_id = col("customer_id").isNotNull()

    def sum_revenue(condition: Column, multiplier: Column | int = 1) -> Column:
        return money_total(when(condition, col("amount") * multiplier))

    return (
        null_safe_join(
            monthly_revenue,
            surviving_profile_counts(customers),
            ["customer_id"],
            "left",
        )
        .groupBy("month")
        .agg(
            money_total("amount").alias("raw_revenue"),
            sum_revenue(profile_count.isNull()).alias("unknown_revenue"),
            sum_revenue(profile_count == 0).alias("duplicate_revenue"),
            sum_revenue(profile_count > 0).alias("clean_revenue"),
            sum_revenue((profile_count > 0) & ~has_id).alias("unassigned_revenue"),
            sum_revenue((profile_count > 1) & has_id, profile_count - 1).alias(
                "doubled_revenue"
            ),
            sum_revenue(has_id, profile_count).alias("feature_revenue"),
        )
    )


def survivorship_bias(
    customers: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare activity across retained, dropped-duplicate and unknown ids with interactions."""
    interaction_stats = (
        interactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count("*").alias("interactions"), *interaction_aggregates(instant(as_of)))
    )
    buyers = distinct_customer_ids(
        transactions.filter(events.is_purchase())
    ).withColumn("buyer", lit(True))
    profile_count = col("profiles")
    population = (
        when(profile_count > 0, "kept")
        .when(profile_count == 0, "duplicate")
        .otherwise("unknown")
    )
    is_inactive = col("last_interaction_at") < instant(as_of) - days(INACTIVE_DAYS)
    response_rate = try_divide(F.sum("campaign_responses"), F.sum("campaign_contacts"))
    total_interactions = F.sum(F.sum("interactions")).over(Window.partitionBy())
    return (
        interaction_stats.join(
            surviving_profile_counts(customers), "customer_id", "left"
        )
        .join(buyers, "customer_id", "left")
        .groupBy(population.alias("population"))
        .agg(
            count("*").alias("customers"),
            F.sum("interactions").alias("interactions"),
            (F.sum("interactions") / total_interactions).alias("interaction_share"),
            (count_if(is_inactive) / count("*")).alias("inactive_share"),
            (count("buyer") / count("*")).alias("buyer_share"),
            response_rate.alias("response_rate"),
        )
    )
