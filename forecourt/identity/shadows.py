"""Shadow profiles: placeholders (inferred members) for ids not yet in the customer master.

Without them, cleaning discards these ids' interactions, and the churn model never sees prospects
who leave before they finish registering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl2, struct, when

from forecourt.functions.columns import zero_if_null
from forecourt.functions.times import elapsed_days
from forecourt.operators.frames import union_by_name
from forecourt.sources.schemas import CUSTOMERS
from forecourt.warehouse.cleaning import normalize_contacts, with_known_flag

# Sort key for an id's official records; the highest value is the latest version.
SYNC_VERSION = ("synced_at", "sync_id")
PROFILE_ATTRIBUTES = tuple(name for name in CUSTOMERS.names if name != "customer_id")


def build_placeholders(customers: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``first_seen`` and the interaction count for each id missing from the raw master.

    Checking against the raw master prevents ids removed by deduplication from becoming
    placeholders.
    """
    activity = (
        interactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("interaction_date").alias("first_seen"),
            count("*").alias("interaction_count"),
        )
    )
    return (
        with_known_flag(activity, customers).filter(~col("is_known")).drop("is_known")
    )


def add_shadow_customers(
    dimension: DataFrame, customers: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Append placeholder rows to the dimension, flagged by ``is_shadow``."""
    placeholders = build_placeholders(customers, interactions).select(
        "customer_id",
        col("first_seen").alias("created_at"),
        lit(False).alias("is_duplicate_email"),
        lit(True).alias("is_shadow"),
    )
    return union_by_name([dimension.withColumn("is_shadow", lit(False)), placeholders])


def latest_official_record(*attributes: str) -> Column:
    """Aggregate a group to its latest official record as a struct, or null if it has none."""
    return F.max(when(col("sync_id").isNotNull(), struct(*SYNC_VERSION, *attributes)))


def upsert_official_records(profiles: DataFrame, sync_records: DataFrame) -> DataFrame:
    """Upsert official records into placeholders or into a previous result of this function.

    The latest official record overwrites all attributes, even with nulls, and the placeholder's
    history is preserved. ``wait_days`` counts the days from ``first_seen`` to the first sync. Only
    min and max aggregates are used, so the upsert is idempotent and order-independent.
    """
    official = normalize_contacts(sync_records).withColumn(
        "first_synced_at", col("synced_at")
    )
    has_record = col("sync_id").isNotNull()
    has_history = col("interaction_count") > 0
    status = (
        when(~has_record, "shadow").when(has_history, "merged").otherwise("official")
    )
    return (
        union_by_name([profiles, official])
        .groupBy("customer_id")
        .agg(
            latest_official_record(*PROFILE_ATTRIBUTES).alias("record"),
            F.min("first_seen").alias("first_seen"),
            zero_if_null(F.max("interaction_count")).alias("interaction_count"),
            F.min("first_synced_at").alias("first_synced_at"),
        )
        .select("*", "record.*")
        .withColumn("created_at", nvl2("sync_id", "created_at", "first_seen"))
        .select(
            *CUSTOMERS.names,
            status.alias("status"),
            "first_seen",
            "interaction_count",
            elapsed_days("first_seen", "first_synced_at").alias("wait_days"),
            "first_synced_at",
            *SYNC_VERSION,
        )
    )
