"""Repairable feed issues: duplicate rows, malformed IDs and missing webhook events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct, trim

from forecourt.functions.columns import named
from forecourt.functions.events import is_test_drive
from forecourt.rules import TEST_DRIVE
from forecourt.sources.webhooks import valid_events
from forecourt.warehouse.cleaning import distinct_customer_ids


def latest_versions(facts: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded row per ``key``, with the key's row count in ``arrivals``.

    Cleaning keeps duplicate and resent rows, so they are double-counted in revenue and features.
    Run this before cleaning to deduplicate them. Rows with a null key cannot be matched and are
    all kept. Ties on ``loaded_at`` are broken by the remaining columns, with nulls sorting lowest.
    """
    other_columns = [
        named(name) for name in facts.columns if name not in (key, "loaded_at")
    ]
    latest = (
        facts.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(struct("loaded_at", *other_columns)).alias("_latest"),
            count("*").alias("arrivals"),
        )
        .select(key, "_latest.*", "arrivals")
    )
    return (
        facts.filter(col(key).isNull())
        .withColumn("arrivals", lit(1))
        .unionByName(latest)
    )


def repairable_ids(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Find unknown IDs that match exactly one ``master_id`` after trimming and lowercasing.

    Cleaning drops these facts, and shadow profiles would create a duplicate identity for them.
    """
    master_ids = (
        distinct_customer_ids(customers)
        .groupBy(_normalized_id())
        .agg(F.min("customer_id").alias("master_id"), count("*").alias("spellings"))
        .filter(col("spellings") == 1)
    )
    return (
        facts.groupBy("customer_id")
        .agg(count("*").alias("row_count"))
        .select("*", _normalized_id())
        .join(master_ids, "folded_id")
        .filter(col("customer_id") != col("master_id"))
        .select("customer_id", "master_id", "row_count")
    )


def find_drives_without_webhook(
    transactions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Find test drives since the start of the webhook feed that have no valid webhook event.

    These never reach the follow-up stream, so their emails must be requested manually.
    """
    feed_start = deliveries.agg(F.min("received_at")).scalar()
    webhook_drives = (
        valid_events(deliveries)
        .filter(col("event_type") == TEST_DRIVE)
        .select("transaction_id", lit(True).alias("announced"))
        .distinct()
    )
    return (
        transactions.filter(is_test_drive() & (col("transaction_date") >= feed_start))
        .filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("transaction_date").alias("driven_at"),
        )
        .join(webhook_drives, "transaction_id", "left")
        .filter(col("announced").isNull())
        .drop("announced")
    )


def _normalized_id() -> Column:
    return lower(trim("customer_id")).alias("folded_id")
