"""Build the customer dimension and the two fact tables from raw extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from forecourt.functions.columns import named, nulls_last_key
from forecourt.functions.contacts import normalize_email, normalize_phone
from forecourt.functions.events import is_purchase
from forecourt.operators.frames import null_safe_join
from forecourt.operators.membership import filter_by_keys

# Deduplication keeps the earliest registration. The other columns are deterministic tie-breakers.
_SURVIVOR_ORDER = (
    "created_at",
    "customer_id",
    "phone",
    "birth_date",
    "state",
    "segment",
)


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Normalize the ``email`` and ``phone`` columns."""
    return customers.withColumns(
        {"email": normalize_email("email"), "phone": normalize_phone("phone")}
    )


def build_dimension(
    customers: DataFrame, *, merge_missing_emails: bool = True
) -> DataFrame:
    """Deduplicate customers by normalized email, keeping whole records including extra columns.

    ``is_duplicate_email`` marks records that had duplicates. By default, null emails form one
    group and empty emails another; with ``merge_missing_emails=False`` each such record is kept as
    a separate customer.

    Survivors are selected with an aggregate rather than a window, so an address shared by millions
    of records is reduced to one row per task before the shuffle.
    """
    normalized = normalize_contacts(customers.drop("is_duplicate_email"))
    if merge_missing_emails:
        return _survivors(normalized)
    has_email = coalesce(col("email") != "", lit(False))
    without_email = normalized.filter(~has_email).withColumn(
        "is_duplicate_email", lit(False)
    )
    return _survivors(normalized.filter(has_email)).unionByName(without_email)


def registrations(customers: DataFrame) -> DataFrame:
    """Return only the dimension's ``customer_id`` and ``created_at``, which suffice for most jobs.

    These are the first survivorship sort keys, so no other column is read, cleaned or shuffled.
    """
    record = struct("customer_id", "created_at")
    return (
        customers.groupBy(normalize_email("email").alias("email"))
        .agg(
            min_by(record, nulls_last_key("created_at", "customer_id")).alias(
                "survivor"
            )
        )
        .select("survivor.*")
    )


def distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct customer ids. Ids may be duplicated or null, even in the dimension."""
    return customers.select("customer_id").distinct()


def one_row_per_id(dimension: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per non-null id, with the minimum non-null value of each attribute."""
    grouped = dimension.filter(col("customer_id").isNotNull()).groupBy("customer_id")
    return grouped.agg(*(F.min(name).alias(name) for name in attributes))


def filter_to_known_customers(summaries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Keep rows whose non-null id is in the dimension. Intended for tables with few rows per id.

    Cleaning keeps or drops all of a customer's facts together, so a job can aggregate raw facts
    per customer first and filter afterwards, shuffling summaries instead of facts.

    The inner join is intentional. Catalyst may push a semi or anti join below the aggregate, which
    would shuffle every fact row and send all rows for a hot key to a single task.
    """
    return summaries.join(distinct_customer_ids(dimension), "customer_id")


def with_known_flag(summaries: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``is_known`` to a table with few rows per id, using a null-safe join."""
    known_ids = distinct_customer_ids(customers).withColumn("is_known", lit(True))
    return null_safe_join(summaries, known_ids, ["customer_id"], "left").fillna(
        {"is_known": False}
    )


def drop_orphans(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Keep facts whose id is in the dimension. The null-safe semi join never duplicates rows."""
    return filter_by_keys(facts, dimension, "customer_id", "left_semi")


def valid_duration() -> Column:
    """Return the interaction duration, or null if it is negative or NaN. Zero is valid."""
    duration = col("duration_seconds")
    return when((duration >= 0) & ~isnan(duration), duration)


def clean_interactions(interactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the interaction fact table by dropping orphans and nulling invalid durations."""
    return drop_orphans(interactions, dimension).withColumn(
        "duration_seconds", valid_duration()
    )


def clean_transactions(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the transaction fact table by dropping orphans and flagging zero-amount purchases."""
    matched = drop_orphans(transactions, dimension)
    is_free_purchase = is_purchase() & (col("amount") == 0)
    return matched.withColumn("amount_flag", coalesce(is_free_purchase, lit(False)))


CLEANERS = {"interactions": clean_interactions, "transactions": clean_transactions}


def _survivors(customers: DataFrame) -> DataFrame:
    attributes = [name for name in customers.columns if name != "email"]
    extra_columns = [named(name) for name in attributes if name not in _SURVIVOR_ORDER]
    tie_breakers = [to_json(struct(*extra_columns))] if extra_columns else []
    survivor = min_by(
        struct(*map(named, attributes)), nulls_last_key(*_SURVIVOR_ORDER, *tie_breakers)
    )
    deduplicated = customers.groupBy("email").agg(
        survivor.alias("_survivor"), (count("*") > 1).alias("is_duplicate_email")
    )
    return deduplicated.select("email", "_survivor.*", "is_duplicate_email").select(
        *map(named, customers.columns), "is_duplicate_email"
    )
