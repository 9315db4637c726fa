"""Reconcile CRM transactions with dealer logs. CRM timestamps are the source of truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    every,
    isnull,
    lit,
    some,
    struct,
    when,
)

from forecourt.functions.columns import money_total
from forecourt.functions.times import elapsed_seconds
from forecourt.operators.frames import union_by_name
from forecourt.operators.ranks import exact_median
from forecourt.sources.scratch import materialize

_SECONDS_PER_HOUR = 3600


def resolve_transaction_times(
    transactions: DataFrame, dealer_logs: DataFrame
) -> DataFrame:
    """Return one timestamp per transaction id in either system, preferring CRM to dealer time."""
    crm = transactions.select(
        "transaction_id", "transaction_date", lit(True).alias("is_crm")
    )
    dealer_entries = dealer_logs.select(
        "transaction_id", "logged_at", lit(False).alias("is_crm")
    )
    found_in = (
        when(every("is_crm"), "crm").when(some("is_crm"), "both").otherwise("dealer")
    )
    crm_time = col("crm_time")
    dealer_time = col("dealer_time")
    source = when(crm_time.isNotNull(), "crm").when(dealer_time.isNotNull(), "dealer")
    return (
        union_by_name([crm, dealer_entries])
        .filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            found_in.alias("found_in"),
            F.min("transaction_date").alias("crm_time"),
            F.min("logged_at").alias("dealer_time"),
        )
        .withColumns(
            {"trusted_time": coalesce(crm_time, dealer_time), "time_source": source}
        )
    )


def clock_skew(transactions: DataFrame, dealer_logs: DataFrame) -> DataFrame:
    """Return each dealer's clock skew (dealer minus CRM) and count of transactions not in CRM."""
    crm = transactions.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("crm_time"), lit(True).alias("in_crm")
    )
    dealer_entries = dealer_logs.groupBy("dealer_code", "transaction_id").agg(
        F.min("logged_at").alias("dealer_time")
    )
    comparisons = materialize(
        dealer_entries.join(crm, "transaction_id", "left").select(
            "dealer_code",
            "in_crm",
            col("transaction_id").isNotNull().alias("has_id"),
            elapsed_seconds("crm_time", "dealer_time").alias("skew"),
        )
    )
    counts = comparisons.groupBy("dealer_code").agg(
        count_if("has_id").alias("transactions"),
        (count_if("has_id") - count("in_crm")).alias("missing_in_crm"),
        count("skew").alias("compared"),
        count_if(F.abs("skew") > _SECONDS_PER_HOUR).alias("off_by_over_an_hour"),
    )
    medians = exact_median(comparisons, "skew", by=["dealer_code"])
    return counts.join(medians, "dealer_code", "left").select(
        "dealer_code",
        "transactions",
        "missing_in_crm",
        "compared",
        col("median").alias("median_skew_seconds"),
        "off_by_over_an_hour",
    )


def compare_entries(transactions: DataFrame, dealer_logs: DataFrame) -> DataFrame:
    """Compare each dealer's latest entry per transaction id with the latest CRM version, if any.

    CRM rows with the same ``loaded_at`` are tie-broken by greatest amount, then greatest type.
    """
    crm = transactions.groupBy("transaction_id").agg(
        F.max(struct("loaded_at", "amount", "transaction_type")).alias("crm")
    )
    dealer_entries = dealer_logs.groupBy("dealer_code", "transaction_id").agg(
        F.max(struct("log_id", "amount", "transaction_type")).alias("dealer")
    )
    fields = {"type": "transaction_type", "amount": "amount"}
    columns = [
        col(source)[field].alias(f"{source}_{name}")
        for name, field in fields.items()
        for source in ("dealer", "crm")
    ]
    same_type, same_amount = (
        equal_null(f"dealer_{name}", f"crm_{name}") for name in fields
    )
    return (
        dealer_entries.join(crm, "transaction_id", "left")
        .select(
            "dealer_code",
            "transaction_id",
            *columns,
            col("crm").isNotNull().alias("in_crm"),
        )
        .withColumn("disagrees", col("in_crm") & ~(same_type & same_amount))
    )


def summarize_mismatches(comparisons: DataFrame) -> DataFrame:
    """Aggregate ``compare_entries`` output to mismatch counts and amount differences per dealer."""
    type_missing, amount_missing = (
        isnull(f"dealer_{name}") != isnull(f"crm_{name}") for name in ("type", "amount")
    )
    difference = col("dealer_amount") - col("crm_amount")
    return comparisons.groupBy("dealer_code").agg(
        count_if("in_crm").alias("compared"),
        count_if(col("dealer_type") != col("crm_type")).alias("type_mismatches"),
        count_if(difference != 0).alias("amount_mismatches"),
        count_if(col("in_crm") & (type_missing | amount_missing)).alias("one_sided"),
        count_if("disagrees").alias("disagreeing"),
        money_total(difference).alias("net_difference"),
        money_total(F.abs(difference)).alias("absolute_difference"),
    )
