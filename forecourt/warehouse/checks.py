"""Data quality checks on the output tables. Each returns one row and runs even if others fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from forecourt.functions.columns import MONEY_TOTAL_TYPE, money_total, zero_if_null
from forecourt.functions.events import is_revenue
from forecourt.operators.frames import join_single_rows, union_by_name
from forecourt.warehouse.star import Star
from forecourt.warehouse.summaries import FactSummaries, summarize_facts

# Maps each check to its (observed, expected) metrics; None means the expected value is 0.
_CHECKS = {
    "unique_emails": ("emails", "profiles"),
    "interaction_orphans": ("interaction_orphans", None),
    "transaction_orphans": ("transaction_orphans", None),
    "negative_durations": ("negative_durations", None),
    "feature_grain": ("feature_rows", "profiles"),
    "revenue_reconciled": ("feature_revenue", "revenue"),
}


def run_checks(star: Star, summaries: FactSummaries | None = None) -> DataFrame:
    """Run all six checks, returning ``check_name``, ``observed``, ``expected`` and ``passed``.

    Null emails are not counted, so they fail ``unique_emails``. Orphan checks use null-safe id
    matching. Facts are read only through their ``summaries``, which the caller may precompute.
    """
    dimension, interactions, transactions, features = star
    metrics = join_single_rows(
        dimension.agg(count_distinct("email").alias("emails")),
        _fact_metrics(
            dimension, summaries or summarize_facts(interactions, transactions)
        ),
        features.agg(
            F.count("*").alias("feature_rows"),
            F.sum("total_revenue").alias("feature_revenue"),
        ),
    )
    results = []
    for name, metric_pair in _CHECKS.items():
        observed, expected = (
            zero_if_null(metric or lit(0)).cast(MONEY_TOTAL_TYPE)
            for metric in metric_pair
        )
        label = lit(name).alias("check_name")
        results.append(
            struct(label, observed.alias("observed"), expected.alias("expected"))
        )
    report = metrics.select(inline(array(*results)))
    return report.withColumn("passed", col("observed") == col("expected"))


def revenue_by_customer(transactions: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate fact revenue, feature revenue and feature rows per id. Null ids form one group."""
    facts = transactions.filter(is_revenue()).select("customer_id", "amount")
    feature_revenue = features.select(
        "customer_id", "total_revenue", lit(True).alias("is_feature")
    )
    return (
        union_by_name([facts, feature_revenue])
        .groupBy("customer_id")
        .agg(
            money_total("amount").alias("fact_revenue"),
            money_total("total_revenue").alias("feature_revenue"),
            F.count("is_feature").alias("feature_rows"),
        )
    )


def revenue_discrepancies(customer_revenue: DataFrame) -> DataFrame:
    """Return the absolute revenue ``discrepancy`` overall and for each mismatched customer.

    Offsetting errors cancel out in the total, but the affected customers are still listed.
    """
    total = customer_revenue.agg(
        lit("total").alias("scope"),
        money_total("fact_revenue").alias("fact_revenue"),
        money_total("feature_revenue").alias("feature_revenue"),
        zero_if_null(F.sum("feature_rows")).alias("feature_rows"),
    )
    discrepancy = F.abs(col("fact_revenue") - col("feature_revenue")).cast(
        MONEY_TOTAL_TYPE
    )
    mismatches = customer_revenue.filter(discrepancy > 0).select(
        lit("customer").alias("scope"), "*"
    )
    return union_by_name([mismatches, total]).withColumn("discrepancy", discrepancy)


def _fact_metrics(dimension: DataFrame, summaries: FactSummaries) -> DataFrame:
    """Compute metrics from a union of the dimension and summaries to avoid a join per check."""
    dfs = [
        dimension.select("customer_id", lit(1).alias("profiles")),
        summaries.contacts.withColumnRenamed("fact_rows", "interaction_rows"),
        summaries.sales.withColumnRenamed("fact_rows", "transaction_rows"),
    ]
    totals = [
        F.sum(name).alias(name)
        for name in ("profiles", "negative_durations", "revenue")
    ]
    orphan_counts = {
        f"{fact_type}_orphans": when(
            F.count("profiles") == 0, F.sum(f"{fact_type}_rows")
        )
        for fact_type in ("interaction", "transaction")
    }
    return (
        union_by_name(dfs)
        .groupBy("customer_id")
        .agg(*totals, *(count.alias(name) for name, count in orphan_counts.items()))
        .agg(*totals, *(F.sum(name).alias(name) for name in orphan_counts))
    )
