"""Service interval statistics and survival analysis of time to first service."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, product, sqrt, try_divide

from forecourt.functions.columns import zero_if_null
from forecourt.functions.events import is_service
from forecourt.functions.times import elapsed_days, instant
from forecourt.rules import AS_OF
from forecourt.warehouse.cleaning import filter_to_known_customers, one_row_per_id
from forecourt.warehouse.reports import first_purchases, first_transaction_after
from forecourt.warehouse.services import (
    mean_service_gap,
    service_days,
    with_service_gaps,
)


def compute_service_cadence(
    dimension: DataFrame, transactions: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute interval statistics and an overdue flag for customers with two or more services."""
    past_transactions = transactions.filter(col("transaction_date") < instant(as_of))
    gap = zero_if_null("gap_days")
    gap_count = F.sum("services") - 1
    # Same-day gaps are zero and have no row, so the variance is computed from exact sums.
    variance = try_divide(
        gap_count * F.sum(gap * gap) - F.sum(gap) ** 2, gap_count * (gap_count - 1.0)
    )
    return (
        with_service_gaps(
            filter_to_known_customers(service_days(past_transactions), dimension)
        )
        .groupBy("customer_id")
        .agg(
            F.sum("services").alias("service_count"),
            mean_service_gap().alias("mean_gap_days"),
            sqrt(variance).alias("stddev_gap_days"),
            F.max(gap).alias("max_gap_days"),
            elapsed_days(F.max("last_service_at"), instant(as_of)).alias(
                "days_since_last_service"
            ),
        )
        .filter(col("service_count") >= 2)
        .withColumn("is_overdue", col("days_since_last_service") > col("mean_gap_days"))
    )


def estimate_service_return_curve(
    dimension: DataFrame, transactions: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of a first service by each elapsed day, per segment.

    Buyers who have not returned are right-censored at ``as_of``, so recent buyers do not bias
    the curve downward.
    """
    past_transactions = transactions.filter(col("transaction_date") < instant(as_of))
    buyers = first_purchases(past_transactions).join(
        one_row_per_id(dimension, "segment"), "customer_id"
    )
    first_services = first_transaction_after(
        first_purchases(past_transactions),
        "first_purchase_date",
        past_transactions,
        is_service(),
        "returned_at",
    ).drop("first_purchase_date")
    observed_days = elapsed_days(
        "first_purchase_date", coalesce("returned_at", instant(as_of))
    )
    per_day = (
        buyers.join(first_services, "customer_id", "left")
        .groupBy("segment", observed_days.alias("elapsed_days"))
        .agg(count("*").alias("buyers"), count("returned_at").alias("returned"))
    )
    segment_window = Window.partitionBy("segment")
    survival_factor = 1 - col("returned") / col("at_risk")
    return (
        per_day.withColumn(
            "at_risk",
            F.sum("buyers").over(segment_window.orderBy(desc("elapsed_days"))),
        )
        .filter(col("returned") > 0)
        .select("segment", "elapsed_days", "at_risk", "returned")
        .withColumn(
            "return_probability",
            1 - product(survival_factor).over(segment_window.orderBy("elapsed_days")),
        )
    )
