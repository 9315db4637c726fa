"""Gaps between a customer's service visits.

Each gap is floored to whole days, so services on the same calendar day always have a gap of 0.
Services can therefore be pre-aggregated to a daily count and first and last timestamp before any
window runs, which limits each customer's window partition to one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from forecourt.functions.columns import zero_if_null
from forecourt.functions.events import is_service
from forecourt.functions.times import to_calendar_date, elapsed_days


def service_days(transactions: DataFrame) -> DataFrame:
    """Aggregate dated services to one row per customer and calendar day."""
    return (
        transactions.filter(is_service() & col("transaction_date").isNotNull())
        .groupBy(
            "customer_id", to_calendar_date("transaction_date").alias("service_day")
        )
        .agg(
            count("*").alias("services"),
            F.min("transaction_date").alias("first_service_at"),
            F.max("transaction_date").alias("last_service_at"),
        )
    )


def with_service_gaps(daily_services: DataFrame) -> DataFrame:
    """Add ``gap_days`` since the previous service; null on a customer's first service day."""
    window = Window.partitionBy("customer_id").orderBy("service_day")
    lagged = daily_services.withColumn("_previous", lag("last_service_at").over(window))
    gap = elapsed_days("_previous", "first_service_at")
    return lagged.withColumn("gap_days", gap).drop("_previous")


def mean_service_gap() -> Column:
    """Aggregate ``with_service_gaps`` rows to the mean gap; null with fewer than two services."""
    gap_count = F.sum("services") - 1
    return when(gap_count > 0, zero_if_null(F.sum("gap_days")) / gap_count)
