"""RFM scoring, revenue aggregates and sales funnel conversion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, median, when

from forecourt.functions import events
from forecourt.functions.columns import money_total
from forecourt.functions.times import days, elapsed_days, instant, month_of
from forecourt.operators.frames import union_by_name
from forecourt.operators.ranks import bucket_index, quantile_boundaries
from forecourt.operators.sequences import with_running_aggregates
from forecourt.rules import AS_OF, CONVERSION_DAYS
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import (
    distinct_customer_ids,
    filter_to_known_customers,
    one_row_per_id,
)
from forecourt.warehouse.reports import first_transaction_after

_RFM_BUCKETS = 5


def rfm_scores(
    dimension: DataFrame, transactions: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by exact quintile.

    Tied values receive the same score. Only the twelve quintile boundaries are computed across
    buyers, which avoids a global ranking.
    """
    last_purchase = F.max("transaction_date")
    totals = (
        transactions.filter(events.is_purchase())
        .groupBy("customer_id")
        .agg(
            elapsed_days(last_purchase, instant(as_of)).alias(
                "days_since_last_purchase"
            ),
            count("*").alias("purchase_count"),
            money_total(events.revenue()).alias("total_revenue"),
        )
        .filter(col("days_since_last_purchase").isNotNull())
    )
    buyers = materialize(filter_to_known_customers(totals, dimension))
    metrics = {
        "r_score": -col("days_since_last_purchase"),
        "f_score": col("purchase_count"),
        "m_score": col("total_revenue"),
    }
    boundaries = quantile_boundaries(buyers, metrics, _RFM_BUCKETS)
    return buyers.withColumns(
        {
            score: 1 + bucket_index(metric, boundaries[score])
            for score, metric in metrics.items()
        }
    )


def build_revenue_cube(dimension: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build a cube of purchases, distinct buyers and revenue by state, segment and month.

    ``total_level`` is a bitmask of the rolled-up dimensions (state = 4, segment = 2, month = 1)
    that distinguishes subtotals from null values. Each buyer has one state and one segment, so
    buyer counts are additive across both; only the all-months total needs an extra row per buyer.
    """
    purchases = transactions.filter(events.is_revenue()).select(
        "customer_id", "amount", month_of("transaction_date").alias("month")
    )
    per_buyer = purchases.groupingSets(
        [["customer_id", "month"], ["customer_id"]], "customer_id", "month"
    ).agg(
        grouping("month").alias("all_months"),
        count("*").alias("purchases"),
        lit(1).alias("buyers"),
        F.sum("amount").alias("revenue"),
    )
    agg_exprs = [
        F.sum("purchases").alias("purchases"),
        F.sum("buyers").alias("buyers"),
        money_total("revenue").alias("revenue"),
    ]
    period_cols = ["month", "all_months"]
    base_aggregates = (
        per_buyer.join(one_row_per_id(dimension, "state", "segment"), "customer_id")
        .groupBy("state", "segment", *period_cols)
        .agg(*agg_exprs)
    )
    grouping_sets = [["state", "segment"], ["state"], ["segment"], []]
    grouping_id = 4 * grouping("state") + 2 * grouping("segment") + col("all_months")
    return (
        base_aggregates.groupingSets(
            [cols + period_cols for cols in grouping_sets],
            "state",
            "segment",
            *period_cols
        )
        .agg(grouping_id.cast("int").alias("total_level"), *agg_exprs)
        .select(
            "total_level", "state", "segment", "month", "purchases", "buyers", "revenue"
        )
    )


def get_test_drive_outcomes(
    dimension: DataFrame, transactions: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Return distinct test drives, with ``purchased_at`` if they converted within ``within_days``.

    This is a forward as-of join: in descending time order, the last purchase seen is the next one
    chronologically. Test drives sort first on ties, so the purchase must be strictly later.
    """
    sales_events = (
        transactions.filter(events.is_test_drive() | events.is_purchase())
        .filter(col("transaction_date").isNotNull())
        .select(
            "customer_id", "transaction_date", events.is_purchase().alias("is_purchase")
        )
    )
    event_time = col("transaction_date")
    next_purchase_at = col("next_purchase_at")
    return (
        with_running_aggregates(
            sales_events,
            "customer_id",
            [event_time.desc(), "is_purchase"],
            latest={"next_purchase_at": when(col("is_purchase"), event_time)},
            among=distinct_customer_ids(dimension),
        )
        .filter(~col("is_purchase"))
        .select(
            "customer_id",
            event_time.alias("test_drive_at"),
            when(
                next_purchase_at <= event_time + days(within_days), next_purchase_at
            ).alias("purchased_at"),
        )
        .distinct()
    )


def drive_conversion(
    dimension: DataFrame, transactions: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute monthly test drive conversion within ``within_days`` and median days to purchase."""
    # The exact median keeps one counter per distinct value, bounded by the short conversion window.
    days_to_purchase = elapsed_days("test_drive_at", "purchased_at")
    return (
        get_test_drive_outcomes(dimension, transactions, within_days)
        .groupBy(month_of("test_drive_at").alias("month"))
        .agg(
            count("*").alias("test_drives"),
            count("purchased_at").alias("converted"),
            (count("purchased_at") / count("*")).alias("conversion_rate"),
            median(days_to_purchase).alias("median_days_to_purchase"),
        )
    )


def build_lead_funnel(
    dimension: DataFrame, interactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count customers per segment reaching interest, test drive, purchase and service, in order."""
    stage = (
        interactions.filter(
            events.is_interested() & col("interaction_date").isNotNull()
        )
        .groupBy("customer_id")
        .agg(F.min("interaction_date").alias("interested"))
    )
    stages = [stage]
    for prev_name, name, predicate in [
        ("interested", "test_driven", events.is_test_drive()),
        ("test_driven", "purchased", events.is_purchase()),
        ("purchased", "serviced", events.is_service()),
    ]:
        stage = first_transaction_after(
            stage, prev_name, transactions, predicate, name
        ).drop(prev_name)
        stages.append(stage)
    customers = one_row_per_id(dimension, "segment")
    milestones = union_by_name(stages)
    stage_counts = [
        count(name).alias(name) for name in milestones.drop("customer_id").columns
    ]
    return (
        union_by_name(
            [
                customers.withColumn("listed", lit(1)),
                milestones.join(customers, "customer_id"),
            ]
        )
        .groupBy("segment")
        .agg(count("listed").alias("customers"), *stage_counts)
    )
