"""Point-in-time snapshots of the churn features, labelled with subsequent inactivity."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from forecourt.functions.columns import zero_if_null
from forecourt.functions.events import is_purchase, is_test_drive
from forecourt.functions.times import days, instant
from forecourt.operators.frames import union_by_name
from forecourt.operators.sizing import estimate_task_count
from forecourt.rules import ACTIVE_DAYS, AS_OF, INACTIVE_DAYS
from forecourt.warehouse import features
from forecourt.warehouse.services import service_days, with_service_gaps


def feature_snapshots(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    snapshot_times: Sequence[datetime],
    observed_until: datetime = AS_OF,
) -> DataFrame:
    """Compute features per ``as_of`` and customer registered by then, using only earlier facts.

    ``went_inactive`` is true if the customer had no interaction in the 180 days from ``as_of``.
    It is null if that label window extends past ``observed_until``.

    Additional snapshots need no extra scans of the facts. Facts are pre-aggregated per customer
    and period between consecutive window boundaries of all snapshots, and each snapshot combines
    its periods. No period crosses a boundary, so its latest event time, ``until``, determines
    which snapshots include it. Customer ids are counted up front so that the number of tasks,
    rather than their size, grows with the number of customers and snapshots.
    """
    snapshot_times = sorted(set(snapshot_times))
    if any(as_of.time() != time.min for as_of in snapshot_times):
        raise ValueError(
            "Snapshots are taken at midnight, because services are summed by day."
        )
    registrations = (
        dimension.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(coalesce("created_at", instant(datetime.min))).alias("until"))
        .withColumn("registrations", lit(1))
    )
    daily_services = with_service_gaps(service_days(transactions)).select(
        "customer_id", "services", "gap_days", col("last_service_at").alias("until")
    )
    period_totals = union_by_name(
        [
            registrations,
            _interactions_by_period(interactions, snapshot_times),
            _sales_by_period(transactions, snapshot_times),
            daily_services,
        ]
    )
    ids = union_by_name(
        df.select("customer_id") for df in (dimension, interactions, transactions)
    )
    (num_customers,) = ids.agg(approx_count_distinct("customer_id")).first()
    num_partitions = estimate_task_count(
        dimension.sparkSession, num_customers * len(snapshot_times)
    )
    return _aggregate_snapshots(
        period_totals, snapshot_times, observed_until, num_partitions
    )


def _period_index(time_col: str, boundaries: Sequence[datetime]) -> Column:
    return sum(
        (col(time_col) >= instant(boundary)).cast("int") for boundary in set(boundaries)
    )


def _interactions_by_period(
    interactions: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    offsets = (-ACTIVE_DAYS, 0, INACTIVE_DAYS)
    boundaries = [
        as_of + timedelta(days=offset) for as_of in snapshot_times for offset in offsets
    ]
    # Using each interaction's own date as as_of counts them all as recent. The actual recency
    # filter is applied later, per snapshot.
    aggregates = features.interaction_aggregates(as_of=col("interaction_date"))
    return (
        interactions.filter(col("interaction_date") < instant(max(boundaries)))
        .groupBy(
            "customer_id",
            _period_index("interaction_date", boundaries).alias("stretch"),
        )
        .agg(*aggregates)
        .withColumn("until", col("last_interaction_at"))
        .drop("stretch")
    )


def _sales_by_period(
    transactions: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    return (
        transactions.filter(is_purchase() | is_test_drive())
        .filter(col("transaction_date") < instant(max(snapshot_times)))
        .groupBy(
            "customer_id",
            _period_index("transaction_date", snapshot_times).alias("stretch"),
        )
        .agg(
            *features.transaction_aggregates(), F.max("transaction_date").alias("until")
        )
        .drop("stretch")
    )


def _aggregate_snapshots(
    period_totals: DataFrame,
    snapshot_times: Sequence[datetime],
    observed_until: datetime,
    num_partitions: int,
) -> DataFrame:
    as_of = col("as_of")
    until = col("until")
    interaction_count = col("recent_interactions")
    label_end = col("label_end")
    is_past = until < as_of
    measures = set(period_totals.columns) - {"customer_id", "until"}
    point_in_time_cols = {name: when(is_past, col(name)) for name in measures} | {
        "recent_interactions": when(
            is_past & (until >= col("recent_from")), interaction_count
        ),
        "later_interactions": when(~is_past, interaction_count),
    }
    snapshots = [
        struct(
            snapshot_time.alias("as_of"),
            (snapshot_time - days(ACTIVE_DAYS)).alias("recent_from"),
            (snapshot_time + days(INACTIVE_DAYS)).alias("label_end"),
        )
        for snapshot_time in map(instant, snapshot_times)
    ]
    # Repartition by customer first so rows are exploded and aggregated without another shuffle.
    totals = (
        period_totals.repartition(num_partitions, "customer_id")
        .select("*", inline(array(*snapshots)))
        .filter(is_past | (interaction_count.isNotNull() & (until < label_end)))
        .withColumns(point_in_time_cols)
        .groupBy("customer_id", "as_of")
        .agg(
            *features.combined_aggregates(),
            F.sum("later_interactions").alias("later_interactions"),
            count("registrations").alias("registrations"),
        )
    )
    is_inactive = zero_if_null("later_interactions") == 0
    is_observed = as_of <= instant(observed_until) - days(INACTIVE_DAYS)
    return (
        totals.filter(col("registrations") > 0)
        .withColumns(features.feature_columns(as_of))
        .withColumn("went_inactive", when(is_observed, is_inactive))
        .select("as_of", "customer_id", *features.FEATURES, "went_inactive")
    )
