"""Per-customer event timelines combining interactions and transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from forecourt.functions.columns import MONEY_TYPE, MONEY_TOTAL_TYPE, zero_if_null
from forecourt.functions.events import revenue
from forecourt.functions.times import elapsed_days
from forecourt.operators.sequences import with_running_aggregates
from forecourt.warehouse.cleaning import distinct_customer_ids

_EVENT_COLUMNS = ("event_at", "source", "event_id", "detail", "revenue")


def customer_timeline(
    dimension: DataFrame, interactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return dated events with their position, days since the prior event and running revenue."""
    interaction_events = interactions.select(
        "customer_id",
        "interaction_date",
        lit("interaction"),
        "interaction_id",
        "outcome",
        lit(0).cast(MONEY_TYPE),
    )
    transaction_events = transactions.select(
        "customer_id",
        "transaction_date",
        lit("transaction"),
        "transaction_id",
        "transaction_type",
        zero_if_null(revenue()).cast(MONEY_TYPE),
    )
    all_events = interaction_events.union(transaction_events).toDF(
        "customer_id", *_EVENT_COLUMNS
    )
    history = with_running_aggregates(
        all_events.filter(col("event_at").isNotNull()),
        "customer_id",
        [asc_nulls_last(name) for name in _EVENT_COLUMNS],
        totals={"earlier_events": lit(1), "earlier_revenue": col("revenue")},
        latest={"previous_at": col("event_at")},
        among=distinct_customer_ids(dimension),
    )
    return history.select(
        "customer_id",
        (col("earlier_events") + 1).alias("position"),
        *_EVENT_COLUMNS,
        elapsed_days("previous_at", "event_at").alias("days_since_previous"),
        (col("earlier_revenue") + col("revenue"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_revenue"),
    )
