"""Cohort retention, customer inactivity and win-back audiences."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    month,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from forecourt.functions import events
from forecourt.functions.columns import money_total, nulls_last_key, zero_if_null
from forecourt.functions.times import (
    day_bucket,
    to_calendar_date,
    days,
    elapsed_days,
    instant,
    month_of,
)
from forecourt.operators.frames import union_by_name
from forecourt.operators.ranks import value_ranks
from forecourt.operators.skew import lookup_join
from forecourt.rules import ACTIVE_DAYS, AS_OF, INACTIVE_DAYS, OPT_OUT
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import filter_to_known_customers

CONTACT_CHANNELS = ("sms", "email")


def cohort_retention(
    dimension: DataFrame, interactions: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the share of each monthly cohort with an interaction in each month since signup."""
    customer_cohorts = (
        dimension.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id")
        .agg(month_of(F.min("created_at")).alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        interactions.filter(col("interaction_date") < instant(as_of))
        .select("customer_id", month_of("interaction_date").alias("month"))
        .distinct()
        .join(customer_cohorts, "customer_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        (_month_index("month") - _month_index("cohort_month")).alias("months_since"),
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )


def inactivity_spells(
    dimension: DataFrame,
    interactions: DataFrame,
    as_of: datetime = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Find activity gaps longer than ``inactive_days`` and the contact that ended each, if any.

    Such a gap cannot fall within a single time bucket of ``inactive_days`` days, so only each
    bucket's first and last contact are needed. This leaves about two rows per customer per year.
    """
    event_time = col("interaction_date")
    buckets = (
        interactions.filter(event_time < instant(as_of))
        .groupBy("customer_id", day_bucket(event_time, inactive_days))
        .agg(
            F.min(event_time).alias("first_at"),
            min_by("channel", nulls_last_key(event_time, "channel")).alias(
                "first_channel"
            ),
            F.max(event_time).alias("silent_since"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_at")
    gap_end = coalesce("returned_at", instant(as_of))
    return (
        filter_to_known_customers(buckets, dimension)
        .withColumn("returned_at", lead("first_at").over(customer_window))
        .withColumn("return_channel", lead("first_channel").over(customer_window))
        .filter(gap_end > col("silent_since") + days(inactive_days))
        .withColumn("silent_days", elapsed_days("silent_since", gap_end))
        .select(
            "customer_id",
            "silent_since",
            "returned_at",
            "silent_days",
            "return_channel",
        )
    )


def compute_rolling_activity(
    dimension: DataFrame, interactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count seen, active and inactive customers as of the start of each day.

    A daily distinct count would replicate every interaction 90 times. Instead, each customer
    emits +1 on entering a state and -1 on leaving it, and the daily counts are running sums of
    those deltas.
    """
    start, end = lit(first_day), lit(last_day)
    deltas = _get_state_transitions(
        dimension, interactions.filter(to_calendar_date("interaction_date") < end)
    )
    date_spine = interactions.sparkSession.range(0, 1, numPartitions=1).select(
        explode(sequence(start, end)).alias("day")
    )
    running_window = Window.orderBy("as_of_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = ["seen_customers", "active_90d", "inactive_180d"]
    return (
        union_by_name([deltas.filter(col("day") <= end), date_spine])
        .groupBy(greatest("day", start).alias("as_of_day"))
        .agg(*(F.sum(state).alias(state) for state in states))
        .withColumns(
            {state: zero_if_null(F.sum(state).over(running_window)) for state in states}
        )
    )


def winback_audience(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    as_of: datetime = AS_OF,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return inactive buyers who never opted out, deduplicated by address and ranked by revenue."""
    inactive_customers = (
        interactions.groupBy("customer_id")
        .agg(
            F.max("interaction_date").alias("last_interaction_at"),
            count_if(col("outcome") == OPT_OUT).alias("opt_outs"),
        )
        .filter(col("last_interaction_at") < instant(as_of) - days(inactive_days))
        .filter(col("opt_outs") == 0)
        .withColumn(
            "days_inactive", elapsed_days("last_interaction_at", instant(as_of))
        )
    )
    buyers = (
        transactions.filter(events.is_revenue())
        .groupBy("customer_id")
        .agg(money_total("amount").alias("total_revenue"))
    )
    details = struct("contact_channel", "customer_id", "total_revenue", "days_inactive")
    audience = materialize(
        select_contact_addresses(dimension)
        .join(inactive_customers.join(buyers, "customer_id"), "customer_id")
        .groupBy("address")
        .agg(
            min_by(details, struct(-col("total_revenue"), "customer_id")).alias("best")
        )
        .select("address", "best.*")
    )
    higher_revenue_count = col("rows_total") - col("rows_below") - col("rows_equal")
    priorities = value_ranks(audience, "total_revenue").withColumn(
        "priority", higher_revenue_count + 1
    )
    return lookup_join(audience, priorities, "total_revenue").select(
        *audience.columns, "priority"
    )


def select_contact_addresses(dimension: DataFrame) -> DataFrame:
    """Select an address and channel per contactable row: SMS if it has a phone, otherwise email."""
    sms, email = CONTACT_CHANNELS
    address = coalesce("phone", when(col("email").contains("@"), col("email")))
    channel = when(col("phone").isNotNull(), sms).otherwise(email)
    return dimension.filter(address.isNotNull()).select(
        "customer_id", address.alias("address"), channel.alias("contact_channel")
    )


def _month_index(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)


def _get_state_transitions(dimension: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return state entry (+1) and exit (-1) deltas, with a null day for those that never occur."""
    # A customer cannot lapse within a bucket the size of the activity window.
    buckets = interactions.groupBy(
        "customer_id", day_bucket("interaction_date", ACTIVE_DAYS)
    ).agg(
        date_add(to_calendar_date(F.min("interaction_date")), 1).alias("active_from"),
        date_add(to_calendar_date(F.max("interaction_date")), 1).alias("silent_from"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("active_from")
    activity_periods = filter_to_known_customers(buckets, dimension).withColumns(
        {
            "is_new": (row_number().over(customer_window) == 1).cast("int"),
            "back_on": lead("active_from").over(customer_window),
        }
    )

    def build_delta(
        day: Column, seen: Column | int = 0, active: int = 0, inactive: int = 0
    ) -> Column:
        return struct(
            day.alias("day"),
            lit(seen).alias("seen_customers"),
            lit(active).alias("active_90d"),
            lit(inactive).alias("inactive_180d"),
        )

    def get_lapse_or_return_date(threshold_days: int) -> Column:
        return least(date_add("silent_from", threshold_days), "back_on")

    deltas = array(
        build_delta(col("active_from"), seen=col("is_new"), active=1),
        build_delta(get_lapse_or_return_date(ACTIVE_DAYS), active=-1),
        build_delta(get_lapse_or_return_date(INACTIVE_DAYS), inactive=1),
        build_delta(col("back_on"), inactive=-1),
    )
    return activity_periods.select(inline(deltas))
