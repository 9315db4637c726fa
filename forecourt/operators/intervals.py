"""Helpers for overlapping or nearly adjacent time intervals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from forecourt.functions.times import to_calendar_date


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *aggregates: Column,
    gap: Column | None = None,
) -> DataFrame:
    """Merge each key's closed intervals that overlap or are at most ``gap`` apart.

    Returns the keys, ``start_col``, ``end_col`` and ``aggregates`` for each merged interval.
    A single task processes all intervals for a key, so pre-aggregate events into time buckets.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = col(start_col) > (
        prev_max_end if gap is None else prev_max_end + gap
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn("_opens", is_new_interval)
        .withColumn("_union", count_if("_opens").over(running_window))
        .groupBy(*keys, "_union")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_union")
    )


def earliest_date_with_margin(
    df: DataFrame, timestamp_col: str, margin: Column
) -> date | None:
    """Return the date of the earliest timestamp minus ``margin``, or None if there are none."""
    return df.agg(to_calendar_date(F.min(timestamp_col) - margin)).first()[0]
