"""Campaign date validation and active periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt.operators.intervals import merge_intervals


def has_valid_period() -> Column:
    """Check that both campaign dates are non-null and the start is not after the end."""
    return col("start_date") <= col("end_date")


def active_periods(
    campaigns: DataFrame, keys: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Merge overlapping campaign periods so that an interaction joins at most one per key."""
    return merge_intervals(
        campaigns.filter(has_valid_period()), keys, "start_date", "end_date"
    )
