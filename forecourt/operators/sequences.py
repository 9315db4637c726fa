"""Skew-aware running totals and last non-null values over each key's ordered events.

Row numbers, lags, running sums, sliding counts and as-of joins are all special cases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from forecourt.functions.columns import ColumnOrName, zero_if_null
from forecourt.operators.skew import find_hot_keys, null_safe_isin, shuffle_partitions
from forecourt.sources.scratch import materialize

Measures = Mapping[str, Column]

# Slices are hash-partitioned, so several per partition are needed to balance the load.
_SLICES_PER_PARTITION = 4


def with_running_aggregates(
    events: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    *,
    totals: Measures | None = None,
    latest: Measures | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over the preceding events with the same key, ordered by ``order_by``.

    Each entry in ``totals`` adds a column with the sum over the preceding events, or 0 if there
    are none. Each entry in ``latest`` adds a column with the last preceding non-null value. Ties
    in ``order_by`` are broken arbitrarily. Events are dropped if their key is null or is missing
    from ``among``, an optional DataFrame of distinct keys.

    Non-skewed keys use a single window. A window would send all rows of a hot key to one task, so
    hot keys are range-partitioned into slices, and each slice's results are combined with the
    aggregates of the preceding slices.
    """
    totals, latest = totals or {}, latest or {}
    events = events.filter(col(key).isNotNull())
    hot_keys = find_hot_keys(events, key)
    is_hot = null_safe_isin(key, hot_keys)

    regular_events = events.filter(~is_hot) if hot_keys else events
    if among is not None:
        regular_events = regular_events.join(among, key, "left_semi")
    aggregated = _window_scan(regular_events, [key], order_by, totals, latest)
    if not hot_keys:
        return aggregated

    hot_events = events.filter(is_hot)
    if among is not None:
        hot_events = hot_events.join(
            broadcast(among.select(key).filter(is_hot)), key, "left_semi"
        )
    return aggregated.unionByName(
        _sliced_window_scan(hot_events, key, order_by, totals, latest)
    )


def _window_scan(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Measures,
    latest: Measures,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: zero_if_null(F.sum(expr).over(window)) for name, expr in totals.items()
    }
    last_values = {
        name: last(expr, ignorenulls=True).over(window) for name, expr in latest.items()
    }
    return events.withColumns(sums | last_values)


def _sliced_window_scan(
    events: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    totals: Measures,
    latest: Measures,
) -> DataFrame:
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(events.sparkSession)
    # Break ties by source partition so that large runs of identical events are also split. Range
    # bounds are sampled, so materialize to give both consumers below the same slices.
    sliced = materialize(
        events.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_slices, key, *order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    slice_aggregates = sliced.groupBy(key, "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
        *(
            max_by(expr, when(expr.isNotNull(), col("_row"))).alias(name)
            for name, expr in latest.items()
        ),
    )
    carry_cols = {name: f"_carried_{name}" for name in [*totals, *latest]}
    # One row per slice, plus one for each hot-key boundary within a slice.
    prefix_aggregates = _window_scan(
        slice_aggregates,
        [key],
        ["_slice"],
        {carry_cols[name]: col(name) for name in totals},
        {carry_cols[name]: col(name) for name in latest},
    ).drop(*carry_cols)

    within_slice = _window_scan(sliced, [key, "_slice"], ["_row"], totals, latest)
    dtypes = dict(within_slice.dtypes)
    sums = {
        name: (col(name) + col(carry_cols[name])).cast(dtypes[name]) for name in totals
    }
    last_values = {name: coalesce(name, carry_cols[name]) for name in latest}
    return (
        within_slice.join(broadcast(prefix_aggregates), [key, "_slice"])
        .withColumns(sums | last_values)
        .drop("_slice", "_row", *carry_cols.values())
    )
