"""Exact ranks, medians and quantiles of a numeric column, without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    signum,
    when,
)

from forecourt.functions.columns import ColumnOrName, as_column, zero_if_null
from forecourt.operators.frames import null_safe_join

# Each log-scale bucket spans about 0.1%, so amounts from zero to one billion map to roughly
# 21,000 buckets regardless of the row count.
_BUCKETS_PER_LOG_UNIT = 1024


def value_ranks(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return rank statistics for each distinct non-null value in each group.

    ``rows_equal`` counts rows with the value, ``rows_below`` rows with a smaller value, and
    ``rows_total`` all non-null rows in the group. Distinct values are ranked in parallel within
    narrow buckets; only the bucket totals are accumulated sequentially.
    """
    numeric = col(value_col).cast("double")
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows_equal"))
        .withColumn(
            "_band",
            floor(signum(numeric) * log1p(F.abs(numeric)) * _BUCKETS_PER_LOG_UNIT),
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_buckets = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_counts = value_counts.groupBy(*by, "_band").agg(
        F.sum("rows_equal").alias("_rows")
    )
    offsets = bucket_counts.select(
        *by,
        "_band",
        zero_if_null(F.sum("_rows").over(preceding_buckets)).alias("_below_band"),
        F.sum("_rows").over(group_window).alias("rows_total"),
    )
    preceding_values = (
        Window.partitionBy(*by, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = value_counts.withColumn(
        "_below", zero_if_null(F.sum("rows_equal").over(preceding_values))
    )
    return null_safe_join(ranked, offsets, [*by, "_band"], "inner").select(
        *by,
        value_col,
        "rows_equal",
        (col("_below_band") + col("_below")).alias("rows_below"),
        "rows_total",
    )


def exact_median(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's non-null ``median``, averaging the two middle values for even counts.

    Spark's built-in ``median`` would hold all of a group's distinct values in one task's memory.
    """
    midpoint = (col("rows_total") + 1) / 2
    return (
        value_ranks(df, value_col, by)
        .filter(
            _contains_position(floor(midpoint)) | _contains_position(ceil(midpoint))
        )
        .groupBy(*by)
        .agg(avg(col(value_col).cast("double")).alias("median"))
    )


def quantile_boundaries(
    df: DataFrame, measures: Mapping[str, Column], parts: int
) -> dict[str, list]:
    """Return the boundaries that split each measure into ``parts`` equal-frequency buckets.

    For n non-null values in ascending order, the boundaries are at positions ceil(k * n / parts)
    for k from 1 to ``parts`` - 1. A measure with no values has no boundaries. Only the boundaries
    are collected to the driver.
    """
    unpivoted = df.select(
        *(expr.alias(name) for name, expr in measures.items())
    ).unpivot([], list(measures), "measure", "value")
    boundaries = (
        value_ranks(unpivoted, "value", by=["measure"])
        .withColumn("part", explode(sequence(lit(1), lit(parts - 1))))
        .filter(_contains_position(ceil(col("part") * col("rows_total") / parts)))
        .select("measure", "value")
        .collect()
    )
    return {
        name: sorted(row.value for row in boundaries if row.measure == name)
        for name in measures
    }


def bucket_index(value: ColumnOrName, boundaries: Sequence) -> Column:
    """Return the number of ``boundaries`` strictly below the value, or null for a null value."""
    value = as_column(value)
    return sum(
        ((value > lit(bound)).cast("int") for bound in boundaries),
        when(value.isNotNull(), 0),
    )


def _contains_position(position: Column) -> Column:
    rows_below = col("rows_below")
    return (position > rows_below) & (position <= rows_below + col("rows_equal"))
