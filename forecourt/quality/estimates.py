"""Approximate data profiling with fixed-size sketches, in one pass without shuffling fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
)

from forecourt.functions.columns import nan_to_null
from forecourt.functions.sketches import hll_sketch
from forecourt.functions.times import month_of

PERCENTILES = (1, 25, 50, 75, 95, 99)

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

# This many counters keep the error in an id's count below 0.03% of the total row count.
_TRACKED_IDS = 10_000

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 64


def column_cardinality(facts: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per column and ``loaded_at`` month.

    Rows with a null ``load_month`` cover all months; they come from merging the monthly sketches.
    """
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count(nan_to_null(field)).alias("values"),
            hll_sketch(nan_to_null(field)).alias("sketch"),
        )
        for field in facts.schema
    ]
    monthly_stats = (
        facts.groupBy(month_of("loaded_at").alias("load_month"))
        .agg(array(*column_stats).alias("columns"))
        .select("load_month", inline("columns"))
    )
    grouping_sets = [["column_name", "load_month"], ["column_name"]]
    return monthly_stats.groupingSets(grouping_sets, "column_name", "load_month").agg(
        F.sum("values").alias("non_null_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def value_quantiles(
    df: DataFrame,
    value_column: str,
    category_column: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles of a column's non-null values per category."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col(value_column).cast("double"), fractions, _RANK_ACCURACY
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(col(category_column).alias("category"))
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            lit(value_column).alias("measure"),
            "category",
            lit(list(percentiles))[col("place")].alias("percentile"),
            "value_count",
            "estimate",
        )
    )


def frequent_ids(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return customer ids that account for at least ``min_share`` of rows with a non-null id.

    To rule out false negatives, ids estimated at 75% of ``min_share`` or more are included.
    """
    share_threshold = 0.75 * min_share
    top_k = int(1 / share_threshold) + 1
    max_tracked = max(_TRACKED_IDS, 15 * top_k)
    partial_sketches = (
        facts.filter(col("customer_id").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(customer_id, {max_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an untyped sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("table_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_ids = expr(f"approx_top_k_estimate(sketch, {top_k})")
    id_counts = merged.select(
        inline(top_ids).alias("customer_id", "approx_rows"), "table_rows"
    )
    return id_counts.filter(col("approx_rows") >= share_threshold * col("table_rows"))
