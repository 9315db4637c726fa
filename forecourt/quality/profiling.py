"""Exact profiling for any table: null counts, value ranges and key uniqueness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from forecourt.functions.columns import (
    count_missing_values,
    named,
    nan_to_null,
    zero_if_null,
)
from forecourt.operators.frames import union_by_name
from forecourt.operators.sizing import get_rows_per_task, estimate_task_count
from forecourt.sources.scratch import materialize

# Values are cast to one of three common types for comparison.
_TYPES_BY_KIND = {"text": "string", "number": "double", "time": "timestamp_ntz"}
_CELL_FIELDS = ("place", "exact", *_TYPES_BY_KIND)

# A value is frequent if it occurs at least this many times in a sample sized for one task.
_MIN_SAMPLE_HITS = 5


def table_summary(rows: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and the total ``null_count``. NaN counts as null."""
    return rows.agg(
        count("*").alias("row_count"),
        count_missing_values(rows.schema).alias("null_count"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, minimum and maximum.

    Frequent values are pre-aggregated before the shuffle, so low-cardinality and heavily skewed
    columns are cheap. Rare values are counted after it, with a task count scaled to the data.
    """
    cells = [_cell_struct(index, field) for index, field in enumerate(rows.schema)]
    value_counts = _count_values(rows, cells)
    # Placeholder rows keep every column in the profile when the table is empty.
    placeholders = rows.sparkSession.range(0, len(cells), numPartitions=1).select(
        col("id").cast("int").alias("place"), lit(0).alias("count")
    )
    has_value = (
        col("text").isNotNull() | col("number").isNotNull() | col("time").isNotNull()
    )
    min_max_aggs = [
        agg_func(kind).alias(f"{agg_func.__name__}_{kind}")
        for kind in _TYPES_BY_KIND
        for agg_func in (F.min, F.max)
    ]
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            *min_max_aggs,
        )
    )
    column_name = lit(rows.columns)[col("place")]
    return profile.select(column_name.alias("column_name"), "*").drop("place")


def key_integrity(
    rows: DataFrame, key: str, ignore_column: str = "loaded_at"
) -> DataFrame:
    """Return a one-row summary of ``key`` uniqueness, separating duplicates from conflicts.

    Rows are duplicates if they match on every column except ``ignore_column``. A key is
    conflicting if it has more than one distinct row version.
    """
    compare_columns = [named(name) for name in rows.columns if name != ignore_column]
    versions = rows.groupBy(*compare_columns).agg(count("*").alias("_rows"))
    key_counts = versions.groupBy(key).agg(
        F.sum("_rows").alias("rows"), count("*").alias("versions")
    )
    has_key = col(key).isNotNull()
    row_count = col("rows")
    return key_counts.agg(
        zero_if_null(F.sum(row_count)).alias("row_count"),
        zero_if_null(F.sum(when(~has_key, row_count))).alias("null_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        count_if(has_key & (col("versions") > 1)).alias("conflicting_keys"),
        zero_if_null(F.sum(when(has_key, row_count - col("versions")))).alias(
            "surplus_copies"
        ),
    )


def _count_values(rows: DataFrame, cells: list[Column]) -> DataFrame:
    """Return each distinct cell with its ``count``. Larger tables use more tasks, not larger ones.

    Sampling only decides where a value is aggregated. Equal cells take the same path and every
    cell is counted, so the result is exact.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    exploded_cells = inline(array(*cells))
    if row_count * len(cells) <= get_rows_per_task(spark):
        return rows.select(exploded_cells).groupBy(*_CELL_FIELDS).count()
    sample = rows.sample(
        fraction=get_rows_per_task(spark) / (row_count * len(cells)), seed=0
    )
    sample_counts = (
        sample.select(exploded_cells)
        .groupBy(xxhash64(*_CELL_FIELDS).alias("digest"))
        .count()
    )
    frequent = broadcast(
        materialize(sample_counts.filter(col("count") >= _MIN_SAMPLE_HITS))
    )
    is_frequent = xxhash64(*_CELL_FIELDS) == col("digest")
    subsets = [rows.select(exploded_cells).join(frequent, is_frequent, "left_semi")]
    # Shuffle one column at a time, because a task may buffer its entire shuffle output.
    for cell, kind in zip(cells, map(_kind, rows.schema)):
        rare = (
            rows.select(cell.alias("c"))
            .select("c.*")
            .join(frequent, is_frequent, "left_anti")
        )
        # Partition numbers by hash: Spark normalizes doubles before grouping and would reshuffle.
        subsets.append(
            rare.repartition(
                estimate_task_count(spark, row_count),
                {"number": "exact"}.get(kind, kind),
            )
        )
    return union_by_name(subset.groupBy(*_CELL_FIELDS).count() for subset in subsets)


def _kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "number"
    if isinstance(field.dataType, TimestampNTZType | TimestampType | DateType):
        return "time"
    return "text"


def _cell_struct(column_index: int, field: StructField) -> Column:
    value = nan_to_null(field)
    field_kind = _kind(field)
    typed_values = [
        (value if kind == field_kind else lit(None)).cast(data_type).alias(kind)
        for kind, data_type in _TYPES_BY_KIND.items()
    ]
    # Large decimals and integers can round to the same double; the hash keeps them distinct.
    value_hash = xxhash64(value) if field_kind == "number" else lit(0).cast("long")
    return struct(
        lit(column_index).alias("place"), value_hash.alias("exact"), *typed_values
    )
