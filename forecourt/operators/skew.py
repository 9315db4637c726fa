"""Hot key detection and skew-aware joins.

CRM data is inherently skewed by keys such as a walk-in account, the null id or a recurring
newsletter. Hot key detection affects only how work is distributed, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    grouping,
    lit,
    pmod,
    xxhash64,
)

from forecourt.sources.scratch import materialize

HOT_KEY_ROWS_CONF = "spark.forecourt.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 40_000

# Expected sample size for a key at the threshold, enough to estimate its row count within 10%.
_SAMPLED_ROWS = 100

_HASH_BUCKETS = 1 << 22


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values that would each fill over half of an average shuffle partition.

    This yields fewer than two hot keys per partition. Keys with fewer than
    ``spark.forecourt.hotKeyRows`` rows are never hot, since splitting them costs more than it
    saves. Triggers a job to sample the key column, unless ``df`` is small enough to broadcast.
    """
    spark = df.sparkSession
    if fits_broadcast(df):
        return []
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS / min_rows)
    max_keys = 2 * shuffle_partitions(spark)
    top_counts = (
        df.select(key)
        .sample(fraction=fraction, seed=0)
        .rollup(key)
        .agg(count("*").alias("size"), grouping(key).alias("is_total"))
        .filter(col("size") >= min_rows * fraction)
        .orderBy(desc("is_total"), desc("size"))
        .take(1 + max_keys)
    )
    return [
        row[key] for row in top_counts[1:] if row.size > top_counts[0].size / max_keys
    ]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Test whether ``key`` is in ``values``, which may include None. The result is never null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return (
        col(key).isNull() | in_values
        if None in values
        else col(key).isNotNull() & in_values
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: Sequence | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a lookup table with one or a few rows per key.

    ``lookup_df`` is broadcast if it is within the session's broadcast threshold. Otherwise only
    its hot-key rows are broadcast: the matching rows of ``df``, including exact duplicates, stay
    in their input partitions, and only the remaining keys are shuffled.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass known ``hot`` keys to skip
    detection.
    """
    condition = (
        col(key).eqNullSafe(col("_key")) if null_safe else col(key) == col("_key")
    )

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.withColumnRenamed(key, "_key"), condition, how).drop(
            "_key"
        )

    if fits_broadcast(lookup_df):
        return join(df, broadcast(lookup_df))
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return join(df, lookup_df)
    is_hot = null_safe_isin(key, hot)
    materialized_lookup = materialize(lookup_df)
    hot_joined = join(df.filter(is_hot), broadcast(materialized_lookup.filter(is_hot)))
    return join(df.filter(~is_hot), materialized_lookup).union(hot_joined)


def prefilter_by_key_hash(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table to a batch's keys without shuffling it. May keep false positives.

    Keys are hashed into about four million buckets. Only the batch's bucket ids are broadcast,
    which bounds the broadcast size regardless of the batch size.
    """
    bucket = pmod(xxhash64(key), lit(_HASH_BUCKETS))
    batch_buckets = broadcast(batch_df.select(bucket.alias("_hole")).distinct())
    return df.join(batch_buckets, bucket == col("_hole"), "left_semi")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """The planner's own test against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a stored table is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
