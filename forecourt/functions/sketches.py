"""Mergeable sketches for approximate distinct counts.

Values are hashed first because the sketches support few types and would ignore empty strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, theta_sketch_agg, when, xxhash64

from forecourt.functions.columns import ColumnOrName, as_column

# 2^14 buckets or samples give a standard error of 0.8%.
_LOG2_SKETCH_SIZE = 14


def hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch (at most 16 KB). Supports union."""
    return hll_sketch_agg(_hash_non_null(value), _LOG2_SKETCH_SIZE)


def theta_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a theta sketch (~128 KB). Supports union and intersection."""
    return theta_sketch_agg(_hash_non_null(value), _LOG2_SKETCH_SIZE)


def _hash_non_null(value: ColumnOrName) -> Column:
    return when(as_column(value).isNotNull(), xxhash64(value))
