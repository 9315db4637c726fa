"""Estimate task counts from the number of rows each task must hold in memory.

Adaptive query execution sizes tasks by compressed input and never creates more than
``spark.sql.shuffle.partitions``. That is too few when a stage's working set far exceeds its input.
"""

import math

from pyspark.sql import SparkSession

TASK_ROWS_CONF = "spark.forecourt.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for a hash table or sort."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed for ``row_count`` rows, with at least one task per core."""
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
