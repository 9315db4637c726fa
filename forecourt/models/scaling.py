"""Feature scaling for columns of very different magnitudes."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)


def log_standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with the z-score of ln(1 + max(x, 0)) and add a ``features`` vector.

    Nulls and constant columns become 0. Scans ``df`` once to compute the column statistics.
    """
    log_cols = {
        name: when(col(name) > 0, log1p(name)).when(col(name) <= 0, 0.0)
        for name in columns
    }
    stats = df.agg(
        *(
            struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
            for value in log_cols.values()
        )
    ).first()
    z_scores = {
        name: (
            coalesce((log_cols[name] - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, stats)
    }
    return df.withColumns(z_scores).withColumn(
        "features", array_to_vector(array(*columns))
    )
