"""Distribution drift of the churn features between two snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, try_divide

from forecourt.functions.times import instant
from forecourt.operators.ranks import bucket_index, quantile_boundaries
from forecourt.warehouse.features import FEATURES

# Floor on bin shares, to avoid log(0) for empty bins.
_MIN_BIN_SHARE = 0.0001


def compute_feature_drift(
    snapshots: DataFrame, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Compute each feature's population stability index (PSI) and null rates.

    Bins are the deciles of the old snapshot, plus a separate bin for nulls. As a rule of thumb,
    a PSI above 0.25 calls for retraining. All metrics are null if either snapshot is empty.
    """
    is_old, is_new = (
        col("as_of") == instant(as_of) for as_of in (old_as_of, new_as_of)
    )
    values = {name: col(name).cast("double") for name in FEATURES}
    deciles = quantile_boundaries(snapshots.filter(is_old), values, parts=10)
    bins = (
        snapshots.withColumns(
            {name: bucket_index(values[name], deciles[name]) for name in FEATURES}
        )
        .unpivot("as_of", list(FEATURES), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(count_if(is_old).alias("old"), count_if(is_new).alias("new"))
        .withColumns({"old": _bin_share("old"), "new": _bin_share("new")})
        .dropna(subset=["old", "new"])
    )
    old_share, new_share = (
        greatest(column, lit(_MIN_BIN_SHARE)) for column in ("old", "new")
    )
    is_null_bin = col("bin").isNull().cast("int")
    metrics = bins.groupBy("feature").agg(
        F.sum((new_share - old_share) * log(new_share / old_share)).alias(
            "stability_index"
        ),
        F.sum(is_null_bin * col("old")).alias("old_null_share"),
        F.sum(is_null_bin * col("new")).alias("new_null_share"),
    )
    feature_names = snapshots.sparkSession.tvf.explode(lit(list(FEATURES))).toDF(
        "feature"
    )
    return feature_names.join(metrics, "feature", "left")


def _bin_share(count_col: str) -> Column:
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy("feature")))
