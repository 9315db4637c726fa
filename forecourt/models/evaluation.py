"""Evaluation metrics and calibration for predicted probabilities."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log, when

from forecourt.operators.ranks import bucket_index, quantile_boundaries

_MIN_PROBABILITY = 1e-15


def evaluate_predictions(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row with ``examples``, ``observed_rate``, ``log_loss`` and ``area_under_roc``.

    The AUC is null unless both classes are present.
    """
    labelled = predictions.select(
        score_col, col(label_col).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled)
    likelihood = when(col("label") == 1, col(score_col)).otherwise(1 - col(score_col))
    return labelled.agg(
        count("*").alias("examples"),
        avg("label").alias("observed_rate"),
        avg(-log(greatest(likelihood, lit(_MIN_PROBABILITY)))).alias("log_loss"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def compute_calibration(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Compute predicted and observed rates per score decile (``tenth``, where 1 is the lowest)."""
    deciles = quantile_boundaries(predictions, {score_col: col(score_col)}, parts=10)[
        score_col
    ]
    return predictions.groupBy(
        (1 + bucket_index(score_col, deciles)).alias("tenth")
    ).agg(
        count("*").alias("examples"),
        avg(score_col).alias("predicted_rate"),
        avg(col(label_col).cast("double")).alias("observed_rate"),
    )
