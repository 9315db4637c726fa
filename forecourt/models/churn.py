"""Churn model training, scoring, interpretation and out-of-time validation."""

from datetime import datetime

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from forecourt.functions.times import instant
from forecourt.models.classifier import (
    fit_classifier,
    log_scale_inputs,
    with_probability,
)
from forecourt.models.scaling import log_standardize
from forecourt.sources.scratch import materialize
from forecourt.warehouse.features import FEATURES

# Add a square-root recency term: on a log scale alone, the first week of inactivity would
# outweigh the second year.
CHURN_INPUTS = log_scale_inputs(*FEATURES) | {
    "root_recency": "sqrt(greatest(recency_days, 0))"
}

# L2 regularisation for the explanatory model. Half of this value, times the sum of squared
# coefficients, is added to the mean log loss.
_COEFFICIENT_REG_PARAM = 0.01


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Drop null customer IDs and exact duplicate rows from the feature table."""
    return features.filter(col("customer_id").isNotNull()).distinct()


def train_churn_model(customers: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Train on labelled customers outside the holdout set and save the fitted pipeline."""
    model = fit_classifier(
        _get_training_rows(customers, labels), "churned", CHURN_INPUTS
    )
    model.write().overwrite().save(model_path)


def score_churn(customers: DataFrame, model_path: str) -> DataFrame:
    """Predict each customer's ``churn_probability`` with the saved model. No labels are needed."""
    scored = with_probability(
        customers, PipelineModel.load(model_path), "churn_probability"
    )
    return scored.select("customer_id", "churn_probability")


def fit_churn_coefficients(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on standardised features and return its coefficients.

    The result is empty unless the training set contains both churned and retained customers.
    """
    train_df = materialize(_get_training_rows(customers, labels))
    row_count, churned_count = train_df.agg(count("*"), count_if("churned")).first()
    terms = {}
    if 0 < churned_count < row_count:
        labelled = train_df.withColumn("label", col("churned").cast("int"))
        regression = LogisticRegression(
            regParam=_COEFFICIENT_REG_PARAM, standardization=False
        )
        model = regression.setTol(1e-9).fit(log_standardize(labelled, FEATURES))
        terms = dict(zip(FEATURES, model.coefficients), intercept=model.intercept)
    result = {
        "term": pa.array(list(terms), pa.string()),
        "coefficient": pa.array(list(terms.values()), pa.float64()),
        "training_rows": pa.array([row_count] * len(terms), pa.int64()),
    }
    return customers.sparkSession.createDataFrame(pa.table(result))


def backtest(
    snapshots: DataFrame, train_as_of: datetime, test_as_of: datetime
) -> DataFrame:
    """Train a ``went_inactive`` classifier on one snapshot and predict ``risk`` on a later one."""
    train_df, test_df = (
        snapshots.filter(col("as_of") == instant(as_of))
        for as_of in (train_as_of, test_as_of)
    )
    model = fit_classifier(train_df, "went_inactive", CHURN_INPUTS)
    return with_probability(test_df, model, "risk").select(
        "customer_id", "risk", "went_inactive"
    )


def _get_training_rows(customers: DataFrame, labels: DataFrame) -> DataFrame:
    return customers.join(labels.filter(~col("holdout")), "customer_id")
