"""Entry points that train and apply each model on a directory of raw tables.

Forecast cutoffs are several months before the as-of time, so forecasts can be compared to actuals.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.times import month_start
from forecourt.models import (
    churn,
    drift,
    evaluation,
    forecasts,
    leads,
    propensity,
    segmentation,
)
from forecourt.operators.actions import run_concurrently
from forecourt.rules import ACTIVE_DAYS, AS_OF
from forecourt.sources import files
from forecourt.sources.scratch import materialize, resolve_output_folder
from forecourt.sources.tables import RawTables, table_path, write_parquet
from forecourt.warehouse.cleaning import build_dimension, registrations
from forecourt.warehouse.features import churn_features
from forecourt.warehouse.snapshots import feature_snapshots

log = logging.getLogger(__name__)


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train and save the churn model, score every customer and report holdout metrics."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    customers = _build_customer_features(raw, as_of)
    model_path = files.join(folder, "churn_model")
    churn.train_churn_model(customers, raw.churn_labels, model_path)
    scores = churn.score_churn(customers, model_path).join(
        raw.churn_labels, "customer_id", "left"
    )
    scores = write_parquet(scores, table_path(folder, "churn_scores"))
    metrics = evaluation.evaluate_predictions(
        scores.filter("holdout"), "churn_probability", "churned"
    )
    _write_report(metrics, folder, "churn_holdout_quality")
    return scores


def churn_coefficients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return regression coefficients measuring each feature's association with churn."""
    raw = RawTables(spark, data_dir)
    return churn.fit_churn_coefficients(
        _build_customer_features(raw, as_of), raw.churn_labels
    )


def churn_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train a 180-day inactivity model on one snapshot, score a later one and report metrics."""
    folder = resolve_output_folder(spark, output_dir)
    instants = month_start(as_of, months_back=12), month_start(as_of, months_back=6)
    scores = churn.backtest(
        _snapshots(RawTables(spark, data_dir), instants, as_of), *instants
    )
    scores = write_parquet(scores, table_path(folder, "backtest_risks"))
    eval_args = (scores, "risk", "went_inactive")
    run_concurrently(
        spark,
        lambda: _write_report(
            evaluation.evaluate_predictions(*eval_args), folder, "backtest_quality"
        ),
        lambda: _write_report(
            evaluation.compute_calibration(*eval_args), folder, "backtest_calibration"
        ),
    )
    return scores


def churn_feature_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure each churn feature's distribution drift over six months."""
    instants = month_start(as_of, months_back=6), month_start(as_of)
    return drift.compute_feature_drift(
        _snapshots(RawTables(spark, data_dir), instants, as_of), *instants
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Segment customers into five clusters by recency, activity, purchases and revenue."""
    return segmentation.cluster_customers(
        _build_customer_features(RawTables(spark, data_dir), as_of)
    )


def campaign_response_propensity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the probability of an interested response for each customer and channel.

    The last 90 days before the as-of time are held out for validation.
    """
    raw = RawTables(spark, data_dir)
    cutoff = as_of - timedelta(days=ACTIVE_DAYS)
    return propensity.estimate_response_propensity(
        registrations(raw.customers), raw.interactions, cutoff
    )


def hot_lead_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score test drives from the last six months by conversion probability."""
    raw = RawTables(spark, data_dir)
    score_from = month_start(as_of, months_back=6)
    return leads.score_leads(
        _build_customer_segments(raw), raw.interactions, raw.transactions, score_from
    )


def next_service_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the days from each repeat customer's last service to their next."""
    raw = RawTables(spark, data_dir)
    cutoff = month_start(as_of, months_back=12)
    return forecasts.next_service_forecast(
        registrations(raw.customers), raw.transactions, cutoff
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each customer's expected and actual revenue over a one-year horizon."""
    raw = RawTables(spark, data_dir)
    cutoff = month_start(as_of, months_back=12)
    return forecasts.forecast_customer_value(
        _build_customer_segments(raw), raw.interactions, raw.transactions, cutoff
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Multiply each customer's churn probability by their expected revenue for the next year."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    scores, value_forecasts = run_concurrently(
        spark,
        lambda: churn_scores(spark, data_dir, folder, as_of),
        lambda: forecasts.forecast_customer_value(
            _build_customer_segments(raw), raw.interactions, raw.transactions, as_of
        ),
    )
    expected_losses = forecasts.revenue_at_risk(scores, value_forecasts)
    return write_parquet(expected_losses, table_path(folder, "revenue_at_risk"))


def _build_customer_features(raw: RawTables, as_of: datetime) -> DataFrame:
    dimension = registrations(raw.customers)
    features = churn_features(dimension, raw.interactions, raw.transactions, as_of)
    return materialize(churn.deduplicate_features(features))


def _snapshots(
    raw: RawTables, instants: Sequence[datetime], as_of: datetime
) -> DataFrame:
    dimension = registrations(raw.customers)
    snapshots = feature_snapshots(
        dimension, raw.interactions, raw.transactions, instants, as_of
    )
    return materialize(snapshots)


def _build_customer_segments(raw: RawTables) -> DataFrame:
    dimension = build_dimension(raw.customers)
    return materialize(dimension.select("customer_id", "created_at", "segment"))


def _write_report(metrics: DataFrame, folder: str, name: str) -> None:
    """Write a small report (at most ten rows) to Parquet and log each row."""
    for row in sorted(write_parquet(metrics, table_path(folder, name)).collect()):
        log.info("%s: %s", name, row.asDict())
