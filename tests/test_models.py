"""Tests for model accuracy on holdout data and for data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from forecourt import cli
from forecourt.models import queries
from forecourt.models.segmentation import CLUSTER_FEATURES
from forecourt.plans.queries import parquet_publish
from forecourt.specs import build_spec_sql
from forecourt.warehouse.features import FEATURES
from tests import datasets
from tests.comparison import run_sql
from tests.helpers import at


def table(data_dir, name):
    return run_sql(data_dir, build_spec_sql(name)).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(probabilities, labels):
    return -np.log(
        np.where(labels.astype(bool), probabilities, 1 - probabilities)
    ).mean()


def standardize_features(pdf, columns):
    log_values = np.log1p(pdf[list(columns)].astype(float).clip(lower=0))
    return (
        ((log_values - log_values.mean()) / log_values.std(ddof=0)).fillna(0).to_numpy()
    )


def read_customer_features(data_dir):
    return (
        table(data_dir, "churn_features").dropna(subset="customer_id").drop_duplicates()
    )


def test_churn_score_accuracy_on_holdout_set(spark, large_dir, tmp_path):
    scores = to_pandas(queries.churn_scores(spark, large_dir, str(tmp_path)))
    assert sorted(scores.customer_id) == sorted(
        read_customer_features(large_dir).customer_id
    )
    holdout = scores[scores.holdout.eq(True)]
    training = scores[scores.holdout.eq(False)]
    auc = area_under_roc(holdout.churn_probability, holdout.churned)
    loss = log_loss(holdout.churn_probability, holdout.churned)
    assert auc >= 0.75
    assert loss < log_loss(training.churned.mean(), holdout.churned)
    report = spark.read.parquet(f"{tmp_path}/churn_holdout_quality.parquet").first()
    assert (report.area_under_roc, report.log_loss) == pytest.approx(
        (auc, loss), abs=0.002
    )


def test_saved_model_reproduces_scores(spark, awkward_dir, tmp_path):
    expected = to_pandas(
        queries.churn_scores(spark, awkward_dir, f"{tmp_path}/training")
    )
    parquet_publish(spark, awkward_dir, f"{tmp_path}/star")
    model_path = f"{tmp_path}/training/churn_model"
    assert cli.main(["score-churn", f"{tmp_path}/star", model_path, str(tmp_path)]) == 0
    scores = dict(spark.read.parquet(f"{tmp_path}/churn_scores.parquet").collect())
    assert scores == dict(zip(expected.customer_id, expected.churn_probability))


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_coefficients_match_newtons_method(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = pd.read_parquet(Path(data_dir, "churn_labels.parquet"))
    training = read_customer_features(data_dir).merge(labels[~labels.holdout])
    inputs = np.column_stack(
        [standardize_features(training, FEATURES), np.ones(len(training))]
    )
    penalty = np.diag([0.01] * 8 + [0])
    weights = np.zeros(9)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (probs - training.churned) / len(training) + penalty @ weights
        )
        hessian = inputs.T * (probs * (1 - probs)) @ inputs / len(training) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    actual = to_pandas(queries.churn_coefficients(spark, data_dir))
    assert list(actual.term) == [*FEATURES, "intercept"]
    assert list(actual.coefficient) == pytest.approx(list(weights), abs=0.0005)
    assert set(actual.training_rows) == {len(training)}


def test_backtest_predicts_inactivity(spark, large_dir, tmp_path):
    risks = to_pandas(queries.churn_model_backtest(spark, large_dir, str(tmp_path)))
    assert area_under_roc(risks.risk, risks.went_inactive) >= 0.76
    baseline_loss = log_loss(risks.went_inactive.mean(), risks.went_inactive)
    assert log_loss(risks.risk, risks.went_inactive) < baseline_loss
    deciles = pd.read_parquet(tmp_path / "backtest_calibration.parquet").sort_values(
        "tenth"
    )
    assert deciles.examples.sum() == len(risks)
    assert deciles.predicted_rate.is_monotonic_increasing
    assert (deciles.predicted_rate - deciles.observed_rate).abs().max() < 0.1


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "large_dir"])
def test_clusters_have_low_inertia(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clustered = read_customer_features(data_dir).merge(
        to_pandas(queries.customer_clusters(spark, data_dir)), "left"
    )
    points = standardize_features(clustered, CLUSTER_FEATURES)
    centroids = np.array(
        [points[clustered.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        clustered.distance, distances[np.arange(len(clustered)), clustered.cluster]
    )
    assert (distances.argmin(axis=1) == clustered.cluster).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 0.35 * (points**2).sum()


def test_propensities_predict_future_responses(spark, large_dir):
    keys = ["customer_id", "channel"]
    contacts = table(large_dir, "clean_interactions").dropna(
        subset=[*keys, "campaign_id", "interaction_date"]
    )
    contacts["responded"] = contacts.outcome == "interested"
    is_past = contacts.interaction_date < at("2024-03-03")
    scores = to_pandas(queries.campaign_response_propensity(spark, large_dir))
    assert (
        len(scores)
        == len(read_customer_features(large_dir)) * contacts[is_past].channel.nunique()
    )
    contact_counts = scores[scores.past_contacts > 0].set_index(keys).past_contacts
    assert contact_counts.to_dict() == contacts[is_past].groupby(keys).size().to_dict()

    holdout = contacts[~is_past].merge(scores, on=keys)
    assert area_under_roc(holdout.propensity, holdout.responded) >= 0.6
    baseline_squared_errors = (
        contacts[is_past].responded.mean() - holdout.responded
    ) ** 2
    assert (
        (holdout.propensity - holdout.responded) ** 2
    ).mean() < baseline_squared_errors.mean()


def test_hot_leads_convert_more_often(spark, large_dir):
    leads = to_pandas(queries.hot_lead_scores(spark, large_dir))
    monthly_conversions = table(large_dir, "drive_conversion")
    recent = monthly_conversions[monthly_conversions.month >= at("2023-12-01").date()]
    assert (len(leads), leads.converted.sum()) == (
        recent.test_drives.sum(),
        recent.converted.sum(),
    )
    mature_leads = leads[leads.test_drive_at < at("2024-05-02")]
    assert area_under_roc(mature_leads.lead_score, mature_leads.converted) >= 0.65


def test_service_forecasts_beat_median_baseline(spark, large_dir):
    services = table(large_dir, "clean_transactions").query(
        "transaction_type == 'service'"
    )
    visits = services[["customer_id", "transaction_date"]].dropna().drop_duplicates()
    visits = visits.sort_values("transaction_date")
    visits["gap"] = visits.groupby("customer_id").transaction_date.diff().dt.days
    visits["next_gap"] = visits.groupby("customer_id").gap.shift(-1)
    repeat_visits = visits[
        visits.gap.notna() & (visits.transaction_date < at("2023-06-01"))
    ]
    latest = repeat_visits.drop_duplicates("customer_id", keep="last").sort_values(
        "customer_id"
    )

    forecast = to_pandas(queries.next_service_forecast(spark, large_dir)).sort_values(
        "customer_id"
    )
    assert list(forecast.last_service_at) == list(latest.transaction_date)
    assert np.array_equal(forecast.actual_gap_days, latest.next_gap, equal_nan=True)
    mae = (forecast.predicted_gap_days - forecast.actual_gap_days).abs().mean()
    assert (
        mae
        <= 0.7 * (repeat_visits.gap.median() - forecast.actual_gap_days).abs().mean()
    )


def test_value_forecasts_predict_buyers_and_total_revenue(spark, large_dir):
    forecast = to_pandas(queries.customer_value_forecast(spark, large_dir)).set_index(
        "customer_id"
    )
    purchases = table(large_dir, "clean_transactions").query(
        "transaction_type == 'purchase' and '2023-06-01' <= transaction_date < '2024-05-31'"
    )
    revenue = (
        purchases[purchases.amount.astype(float) > 0]
        .groupby("customer_id")
        .amount.sum()
    )
    assert list(forecast.actual_revenue) == list(
        revenue.reindex(forecast.index, fill_value=0)
    )
    assert area_under_roc(forecast.expected_revenue, forecast.actual_revenue > 0) >= 0.6
    assert (
        0.5 < forecast.expected_revenue.sum() / float(forecast.actual_revenue.sum()) < 2
    )


def test_revenue_at_risk_matches_expected_revenue_of_holdout_churners(spark, large_dir):
    estimates = to_pandas(queries.revenue_at_risk(spark, large_dir))
    assert len(estimates) == len(read_customer_features(large_dir))
    assert estimates.revenue_at_risk.between(0, estimates.expected_revenue).all()
    holdout = estimates.merge(
        pd.read_parquet(f"{large_dir}/churn_labels.parquet").query("holdout")
    )
    lost_revenue = holdout[holdout.churned].expected_revenue.sum()
    assert holdout.revenue_at_risk.sum() == pytest.approx(lost_revenue, rel=0.15)


@pytest.mark.parametrize(
    ("name", "prediction", "cutoff"),
    [
        ("churn_model_backtest", "risk", "2023-12-01"),
        ("campaign_response_propensity", "propensity", "2024-03-03"),
        ("next_service_forecast", "predicted_gap_days", "2023-06-01"),
        ("customer_value_forecast", "expected_revenue", "2023-06-01"),
        ("hot_lead_scores", "lead_score", "2024-03-10"),
    ],
)
def test_future_facts_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, prediction, cutoff
):
    def is_known_at_cutoff(row):
        event_time = row.get("interaction_date") or row.get("transaction_date")
        is_scored = (
            event_time == at(cutoff) and row.get("transaction_type") == "test_drive"
        )
        return event_time is None or event_time < at(cutoff) or is_scored

    tables = {
        key: list(filter(is_known_at_cutoff, rows))
        for key, rows in datasets.generate_edge_case_tables().items()
    }
    truncated = to_pandas(
        getattr(queries, name)(spark, datasets.write_tables(tmp_path, tables))
    )
    full = to_pandas(getattr(queries, name)(spark, awkward_dir))
    join_keys = [
        key for key in ("customer_id", "channel", "test_drive_at") if key in full
    ]
    joined = truncated.merge(full, on=join_keys, validate="one_to_one")
    assert len(joined) == len(truncated) > 0
    assert np.allclose(joined[f"{prediction}_x"], joined[f"{prediction}_y"], rtol=1e-7)
    assert full[prediction].min() >= 0


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = datasets.generate_edge_case_tables()
    for label in tables["churn_labels"]:
        label["churned"] ^= label["holdout"]
    original_scores, flipped_label_scores = (
        dict(queries.churn_scores(spark, data_dir).drop("churned", "holdout").collect())
        for data_dir in (awkward_dir, datasets.write_tables(tmp_path, tables))
    )
    assert original_scores == pytest.approx(flipped_label_scores, rel=1e-7)


def test_single_class_labels_produce_scores_but_no_coefficients(spark, tmp_path):
    tables = datasets.generate_edge_case_tables()
    tables["churn_labels"] = [
        label for label in tables["churn_labels"] if label["churned"]
    ]
    data_dir = datasets.write_tables(tmp_path, tables)
    assert queries.churn_coefficients(spark, data_dir).collect() == []
    assert (
        to_pandas(queries.churn_scores(spark, data_dir))
        .churn_probability.between(0, 1)
        .all()
    )
