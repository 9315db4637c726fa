"""Per-customer forecasts as of a cutoff, returned with the actuals for comparison."""

import math
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    var_pop,
    var_samp,
    when,
)

from forecourt.functions.columns import MONEY_TOTAL_TYPE, zero_if_null
from forecourt.functions.events import is_revenue, is_service
from forecourt.functions.times import days, elapsed_days, instant
from forecourt.models.churn import CHURN_INPUTS
from forecourt.models.classifier import (
    REG_PARAM,
    fit_classifier,
    build_feature_stages,
    with_probability,
)
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import filter_to_known_customers, one_row_per_id
from forecourt.warehouse.services import service_days, with_service_gaps
from forecourt.warehouse.snapshots import feature_snapshots

# Floor on log-gap variances, and the fallback when there are too few gaps to estimate them.
_MIN_VARIANCE = 0.01


def next_service_forecast(
    dimension: DataFrame, transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the days from the last service to the next for customers with two or more visits.

    Log gaps are assumed to vary around a per-customer mean, which is shrunk towards the global
    mean for customers with few gaps. The forecast is the median of a log-logistic distribution
    with that log mean, conditional on the customer not having returned by the cutoff.
    """
    event_time = col("transaction_date")
    log_gap = log1p("gap_days")
    history = filter_to_known_customers(
        service_days(transactions.filter(event_time < instant(cutoff))), dimension
    )
    repeat_customers = materialize(
        with_service_gaps(history)
        .groupBy("customer_id")
        .agg(
            F.min("first_service_at").alias("first_service_at"),
            F.max("last_service_at").alias("last_service_at"),
            count(log_gap).alias("gaps"),
            avg(log_gap).alias("rhythm"),
            var_samp(log_gap).alias("scatter"),
        )
        .filter(col("first_service_at") < col("last_service_at"))
    )
    global_mean, between_variance, within_variance = repeat_customers.agg(
        zero_if_null(avg("rhythm")),
        greatest(var_pop("rhythm"), lit(_MIN_VARIANCE)),
        greatest(avg("scatter"), lit(_MIN_VARIANCE)),
    ).first()
    customer_weight = col("gaps") / (col("gaps") + within_variance / between_variance)
    scale = exp(
        global_mean + customer_weight * zero_if_null(col("rhythm") - global_mean)
    )
    shape = math.pi / math.sqrt(3 * within_variance)
    censored_gap = 1 + elapsed_days("last_service_at", instant(cutoff))
    predicted_gap = (scale**shape + 2 * censored_gap**shape) ** (1 / shape) - 1

    next_services = (
        transactions.filter(is_service() & (event_time >= instant(cutoff)))
        .groupBy("customer_id")
        .agg(F.min(event_time).alias("next_service_at"))
    )
    return repeat_customers.join(next_services, "customer_id", "left").select(
        "customer_id",
        "last_service_at",
        predicted_gap.alias("predicted_gap_days"),
        elapsed_days("last_service_at", "next_service_at").alias("actual_gap_days"),
    )


def forecast_customer_value(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    cutoff: datetime,
    horizon_days: int = 365,
) -> DataFrame:
    """Forecast each registered customer's ``expected_revenue`` over the horizon after the cutoff.

    Uses a two-part model: purchase probability times spend conditional on a purchase. Both parts
    are trained on features as of one horizon earlier and the revenue from then until the cutoff.
    """
    train_as_of = cutoff - timedelta(days=horizon_days)
    snapshots = feature_snapshots(
        dimension, interactions, transactions, [train_as_of, cutoff]
    )
    revenue = _revenue_by_period(transactions, cutoff, horizon_days)
    customers = materialize(
        snapshots.join(one_row_per_id(dimension, "segment"), "customer_id")
        .join(revenue, ["customer_id", "as_of"], "left")
        .withColumn(
            "actual_revenue", zero_if_null("actual_revenue").cast(MONEY_TOTAL_TYPE)
        )
    )
    train_df, scoring_df = (
        customers.filter(col("as_of") == instant(as_of))
        for as_of in (train_as_of, cutoff)
    )
    return _with_expected_revenue(scoring_df, train_df).select(
        "customer_id", "expected_revenue", "actual_revenue"
    )


def revenue_at_risk(churn_scores: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Multiply each customer's churn probability by expected revenue to prioritise retention work.

    Every scored customer is returned. Those who registered at or after the forecast cutoff have
    no forecast, so their expected revenue is imputed with the mean of all forecasts.
    """
    (mean_revenue,) = forecasts.agg(zero_if_null(avg("expected_revenue"))).first()
    joined = churn_scores.join(forecasts, "customer_id", "left").fillna(
        {"expected_revenue": mean_revenue}
    )
    expected_loss = col("churn_probability") * col("expected_revenue")
    return joined.select(
        "customer_id",
        "churn_probability",
        "expected_revenue",
        expected_loss.alias("revenue_at_risk"),
    )


def _revenue_by_period(
    transactions: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Sum revenue by customer and period start for the periods before and after the cutoff."""
    event_time = col("transaction_date")
    cutoff_time = instant(cutoff)
    horizon = days(horizon_days)
    period_start = when(event_time < cutoff_time, cutoff_time - horizon).otherwise(
        cutoff_time
    )
    return (
        transactions.filter(is_revenue())
        .filter(
            (event_time >= cutoff_time - horizon) & (event_time < cutoff_time + horizon)
        )
        .groupBy("customer_id", period_start.alias("as_of"))
        .agg(F.sum("amount").alias("actual_revenue"))
    )


def _with_expected_revenue(scoring_df: DataFrame, train_df: DataFrame) -> DataFrame:
    train_df = train_df.withColumn("bought", col("actual_revenue") > 0)
    buyers = train_df.filter("bought").withColumn("label", log("actual_revenue"))
    if buyers.isEmpty():
        return scoring_df.withColumn("expected_revenue", lit(0.0))
    purchase_model = fit_classifier(train_df, "bought", CHURN_INPUTS, ["segment"])
    regression = LinearRegression(
        regParam=REG_PARAM, solver="normal", predictionCol="log_spend"
    )
    spend_model = Pipeline(
        stages=[*build_feature_stages(CHURN_INPUTS, ["segment"]), regression]
    ).fit(buyers)

    def predict(df: DataFrame) -> DataFrame:
        scored = spend_model.transform(with_probability(df, purchase_model, "chance"))
        return scored.withColumn("expected_revenue", col("chance") * exp("log_spend"))

    # Exponentiating log spend gives typical rather than mean spend. Correct this retransformation
    # bias by scaling predictions to match total revenue in the training period.
    (scale,) = (
        predict(train_df)
        .agg(F.sum("actual_revenue") / F.sum("expected_revenue"))
        .first()
    )
    return predict(scoring_df).withColumn(
        "expected_revenue", scale * col("expected_revenue")
    )
