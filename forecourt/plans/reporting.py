"""The star schema for SQL users, and the jobs that store their results and the reports."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forecourt.functions.columns import money_total, named
from forecourt.functions.times import elapsed_days
from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import union_by_name
from forecourt.rules import AS_OF, FIRST_SERVICE_DAYS, INACTIVE_DAYS, TOP_RANK
from forecourt.session import SKEW_JOIN_SETTINGS, defaults
from forecourt.sources.csv import read_output_csv, write_csv
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import FORMATS, table_path, write_parquet
from forecourt.warehouse import reports
from forecourt.warehouse.star import Star

SALES_EXTRACT_SQL = """
    SELECT
        transaction_id, customer_id, transaction_date, transaction_type, amount, amount_flag,
        email, phone, state, segment
    FROM clean_transactions JOIN customer_360 USING (customer_id)
"""


def register_views(star: Star, campaigns: DataFrame) -> None:
    """Make the star's tables and ``raw_campaigns`` available to ``spark.sql`` by name."""
    for name, rows in {**star.tables(), "raw_campaigns": campaigns}.items():
        rows.createOrReplaceTempView(name)


def run_statement(spark: SparkSession, statement: str) -> DataFrame:
    """The result of a user's SQL over the registered views."""
    # The tables hold wall-clock times, so a plain TIMESTAMP in the statement should be one too.
    with defaults(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.sql(statement)


def export_statement(
    spark: SparkSession, statement: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace ``path`` by a statement's whole result, as Parquet or headed CSV, and read it back.

    The result is complete before the previous export is touched, so a statement that fails, also
    half way through, leaves that readable. Adaptive execution splits the hot keys of its joins.
    """
    if file_format not in FORMATS:
        raise ValueError(f"The format must be one of {', '.join(FORMATS)}.")
    with scratch_scope(spark), defaults(spark, SKEW_JOIN_SETTINGS):
        result = materialize(run_statement(spark, statement))
        if file_format == "parquet":
            return write_parquet(result, path)
        write_csv(
            result.select(*(named(name).cast("string") for name in result.columns)),
            path,
        )
        return read_output_csv(spark, path)


def run_reports(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    campaigns: DataFrame,
    output_dir: str,
    as_of: datetime = AS_OF,
    service_days: int = FIRST_SERVICE_DAYS,
    silent_days: int = INACTIVE_DAYS,
    last_rank: int = TOP_RANK,
) -> dict[str, DataFrame]:
    """Run the reports over raw or clean facts, and replace their tables in ``output_dir``."""

    def store(
        report: Callable[..., DataFrame], *arguments: object
    ) -> tuple[str, DataFrame]:
        name = report.__name__
        return name, write_parquet(
            report(dimension, *arguments), table_path(output_dir, name)
        )

    stored = run_concurrently(
        dimension.sparkSession,
        lambda: store(reports.service_after_purchase, transactions, service_days),
        lambda: store(reports.channel_response, interactions, campaigns),
        lambda: store(reports.inactive_customers, interactions, as_of, silent_days),
        lambda: store(reports.top_customers, transactions, last_rank),
    )
    return dict(stored)


def control_totals(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Each report's ``row_count`` and a sum over its rows, to check a copy against."""
    controls = {
        "service_after_purchase": elapsed_days(
            "first_purchase_date", "first_service_after_purchase_date"
        ),
        "channel_response": col("total_linked_interactions"),
        "inactive_customers": col("days_since_last_interaction"),
        "top_customers": col("total_purchase_amount"),
    }
    return union_by_name(
        rows.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            money_total(controls[name]).alias("control_total"),
        )
        for name, rows in stored.items()
    )
