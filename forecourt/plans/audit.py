"""Standalone audit job that relies only on the stored outputs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.actions import run_concurrently
from forecourt.rules import AS_OF, AUDITED_STATE
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import table_path, write_parquet
from forecourt.warehouse.checks import (
    revenue_by_customer,
    revenue_discrepancies,
    run_checks,
)
from forecourt.warehouse.evidence import evidence_from_summaries
from forecourt.warehouse.star import read_star
from forecourt.warehouse.summaries import summarize_facts

log = logging.getLogger(__name__)


def run_audit(
    spark: SparkSession,
    output_dir: str,
    as_of: datetime = AS_OF,
    state: str = AUDITED_STATE,
) -> DataFrame:
    """Audit the four CSV or Parquet outputs in ``output_dir`` and return each check's result.

    Check results are written alongside the outputs as ``audit_report``, and business metrics as
    ``audit_evidence``.
    """
    star = read_star(spark, output_dir)
    summaries = summarize_facts(star.clean_interactions, star.clean_transactions)

    def write_report() -> DataFrame:
        report = write_parquet(
            run_checks(star, summaries), table_path(output_dir, "audit_report")
        )
        _, feature_revenue, fact_revenue, _ = report.filter(
            "check_name = 'revenue_reconciled'"
        ).first()
        discrepancy = abs(fact_revenue - feature_revenue)
        log.info(
            "revenue: facts %s, features %s, discrepancy %s",
            fact_revenue,
            feature_revenue,
            discrepancy,
        )
        return report

    def write_evidence() -> None:
        metrics = evidence_from_summaries(star.customer_360, summaries, as_of, state)
        evidence = write_parquet(metrics, table_path(output_dir, "audit_evidence"))
        log.info("audit evidence: %s", evidence.first().asDict())

    return run_concurrently(spark, write_report, write_evidence)[0]


def trace_revenue_gap(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write ``audit_revenue``: the fact vs. feature revenue gap and the customers causing it."""
    star = read_star(spark, output_dir)
    customer_revenue = materialize(
        revenue_by_customer(star.clean_transactions, star.churn_features)
    )
    return write_parquet(
        revenue_discrepancies(customer_revenue), table_path(output_dir, "audit_revenue")
    )


def failed_checks(report: DataFrame) -> list[str]:
    """Log each result in an audit report and return the names of the failed checks."""
    results = report.collect()
    for name, observed, expected, passed in results:
        level = logging.INFO if passed else logging.ERROR
        log.log(level, "%s: observed %s, expected %s", name, observed, expected)
    return sorted(result.check_name for result in results if not result.passed)
