"""Nightly batch job that turns four raw CSV extracts into star schema and churn feature CSVs."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from forecourt.identity.shadows import add_shadow_customers
from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import union_table_summaries
from forecourt.quality.losses import orphan_summary, warn_of_orphans
from forecourt.quality.profiling import table_summary
from forecourt.rules import AS_OF
from forecourt.sources.csv import SURPLUS_RECORD, write_csv
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import RawTables, table_path, write_parquet
from forecourt.warehouse.cleaning import build_dimension
from forecourt.warehouse.star import build_star
from forecourt.warehouse.suppression import erasure_filter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputReport:
    """Row and null counts for each input table, and a summary of orphaned interactions."""

    tables: list[Row]
    orphans: Row


def run_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime = AS_OF,
    *,
    shadows: bool = False,
    merge_missing_emails: bool = True,
) -> InputReport:
    """Profile and clean ``raw_*.csv`` in ``input_dir`` and overwrite the outputs in ``output_dir``.

    All inputs are opened before anything is written, so a missing file or column fails the run
    with the previous outputs intact. Campaigns are optional. Every output is fully overwritten, so
    a failed run can simply be retried. With ``shadows``, unknown ids get a placeholder
    profile and keep their events. For ``merge_missing_emails`` see ``build_dimension``.
    Records with more fields than their header are counted and quarantined in ``surplus_records``.
    """
    extracts = RawTables(spark, input_dir, ["csv"], lenient=True).extracts()
    # Parse the CSVs once. Later steps read only the columns they need from the materialized tables.
    jobs = (partial(materialize, df, compact=True) for df in extracts.values())
    materialized = run_concurrently(spark, *jobs)
    parsed = dict(zip(extracts, materialized))
    is_valid = col(SURPLUS_RECORD).isNull()
    raw = {
        name: df.filter(is_valid).drop(SURPLUS_RECORD) for name, df in parsed.items()
    }

    dimension = build_dimension(
        raw["customers"], merge_missing_emails=merge_missing_emails
    )
    if shadows:
        dimension = add_shadow_customers(
            dimension, raw["customers"], raw["interactions"]
        )
    dimension = materialize(dimension.transform(erasure_filter(spark, output_dir)))
    star = build_star(dimension, raw["interactions"], raw["transactions"], as_of)
    write_jobs = [
        partial(write_csv, df, table_path(output_dir, name, "csv"))
        for name, df in star.tables().items()
    ]
    quarantine_job = partial(_quarantine_surplus_records, parsed, output_dir)
    return run_concurrently(
        spark, partial(_report_inputs, raw), quarantine_job, *write_jobs
    )[0]


def _quarantine_surplus_records(parsed: dict[str, DataFrame], output_dir: str) -> None:
    records = union_table_summaries(
        parsed, lambda df: df.select(col(SURPLUS_RECORD).alias("record"))
    )
    path = table_path(output_dir, "surplus_records")
    if count := write_parquet(records.dropna(), path).count():
        log.warning("%d records with surplus fields were set aside in %s", count, path)


def _report_inputs(raw: dict[str, DataFrame]) -> InputReport:
    summaries = union_table_summaries(raw, table_summary).collect()
    for summary in summaries:
        log.info("%s: %d rows, %d null cells", *summary)
    orphans = orphan_summary(raw["customers"], raw["interactions"]).first()
    warn_of_orphans(orphans)
    return InputReport(summaries, orphans)
