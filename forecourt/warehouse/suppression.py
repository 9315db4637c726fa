"""Suppress erased customers when tables are rebuilt from the raw extracts.

Erasure does not modify the extracts, which are owned by the CRM. The erasure receipt therefore
also serves as a suppression list of ids that must never be written to the same directory again.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.skew import lookup_join
from forecourt.sources.rewrites import finish_rewrite, has_rewrite_started
from forecourt.sources.tables import has_table, read_parquet

RECEIPT_TABLE = "erasure_receipt"


def erasure_filter(
    spark: SparkSession, data_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops rows whose ``customer_id`` was erased from ``data_dir``.

    Null ids are kept. Apply it to the dimension rather than the raw records, so that deduplication
    cannot promote a duplicate of an erased customer. Facts and features inherit the filter from
    the dimension. An erasure interrupted after its commit is completed first to include its ids.
    """
    if has_rewrite_started(spark, data_dir):
        finish_rewrite(spark, data_dir)
    if not has_table(spark, data_dir, RECEIPT_TABLE):
        return lambda df: df
    erased_ids = read_parquet(spark, data_dir, RECEIPT_TABLE).select("customer_id")
    return lambda df: lookup_join(df, erased_ids, "customer_id", "left_anti")
