"""Publish the star schema as typed Parquet tables, with a manifest of their contents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from forecourt.functions.columns import count_missing_values, money_total
from forecourt.functions.times import month_of
from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import union_by_name
from forecourt.sources.tables import has_table, read_parquet, table_path, write_parquet
from forecourt.warehouse.star import Star

EVENT_MONTH = "event_month"
MANIFEST = "manifest"

_EVENT_DATE_COLUMNS = {
    "clean_interactions": "interaction_date",
    "clean_transactions": "transaction_date",
}
_AMOUNT_COLUMNS = {"clean_transactions": "amount", "churn_features": "total_revenue"}


def publish(star: Star, output_dir: str) -> DataFrame:
    """Overwrite the four tables in ``output_dir``, then write and return their manifest.

    Facts are partitioned by ``event_month``, with undated rows in the null partition. The manifest
    is computed from the written files and lists the row count, distinct customer count, null count
    and total amount per table and month.
    """
    return _write_manifest(write_star(star, output_dir, by_month=True), output_dir)


def refresh_manifest(spark: SparkSession, output_dir: str) -> None:
    """Recompute the manifest in ``output_dir``, if one exists, from the current tables."""
    if has_table(spark, output_dir, MANIFEST):
        _write_manifest(
            Star(*(read_parquet(spark, output_dir, name) for name in Star._fields)),
            output_dir,
        )


def write_star(star: Star, output_dir: str, *, by_month: bool = False) -> Star:
    """Overwrite the four Parquet tables in ``output_dir`` and return the written tables."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        path = table_path(output_dir, name)
        if not by_month or name not in _EVENT_DATE_COLUMNS:
            return write_parquet(df, path)
        # Rebalance by month to avoid small files and split oversized partitions.
        with_month = df.withColumn(EVENT_MONTH, month_of(_EVENT_DATE_COLUMNS[name]))
        return write_parquet(
            with_month.hint("rebalance", EVENT_MONTH), path, [EVENT_MONTH]
        )

    spark = star.customer_360.sparkSession
    return Star(
        *run_concurrently(
            spark, *(partial(write_table, *table) for table in star.tables().items())
        )
    )


def _write_manifest(star: Star, output_dir: str) -> DataFrame:
    manifest = union_by_name(
        _manifest_entries(name, df) for name, df in star.tables().items()
    )
    return write_parquet(manifest, table_path(output_dir, MANIFEST))


def _manifest_entries(name: str, df: DataFrame) -> DataFrame:
    month = (col(EVENT_MONTH) if EVENT_MONTH in df.columns else lit(None)).cast("date")
    return df.groupBy(lit(name).alias("table_name"), month.alias("month")).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_missing_values(f for f in df.schema if f.name != EVENT_MONTH).alias(
            "null_cells"
        ),
        money_total(_AMOUNT_COLUMNS.get(name, lit(0))).alias("amount_total"),
    )
