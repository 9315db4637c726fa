"""End-to-end batch jobs over a folder of raw tables.

Each job writes its tables to ``output_dir`` (scratch space by default) and returns the stored
result. Incremental jobs backfill the full history in several batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.times import month_start
from forecourt.identity.clusters import identity_clusters
from forecourt.identity.shadows import build_placeholders, add_shadow_customers
from forecourt.operators.actions import run_concurrently
from forecourt.plans import audit, erasure, file_ingest, publish, quarantine, reporting
from forecourt.plans.arrivals import split_day_ranges
from forecourt.plans.fact_load import FactStore
from forecourt.plans.feature_store import FeatureStore, write_snapshots
from forecourt.plans.synchronisation import DimensionStore, ProfileStore
from forecourt.quality.queries import dropped_fact_quarantine
from forecourt.rules import AS_OF
from forecourt.sources.rewrites import has_rewrite_started
from forecourt.sources.scratch import materialize, resolve_output_folder
from forecourt.sources.tables import RawTables, table_path, write_parquet
from forecourt.warehouse.cleaning import (
    build_dimension,
    clean_transactions,
    registrations,
)
from forecourt.warehouse.snapshots import feature_snapshots
from forecourt.warehouse.star import Star, build_star
from forecourt.warehouse.suppression import erasure_filter


def parquet_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the star schema as Parquet, partitioning facts by month, and return the manifest."""
    folder = resolve_output_folder(spark, output_dir)
    return publish.publish(
        _build_star_without_erased(RawTables(spark, data_dir), folder, as_of), folder
    )


def output_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the star schema, audit the output, and return the results of the six checks."""
    folder = resolve_output_folder(spark, output_dir)
    publish.write_star(
        _build_star_without_erased(RawTables(spark, data_dir), folder, as_of), folder
    )
    return audit.run_audit(spark, folder, as_of)


def sql_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Register the star schema views, write the four reports, and return their control totals."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    star = _build_star_without_erased(raw, folder, as_of)
    reporting.register_views(star, raw.campaigns)
    # The reports drop orphans after aggregating, so passing raw facts saves a shuffle per report.
    inputs = star.customer_360, raw.interactions, raw.transactions, raw.campaigns
    report_tables = reporting.run_reports(*inputs, folder, as_of)
    return reporting.control_totals(report_tables)


def sql_result_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension and clean transactions, then export a flat sales extract using SQL."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    dimension = build_dimension(raw.customers).transform(erasure_filter(spark, folder))
    dimension = write_parquet(dimension, table_path(folder, "customer_360"))
    sales = clean_transactions(raw.transactions, dimension)
    sales = write_parquet(sales, table_path(folder, "clean_transactions"))
    dimension.createOrReplaceTempView("customer_360")
    sales.createOrReplaceTempView("clean_transactions")
    path = table_path(folder, "sales_extract")
    return reporting.export_statement(spark, reporting.SALES_EXTRACT_SQL, path)


def revenue_discrepancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema and trace the gap between its two revenue totals to customers."""
    folder = resolve_output_folder(spark, output_dir)
    publish.write_star(
        _build_star_without_erased(RawTables(spark, data_dir), folder, AS_OF), folder
    )
    return audit.trace_revenue_gap(spark, folder)


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release quarantined facts whose customer has since been added by the CRM sync."""
    folder = resolve_output_folder(spark, output_dir)
    run_concurrently(
        spark,
        lambda: _write_star_unless_rewritten(spark, data_dir, folder),
        lambda: customer_360_upsert(spark, data_dir, folder, batches=1),
    )
    store = DimensionStore(spark, folder)
    quarantine.replay_quarantine(folder, store.dimension(), store.records())
    return quarantine.replay_report(spark, folder)


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase currently opted-out customers from the stored tables and return an erasure receipt."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    _, clusters = run_concurrently(
        spark,
        lambda: _write_star_unless_rewritten(spark, data_dir, folder),
        lambda: identity_clusters(raw.customers),
    )
    return erasure.erase_customers(
        folder, erasure.current_opt_outs(raw.interactions), clusters
    )


def churn_features_with_shadows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write a star schema that retains events with unknown ids, and return its churn features."""
    folder = resolve_output_folder(spark, output_dir)
    star = _build_star_without_erased(
        RawTables(spark, data_dir), folder, as_of, shadows=True
    )
    return publish.write_star(star, folder).churn_features


def daily_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the clean facts in batches of whole load days, and return the ledger."""
    raw = RawTables(spark, data_dir)
    store = FactStore(spark, resolve_output_folder(spark, output_dir))
    dimension = materialize(registrations(raw.customers))
    for load_days in split_day_ranges(raw.facts().values(), "loaded_at", batches):
        store.load(dimension, raw.interactions, raw.transactions, load_days)
    return store.ledger()


def churn_features_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build churn features incrementally in batches of whole load days; return the final state."""
    raw = RawTables(spark, data_dir)
    store = FeatureStore(spark, resolve_output_folder(spark, output_dir), as_of)
    dimension = materialize(registrations(raw.customers))
    for load_days in split_day_ranges(raw.facts().values(), "loaded_at", batches):
        store.update(dimension, raw.interactions, raw.transactions, load_days)
    return store.features()


def churn_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instants: Sequence[datetime] = (),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill midnight snapshots of the churn features, labelled with subsequent inactivity.

    ``instants`` defaults to the 13 month starts up to ``as_of``.
    """
    raw = RawTables(spark, data_dir)
    dimension = registrations(raw.customers)
    instants = instants or [
        month_start(as_of, months_back) for months_back in range(13)
    ]
    snapshots = feature_snapshots(
        dimension, raw.interactions, raw.transactions, instants, as_of
    )
    path = table_path(
        resolve_output_folder(spark, output_dir), "churn_feature_snapshots"
    )
    return write_snapshots(snapshots, instants, path)


def customer_360_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Initialize the customer dimension, upsert the official records in batches, and return it."""
    raw = RawTables(spark, data_dir)
    store = DimensionStore(spark, resolve_output_folder(spark, output_dir))
    store.initialize(raw.customers)
    for sync_days in split_day_ranges([raw.customer_sync], "synced_at", batches):
        store.apply(raw.customer_sync.filter(sync_days.holds("synced_at")))
    return store.dimension()


def merge_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a placeholder per unknown id, upsert the official records, and return all profiles."""
    raw = RawTables(spark, data_dir)
    store = ProfileStore(spark, resolve_output_folder(spark, output_dir))
    store.add_placeholders(build_placeholders(raw.customers, raw.interactions))
    store.apply(raw.customer_sync)
    return store.profiles()


def csv_drop_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each archived CSV file against its feed's columns and quarantine unusable files."""
    csv_files = RawTables(spark, data_dir).csv_drops
    return file_ingest.validate_files(
        csv_files, resolve_output_folder(spark, output_dir)
    )


def _write_star_unless_rewritten(
    spark: SparkSession, data_dir: str, folder: str
) -> None:
    """Write the star schema and quarantine tables, unless that would undo a replay or erasure."""
    raw = RawTables(spark, data_dir)
    if not has_rewrite_started(spark, folder):
        run_concurrently(
            spark,
            lambda: publish.write_star(
                _build_star_without_erased(raw, folder, AS_OF), folder, by_month=True
            ),
            lambda: dropped_fact_quarantine(spark, data_dir, folder),
        )


def _build_star_without_erased(
    raw: RawTables, folder: str, as_of: datetime, *, shadows: bool = False
) -> Star:
    """Build the star schema, excluding customers previously erased from ``folder``."""
    dimension = build_dimension(raw.customers)
    if shadows:
        dimension = add_shadow_customers(dimension, raw.customers, raw.interactions)
    dimension = materialize(
        dimension.transform(erasure_filter(dimension.sparkSession, folder))
    )
    return build_star(dimension, raw.interactions, raw.transactions, as_of)
