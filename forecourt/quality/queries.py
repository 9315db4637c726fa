"""Data quality reports, each computed from a folder of raw tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import union_by_name, union_table_summaries
from forecourt.quality import anomalies, dealers, estimates, losses, profiling, repairs
from forecourt.rules import AS_OF
from forecourt.sources.scratch import materialize, resolve_output_folder
from forecourt.sources.tables import RawTables, table_path, write_parquet
from forecourt.warehouse import cleaning
from forecourt.warehouse.suppression import erasure_filter

_PRIMARY_KEYS = {
    "customers": "customer_id",
    "interactions": "interaction_id",
    "transactions": "transaction_id",
    "campaigns": "campaign_id",
}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for each raw table."""
    return union_table_summaries(
        RawTables(spark, data_dir).extracts(), profiling.table_summary
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interactions with no match in the raw customer master, and warn if any exist."""
    raw = RawTables(spark, data_dir)
    summary = materialize(losses.orphan_summary(raw.customers, raw.interactions))
    losses.warn_of_orphans(summary.first())
    return summary


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the null count, distinct count and value range of every raw column."""
    profile = union_table_summaries(
        RawTables(spark, data_dir).extracts(), profiling.column_profile
    )
    return write_parquet(
        profile, table_path(resolve_output_folder(spark, output_dir), "column_profile")
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key uniqueness per table, separating duplicates from conflicting versions."""
    return union_by_name(
        profiling.key_integrity(df, _PRIMARY_KEYS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in RawTables(spark, data_dir).extracts().items()
        if _PRIMARY_KEYS[name] in df.columns
    )


def dropped_fact_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the full fact rows dropped by cleaning, by table and reason, and list them."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    profile_counts = materialize(losses.surviving_profile_counts(raw.customers))
    exclude_erased = erasure_filter(spark, folder)

    def quarantine(name: str, facts: DataFrame) -> DataFrame:
        dropped = exclude_erased(losses.dropped_facts(profile_counts, facts))
        quarantined = write_parquet(
            dropped, table_path(folder, f"dropped_{name}"), ["reason"]
        )
        return losses.to_common_fact_schema(quarantined, name, "reason")

    return union_by_name(
        run_concurrently(
            spark, *(partial(quarantine, *item) for item in raw.facts().items())
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw revenue with features, showing dropped and double-counted amounts."""
    raw = RawTables(spark, data_dir)
    return losses.trace_revenue(raw.customers, raw.transactions)


def survivorship_bias_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the behavior of retained customers, dropped duplicates and unknown IDs."""
    raw = RawTables(spark, data_dir)
    return losses.survivorship_bias(
        raw.customers, raw.interactions, raw.transactions, as_of
    )


def campaign_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per campaign, which linked interactions the response report excludes and why."""
    raw = RawTables(spark, data_dir)
    return anomalies.audit_campaign_links(raw.interactions, raw.campaigns)


def phone_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SMS-capable phone numbers per state, and break down invalid ones by reason."""
    return anomalies.phone_validity(RawTables(spark, data_dir).customers)


def events_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with events that predate their registration."""
    raw = RawTables(spark, data_dir)
    return anomalies.find_pre_registration_events(
        raw.customers, raw.interactions, raw.transactions
    )


def trusted_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timestamp per transaction, from the CRM with the dealer log as a fallback."""
    raw = RawTables(spark, data_dir)
    return dealers.resolve_transaction_times(raw.transactions, raw.dealer_logs)


def dealer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dealer's clock skew and its number of transactions missing from the CRM."""
    raw = RawTables(spark, data_dir)
    return dealers.clock_skew(raw.transactions, raw.dealer_logs)


def dealer_amount_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write type and amount mismatches between dealer logs and the CRM; summarize per dealer."""
    raw = RawTables(spark, data_dir)
    entries = materialize(dealers.compare_entries(raw.transactions, raw.dealer_logs))
    path = table_path(resolve_output_folder(spark, output_dir), "dealer_disagreements")
    write_parquet(entries.filter("disagrees").drop("in_crm", "disagrees"), path)
    return dealers.summarize_mismatches(entries)


def deduplicated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each transaction."""
    return repairs.latest_versions(
        RawTables(spark, data_dir).transactions, "transaction_id"
    )


def repairable_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned IDs that match a known customer ID after trimming and lowercasing."""
    raw = RawTables(spark, data_dir)
    return union_table_summaries(
        raw.facts(), partial(repairs.repairable_ids, raw.customers)
    )


def unannounced_test_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test drives that got no follow-up request because the webhook feed missed them."""
    raw = RawTables(spark, data_dir)
    return repairs.find_drives_without_webhook(raw.transactions, raw.webhook_deliveries)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every fact column, per load month and overall."""
    return union_table_summaries(
        RawTables(spark, data_dir).facts(), estimates.column_cardinality
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of durations per channel and positive amounts per transaction type."""
    raw = RawTables(spark, data_dir)
    customer_dim = cleaning.registrations(raw.customers)
    interactions = cleaning.clean_interactions(raw.interactions, customer_dim)
    paid_transactions = cleaning.clean_transactions(
        raw.transactions, customer_dim
    ).filter(col("amount") > 0)
    return union_by_name(
        [
            estimates.value_quantiles(interactions, "duration_seconds", "channel"),
            estimates.value_quantiles(paid_transactions, "amount", "transaction_type"),
        ]
    )


def frequent_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all IDs with at least 0.2% of a fact table, which skew features and rankings."""
    return union_table_summaries(
        RawTables(spark, data_dir).facts(), estimates.frequent_ids
    )
