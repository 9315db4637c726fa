"""Identity resolution queries, each run against a folder of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.identity import clusters, duplicates, history, matching, shadows, typos
from forecourt.operators.actions import run_concurrently
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.tables import RawTables, table_path, write_parquet
from forecourt.warehouse.cleaning import build_dimension


def shadow_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension with a placeholder row for every unknown id."""
    raw = RawTables(spark, data_dir)
    dimension = shadows.add_shadow_customers(
        build_dimension(raw.customers), raw.customers, raw.interactions
    )
    return write_parquet(
        dimension,
        table_path(resolve_output_folder(spark, output_dir), "shadow_profiles"),
    )


def duplicate_email_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to the survivor for its email, without merging records that lack an email."""
    return duplicates.build_email_crosswalk(RawTables(spark, data_dir).customers)


def merged_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both fact tables remapped to survivor ids and summarise the recovered history."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    owner_mapping = duplicates.resolve_owner_ids(
        duplicates.build_email_crosswalk(raw.customers)
    )
    owner_mapping = write_parquet(owner_mapping, table_path(folder, "id_owners"))

    def write_facts(name: str, facts: DataFrame) -> DataFrame:
        remapped = duplicates.remap_to_owner_ids(facts, owner_mapping)
        return write_parquet(remapped, table_path(folder, f"merged_{name}"))

    merged = run_concurrently(
        spark, *(partial(write_facts, *table) for table in raw.facts().items())
    )
    return duplicates.summarize_merged_history(owner_mapping, *merged)


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer's official profile with its validity period."""
    return history.build_profile_history(RawTables(spark, data_dir).customer_sync)


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deduplicated customers whose emails differ by one character, likely due to a typo."""
    return typos.find_near_duplicate_emails(
        build_dimension(RawTables(spark, data_dir).customers)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared emails and phones."""
    return clusters.identity_clusters(RawTables(spark, data_dir).customers)


def probabilistic_profile_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities between synchronised records and candidate master records."""
    raw = RawTables(spark, data_dir)
    return matching.match_profiles(raw.customer_sync, raw.customers)
