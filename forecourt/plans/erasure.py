"""Apply erasure requests by deleting customers and all their linked ids from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, some, struct

from forecourt.functions.columns import zero_if_null
from forecourt.operators.frames import union_by_name
from forecourt.operators.membership import filter_by_keys
from forecourt.operators.skew import lookup_join, prefilter_by_key_hash
from forecourt.plans.publish import EVENT_MONTH, refresh_manifest
from forecourt.rules import OPT_OUT
from forecourt.sources.rewrites import (
    TableReplacement,
    finish_rewrite,
    rewrite_tables,
    build_replacement,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import has_table, read_parquet
from forecourt.warehouse.cleaning import distinct_customer_ids
from forecourt.warehouse.suppression import RECEIPT_TABLE

# Maps each stored table to its row count column in the erasure receipt.
_ROW_COUNT_COLUMNS = {
    "customer_360": "profile_rows",
    "clean_interactions": "interaction_rows",
    "clean_transactions": "transaction_rows",
    "churn_features": "feature_rows",
    "dropped_interactions": "quarantine_rows",
    "dropped_transactions": "quarantine_rows",
}


def erase_customers(
    output_dir: str, requests: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Delete the requested ids and all ids in their identity ``clusters`` from ``output_dir``.

    The star schema and quarantine Parquet tables are rewritten together with the receipt, so a
    rerun after a failure completes both and leaves no stale copy in the directory. Returns the
    receipt: every id erased so far, whether it was ``requested``, and its row count per table.
    Unaffected tables and monthly fact partitions are not rewritten. Any published manifest is
    refreshed, and later rebuilds of ``output_dir`` exclude the ids in the receipt.
    """
    spark = requests.sparkSession
    finish_rewrite(spark, output_dir)
    ids_to_erase = materialize(_expand_to_linked_ids(requests, clusters))
    counts = materialize(_count_stored_rows(spark, output_dir, ids_to_erase))
    entries = [ids_to_erase, counts]
    if has_table(spark, output_dir, RECEIPT_TABLE):
        entries.append(read_parquet(spark, output_dir, RECEIPT_TABLE))
    sums = (
        zero_if_null(F.sum(name)).alias(name)
        for name in dict.fromkeys(_ROW_COUNT_COLUMNS.values())
    )
    requested = some("requested").alias("requested")
    receipt = union_by_name(entries).groupBy("customer_id").agg(requested, *sums)

    replacements = {RECEIPT_TABLE: TableReplacement(receipt)}
    for (name,) in counts.select("table_name").distinct().collect():
        existing = read_parquet(spark, output_dir, name)
        affected = counts.filter(counts.table_name == name)
        retained = filter_by_keys(
            existing, ids_to_erase.dropna(), "customer_id", "left_anti"
        )
        if name.startswith("dropped_"):
            replacements[name] = TableReplacement(retained, "reason")
        else:
            replacements[name] = build_replacement(
                existing, retained, EVENT_MONTH, affected
            )
    rewrite_tables(spark, output_dir, replacements)
    refresh_manifest(spark, output_dir)
    if not _count_stored_rows(spark, output_dir, ids_to_erase).isEmpty():
        raise RuntimeError(f"Rows of erased customers remain in {output_dir}.")
    return read_parquet(spark, output_dir, RECEIPT_TABLE)


def current_opt_outs(interactions: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest dated interaction is an opt-out."""
    opted_out = col("outcome").eqNullSafe(OPT_OUT).alias("opted_out")
    return (
        interactions.dropna(subset=["customer_id", "interaction_date"])
        .groupBy("customer_id")
        .agg(F.max(struct("interaction_date", opted_out)).alias("latest"))
        .filter("latest.opted_out")
        .select("customer_id")
    )


def _expand_to_linked_ids(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    requested_ids = materialize(distinct_customer_ids(requests).dropna())
    master_ids = (
        clusters.join(requested_ids, "customer_id").select("master_id").distinct()
    )
    linked_ids = lookup_join(clusters, master_ids, "master_id").withColumn(
        "requested", lit(False)
    )
    all_ids = union_by_name(
        [requested_ids.withColumn("requested", lit(True)), linked_ids]
    )
    return all_ids.groupBy("customer_id").agg(some("requested").alias("requested"))


def _count_stored_rows(
    spark: SparkSession, output_dir: str, ids: DataFrame
) -> DataFrame:
    """Count each id's rows per table and month, prefiltering by hash and shuffling only counts."""

    def count_rows(name: str) -> DataFrame:
        df = read_parquet(spark, output_dir, name).withColumn("table_name", lit(name))
        keys = [
            key
            for key in ("table_name", "customer_id", EVENT_MONTH)
            if key in df.columns
        ]
        target_ids = ids.select(
            col("customer_id").cast(df.schema["customer_id"].dataType)
        )
        candidates = prefilter_by_key_hash(df, target_ids, "customer_id")
        return candidates.groupBy(*keys).agg(count("*").alias(_ROW_COUNT_COLUMNS[name]))

    return union_by_name(map(count_rows, _ROW_COUNT_COLUMNS)).join(
        ids.select("customer_id"), "customer_id"
    )
