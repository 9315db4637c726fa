"""Quarantine facts dropped by cleaning and replay them once their customer exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from forecourt.functions.times import month_of
from forecourt.operators.frames import union_by_name
from forecourt.operators.membership import filter_by_keys
from forecourt.operators.skew import lookup_join
from forecourt.plans.publish import EVENT_MONTH, refresh_manifest
from forecourt.quality.losses import (
    dropped_facts,
    to_common_fact_schema,
    profile_counts,
)
from forecourt.sources.rewrites import (
    TableReplacement,
    finish_rewrite,
    rewrite_tables,
    build_replacement,
)
from forecourt.sources.schemas import EVENT_DATE_COLUMNS
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import has_table, read_parquet
from forecourt.warehouse.cleaning import (
    CLEANERS,
    distinct_customer_ids,
    drop_orphans,
    with_known_flag,
)

REPLAYED_IDS_TABLE = "replayed_ids"

_CLEANED_COLUMNS = {
    "interactions": ["duration_seconds"],
    "transactions": ["amount", "amount_flag"],
}


def replay_quarantine(folder: str, dimension: DataFrame, records: DataFrame) -> None:
    """Reconcile the clean and quarantined facts in ``folder`` with a customer dimension.

    Quarantined facts whose customer is in the dimension are cleaned and moved to the clean tables
    with all their columns. Clean facts whose customer is no longer in it are quarantined.
    ``records`` holds every customer record ever received and is used to distinguish dropped
    duplicates from unknown ids.

    All tables are rewritten together, so a rerun neither loses nor duplicates rows, even after an
    interruption. The result is validated afterwards. For clean tables partitioned by month, only
    the partitions that gain or lose rows are rewritten.
    """
    spark = dimension.sparkSession
    finish_rewrite(spark, folder)
    profiles = materialize(profile_counts(records, dimension))
    known_ids = profiles.filter(col("profiles") > 0)
    row_counts = materialize(_count_rows_by_id(spark, folder, known_ids))
    moved_ids = [row_counts.filter("is_misplaced")]
    if has_table(spark, folder, REPLAYED_IDS_TABLE):
        moved_ids.append(read_parquet(spark, folder, REPLAYED_IDS_TABLE))

    replacements = {
        REPLAYED_IDS_TABLE: TableReplacement(
            distinct_customer_ids(union_by_name(moved_ids))
        )
    }
    for name, cleaner in CLEANERS.items():
        clean, quarantined = _read_stored_facts(spark, folder, name)
        quarantined = quarantined.drop("reason")
        misplaced = row_counts.filter(col("is_misplaced") & (col("table_name") == name))
        if not misplaced.isEmpty():
            released = cleaner(quarantined, known_ids).withColumn(
                EVENT_MONTH, month_of(EVENT_DATE_COLUMNS[name])
            )
            withdrawn_ids = materialize(
                distinct_customer_ids(misplaced.filter("is_clean"))
            )
            retained = filter_by_keys(clean, withdrawn_ids, "customer_id", "left_anti")
            withdrawn = drop_orphans(clean, withdrawn_ids)
            # Retained rows are already clustered by month, so only rebalance the released rows.
            updated = retained.union(
                released.hint("rebalance", EVENT_MONTH).to(clean.schema)
            )
            changed_rows = withdrawn.union(released.to(clean.schema))
            replacements[f"clean_{name}"] = build_replacement(
                clean, updated, EVENT_MONTH, changed_rows
            )
            quarantined = quarantined.union(withdrawn.to(quarantined.schema))
        replacements[f"dropped_{name}"] = TableReplacement(
            dropped_facts(profiles, quarantined), "reason"
        )
    rewrite_tables(spark, folder, replacements)
    refresh_manifest(spark, folder)

    expected = row_counts.withColumn("is_misplaced", lit(False))
    if _collect_placement_totals(
        _count_rows_by_id(spark, folder, known_ids)
    ) != _collect_placement_totals(expected):
        raise RuntimeError(
            f"The replay left orphans in {folder}, or changed its number of rows."
        )


def replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored fact that is or was quarantined, as 'released', 'held' or 'withdrawn'."""
    moved_ids = read_parquet(spark, folder, REPLAYED_IDS_TABLE)
    withdrawn_ids = moved_ids.withColumn("status", lit("withdrawn"))
    quarantined_dfs, clean_dfs = [], []
    for name, cleaned_columns in _CLEANED_COLUMNS.items():
        clean, quarantined = _read_stored_facts(spark, folder, name)
        quarantined_dfs.append(to_common_fact_schema(quarantined, name, "reason"))
        clean_dfs.append(to_common_fact_schema(clean, name, *cleaned_columns))
    quarantined = lookup_join(
        union_by_name(quarantined_dfs),
        withdrawn_ids,
        "customer_id",
        "left",
        null_safe=True,
    )
    status = coalesce("status", lit("held")).alias("status")
    return union_by_name(
        [
            quarantined.select(
                *quarantined.drop("reason", "status").columns, status, "reason"
            ),
            drop_orphans(union_by_name(clean_dfs), moved_ids).withColumn(
                "status", lit("released")
            ),
        ]
    )


def _read_stored_facts(spark: SparkSession, folder: str, name: str) -> list[DataFrame]:
    return [
        read_parquet(spark, folder, f"{prefix}_{name}")
        for prefix in ("clean", "dropped")
    ]


def _count_rows_by_id(
    spark: SparkSession, folder: str, known_ids: DataFrame
) -> DataFrame:
    """Count rows per table and customer id, flagging those to release or quarantine."""
    counts = union_by_name(
        df.groupBy("customer_id")
        .count()
        .withColumns({"table_name": lit(name), "is_clean": lit(is_clean)})
        for name in CLEANERS
        for df, is_clean in zip(_read_stored_facts(spark, folder, name), (True, False))
    )
    flagged = with_known_flag(counts, known_ids)
    return flagged.withColumn("is_misplaced", col("is_known") != col("is_clean"))


def _collect_placement_totals(row_counts: DataFrame) -> set:
    return set(row_counts.groupBy("table_name", "is_misplaced").sum("count").collect())
