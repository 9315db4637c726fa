"""Overwrite several Parquet tables with data derived from them, as one all-or-nothing operation.

New rows are staged first, then the rewrite is committed to a journal. Only after that are the tables
overwritten. A job that stops before the commit leaves them unchanged; after the commit,
``finish_rewrite`` recovers from the staged data. Jobs call it before reading the tables.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import empty_frame
from forecourt.session import defaults
from forecourt.sources import files
from forecourt.sources.batches import BatchTable
from forecourt.sources.tables import table_path, write_parquet

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes only a few partitions, so keeping a writer open for each avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class TableReplacement(NamedTuple):
    """Replacement rows for an entire table, or only for the listed ``partitions``.

    Rows are written without a shuffle, so they should already be clustered by the partition column.
    """

    rows: DataFrame
    partition_by: str | None = None
    partitions: list[str] | None = None


def build_replacement(
    existing: DataFrame, rows: DataFrame, date_col: str, affected: DataFrame
) -> TableReplacement:
    """Build a replacement from ``rows``, limited to the ``affected`` dates if partitioned by date."""
    if date_col not in existing.columns:
        return TableReplacement(rows)
    if existing.isEmpty():
        return TableReplacement(rows, date_col)
    partitions = [
        name
        for (name,) in affected.select(_partition_name(date_col)).distinct().collect()
    ]
    return TableReplacement(
        rows.where(_partition_name(date_col).isin(partitions)), date_col, partitions
    )


def rewrite_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, TableReplacement]
) -> None:
    """Stage, commit and apply the replacements for the given tables."""
    staging_writes = (
        (replacement.rows, _staging_path(folder, name))
        for name, replacement in tables.items()
    )
    run_concurrently(spark, *(partial(write_parquet, *args) for args in staging_writes))
    journal = _journal(spark, folder)
    entries = [
        {"name": name, **replacement._asdict()} for name, replacement in tables.items()
    ]
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist(entries, to_arrow_schema(journal.schema))
    )
    journal.write(entries_df.coalesce(1), 0)
    finish_rewrite(spark, folder)


def finish_rewrite(spark: SparkSession, folder: str) -> None:
    """Apply a committed rewrite, if one is pending, and clear its staged data."""
    journal = _journal(spark, folder)

    def publish_table(
        name: str, partition_col: str | None, partitions: list[str] | None
    ) -> None:
        staged = spark.read.parquet(_staging_path(folder, name))
        path = table_path(folder, name)
        if partitions is None:
            write_parquet(staged, path, [partition_col] if partition_col else [])
            return
        writer = staged.write.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").partitionBy(partition_col).parquet(path)
        written = {
            name
            for (name,) in staged.select(_partition_name(partition_col))
            .distinct()
            .collect()
        }
        for partition in set(partitions) - written:
            write_parquet(
                staged.drop(partition_col).limit(0),
                files.join(path, f"{partition_col}={partition}"),
            )

    def clear_staging(name: str) -> None:
        path = _staging_path(folder, name)
        write_parquet(empty_frame(spark, spark.read.parquet(path).schema), path)

    if entries := journal.read().collect():
        with defaults(spark, _CONCURRENT_WRITER_SETTINGS):
            run_concurrently(
                spark, *(partial(publish_table, *entry) for entry in entries)
            )
        journal.write(journal.read([]), 0)
        run_concurrently(
            spark, *(partial(clear_staging, entry.name) for entry in entries)
        )


def has_rewrite_started(spark: SparkSession, folder: str) -> bool:
    """Return whether a rewrite has ever been started for the tables in ``folder``."""
    return files.exists(spark, files.join(folder, "rewrite"))


def _partition_name(date_col: str) -> Column:
    return coalesce(col(date_col).cast("string"), lit(_NULL_PARTITION))


def _journal(spark: SparkSession, folder: str) -> BatchTable:
    path = files.join(folder, "rewrite", "journal")
    return BatchTable(
        spark, path, "name string, partition_by string, partitions array<string>"
    )


def _staging_path(folder: str, name: str) -> str:
    return table_path(files.join(folder, "rewrite"), name)
