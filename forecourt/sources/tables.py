"""Read and write tables stored in a folder as ``<name>.parquet`` or ``<name>.csv``."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import empty_frame
from forecourt.sources import csv, files
from forecourt.sources.schemas import InputError, cast_to_schema

FORMATS = ("parquet", "csv")


def table_path(folder: str, table: str, file_format: str = "parquet") -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return files.join(folder, f"{table}.{file_format}")


def find_table(
    spark: SparkSession, folder: str, table: str, formats: Sequence[str]
) -> str:
    """Return the first existing path for a table, trying ``formats`` in order."""
    candidates = [table_path(folder, table, file_format) for file_format in formats]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise InputError(f"{table} not found: looked for {' and '.join(candidates)}")


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the named Parquet table exists in ``folder``."""
    return files.exists(spark, table_path(folder, table))


def read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table, raising ``InputError`` with the table name if it is missing."""
    return spark.read.parquet(find_table(spark, folder, table, ["parquet"]))


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, including all partitions, and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    spark = rows.sparkSession
    if partition_by and not files.glob(spark, files.join(path, f"{partition_by[0]}=*")):
        # Spark writes no partitions for an empty DataFrame, so add an empty file to keep the schema.
        empty_frame(spark, rows.schema).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).to(rows.schema.toNullable())


class RawTables:
    """The raw CRM tables in a folder, loaded lazily and cast to their declared schemas.

    A missing table or required column raises an ``InputError`` that names it.
    See ``csv.read_extract`` for the ``lenient`` option.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        formats: Sequence[str] = FORMATS,
        *,
        lenient: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._formats = formats
        self._lenient = lenient

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master, one row per record."""
        return self._read("raw_customers")

    @cached_property
    def interactions(self) -> DataFrame:
        """Customer contact events."""
        return self._read("raw_interactions")

    @cached_property
    def transactions(self) -> DataFrame:
        """Purchases, services and test drives."""
        return self._read("raw_transactions")

    @cached_property
    def campaigns(self) -> DataFrame:
        """Campaign periods; a campaign may have several."""
        return self._read("raw_campaigns")

    @cached_property
    def customer_sync(self) -> DataFrame:
        """Authoritative customer records not yet applied to the master."""
        return self._read("customer_sync")

    @cached_property
    def dealer_logs(self) -> DataFrame:
        """Transactions as logged by the dealers."""
        return self._read("dealer_logs")

    @cached_property
    def webhook_deliveries(self) -> DataFrame:
        """The CRM's event feed, one row per delivery."""
        return self._read("crm_webhooks")

    @cached_property
    def csv_drops(self) -> DataFrame:
        """Archived nightly CSV files from the branches, one row per file."""
        return self._read("csv_drops")

    @cached_property
    def churn_labels(self) -> DataFrame:
        """Customers labeled as churned or retained by the retention team."""
        return self._read("churn_labels")

    def facts(self) -> dict[str, DataFrame]:
        """Return the two fact tables, keyed by short name."""
        return {"interactions": self.interactions, "transactions": self.transactions}

    def extracts(self) -> dict[str, DataFrame]:
        """Return the batch inputs keyed by short name, omitting campaigns if the file is missing."""
        names = ["customers", "interactions", "transactions"]
        campaign_paths = (
            table_path(self._folder, "raw_campaigns", fmt) for fmt in self._formats
        )
        if any(files.exists(self._spark, path) for path in campaign_paths):
            names.append("campaigns")
        tables = run_concurrently(
            self._spark, *(partial(getattr, self, name) for name in names)
        )
        return dict(zip(names, tables))

    def _read(self, table: str) -> DataFrame:
        path = find_table(self._spark, self._folder, table, self._formats)
        if path.endswith(".csv"):
            return cast_to_schema(
                csv.read_extract(self._spark, path, lenient=self._lenient), table
            )
        return cast_to_schema(self._spark.read.parquet(path), table)
