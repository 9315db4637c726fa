"""Upsert the CRM's official customer records into the stored dimension and shadow profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from forecourt.identity.shadows import SYNC_VERSION, upsert_official_records
from forecourt.operators.frames import empty_frame, union_by_name
from forecourt.operators.skew import lookup_join
from forecourt.sources import files
from forecourt.sources.batches import KeyedTable
from forecourt.sources.schemas import CUSTOMER_360, CUSTOMER_SYNC, CUSTOMERS
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.warehouse.cleaning import build_dimension, normalize_contacts

_VERSION_COLUMN = "_version"
_PROFILE_HISTORY_SCHEMA = """
    status string, first_seen timestamp_ntz, interaction_count bigint, wait_days bigint,
    first_synced_at timestamp_ntz, synced_at timestamp_ntz, sync_id bigint
"""


class DimensionStore:
    """A persisted customer dimension kept in sync with CRM updates.

    Records dropped by deduplication are also retained, because one of them is promoted when the
    surviving record's email changes. The dimension is written last, so an interrupted batch is
    reapplied to the previous state. Extra columns in the customer master are preserved, and are
    set to null by an official record that lacks them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._open(
            KeyedTable.stored_schema(spark, files.join(folder, "dimension"))
            or CUSTOMER_360
        )

    def initialize(self, customers: DataFrame) -> None:
        """Write the customer master and its dimension, unless the store is already initialized."""
        if self._dimension.next_batch() == 0:
            self._open(build_dimension(customers).schema)
            self._records.upsert(normalize_contacts(customers), 0)
            self._dimension.upsert(self._survivors(self._records.changed_rows(0)), 0)

    def apply(self, updates: DataFrame) -> None:
        """Upsert the latest official record per id and deduplicate the affected emails again.

        Records no newer than the stored version are ignored, so batches can be applied out of
        order or more than once. Performs one lookup by id and one by email.
        """
        batch = self._dimension.next_batch()
        with scratch_scope(self._spark):
            existing = materialize(
                self._records.lookup(updates, "customer_id", before=batch)
            )
            self._records.upsert(_newer_records(updates, existing), batch)

            upserted = self._records.changed_rows(batch)
            replaced = lookup_join(existing, upserted, "customer_id", "left_semi")
            emails = materialize(
                union_by_name([upserted, replaced]).select("email").distinct()
            )
            candidates = self._records.lookup(emails, "email", before=batch + 1)
            self._dimension.upsert(self._survivors(candidates), batch, remove=emails)

    def dimension(self) -> DataFrame:
        """Return the dimension as of the last completed batch."""
        return self._dimension.read()

    def records(self) -> DataFrame:
        """Return the current records for all ids, including those dropped by deduplication."""
        return self._records.read(before=self._dimension.next_batch()).drop(
            _VERSION_COLUMN
        )

    def _open(self, dimension_schema: StructType) -> None:
        def open_table(name: str, schema: StructType, key: str) -> KeyedTable:
            return KeyedTable(
                self._spark, files.join(self._folder, name), schema, [key]
            )

        version_schema = StructType([CUSTOMER_SYNC[name] for name in SYNC_VERSION])
        record_schema = StructType(
            [field for field in dimension_schema if field.name != "is_duplicate_email"]
        )
        self._records = open_table(
            "records", record_schema.add(_VERSION_COLUMN, version_schema), "customer_id"
        )
        self._dimension = open_table("dimension", dimension_schema, "email")

    @staticmethod
    def _survivors(records: DataFrame) -> DataFrame:
        return build_dimension(records.drop(_VERSION_COLUMN))


class ProfileStore:
    """Persisted profiles that start as placeholders and become official as CRM records arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType([*CUSTOMERS, *StructType.fromDDL(_PROFILE_HISTORY_SCHEMA)])
        self._spark = spark
        self._profiles = KeyedTable(
            spark, files.join(folder, "profiles"), schema, ["customer_id"]
        )

    def add_placeholders(self, placeholders: DataFrame) -> None:
        """Store the output of ``shadows.build_placeholders``; existing ids keep their record."""
        existing = self._profiles.lookup(placeholders, "customer_id")
        self._merge(
            union_by_name([existing, placeholders]),
            empty_frame(self._spark, CUSTOMER_SYNC),
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert official records into the stored profiles by customer id."""
        self._merge(self._profiles.lookup(updates, "customer_id"), updates)

    def profiles(self) -> DataFrame:
        """Return all profiles with their ``status``: 'shadow', 'merged' or 'official'."""
        return self._profiles.read().drop("first_synced_at", *SYNC_VERSION)

    def _merge(self, profiles: DataFrame, updates: DataFrame) -> None:
        self._profiles.upsert(
            upsert_official_records(profiles, updates), self._profiles.next_batch()
        )


def _newer_records(updates: DataFrame, existing: DataFrame) -> DataFrame:
    version = struct(*SYNC_VERSION)
    latest = (
        updates.select(
            "customer_id", struct("*", version.alias(_VERSION_COLUMN)).alias("record")
        )
        .groupBy("customer_id")
        .agg(max_by("record", col("record")[_VERSION_COLUMN]).alias("record"))
    )
    stored_versions = existing.select(
        "customer_id", col(_VERSION_COLUMN).alias("held")
    ).dropna()
    is_newer = col("held").isNull() | (col("record")[_VERSION_COLUMN] > col("held"))
    newer = latest.join(stored_versions, "customer_id", "left").filter(is_newer)
    return normalize_contacts(newer.select("record.*"))
