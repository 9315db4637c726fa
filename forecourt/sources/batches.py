"""Parquet tables written in numbered batches, for restartable loads and streams.

Each batch has its own folder and is committed only once Spark writes its ``_SUCCESS`` marker.
Readers therefore never see a partial batch, and rewriting a batch overwrites it. Each table
supports a single writer at a time.
"""

from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from forecourt.operators.frames import empty_frame
from forecourt.operators.skew import lookup_join, prefilter_by_key_hash
from forecourt.sources import files

_BATCH_COLUMN = "load_batch"
_TOMBSTONE_COLUMN = "_removed"
_PARTITION_COLUMN = "table_part"
_HASH_PARTITIONS = 64
_EPOCH = date(1970, 1, 1)


class BatchTable:
    """A table made up of the rows of all its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob(
            self.spark, files.join(self.path, f"{_BATCH_COLUMN}=*", "_SUCCESS")
        )
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, files.join(self.folder(batch_id), "_SUCCESS"))

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return files.join(self.path, f"{_BATCH_COLUMN}={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the given batch, overwriting any earlier attempt."""
        writer = rows.to(self.schema.toNullable()).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop(_BATCH_COLUMN)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in ``load_batch``."""
        schema = StructType(list(self.schema)).add(_BATCH_COLUMN, "long")
        if not batch_ids:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    An upsert writes only the changed keys, so its cost scales with the batch, not the table. After
    ``snapshot_every`` batches the changes are compacted into snapshots to keep reads fast. A key
    may be null and may have several rows.

    Snapshots are partitioned by the date of the ``by_day_of`` column if set, or else by a hash
    bucket of the first key column. Only changed partitions are rewritten, and a manifest tracks
    each partition's current snapshot. If a key moves to another day, its old row must be passed
    as ``remove``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        snapshot_every: int = 32,
        by_day_of: str | None = None,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = path
        self.key = list(key)
        change_schema = StructType(list(self.schema)).add(_TOMBSTONE_COLUMN, "boolean")
        self._changes = BatchTable(spark, files.join(path, "changes"), change_schema)
        self._manifests = BatchTable(
            spark, files.join(path, "manifests"), "part long, batch long"
        )
        self._spark = spark
        self._snapshot_every = snapshot_every
        self._by_day_of = by_day_of

    @staticmethod
    def stored_schema(spark: SparkSession, path: str) -> StructType | None:
        """Return the schema of the table at ``path``, or None if it has no committed batch."""
        changes = BatchTable(spark, files.join(path, "changes"), StructType())
        if not (batch_ids := changes.batches()):
            return None
        return (
            spark.read.parquet(changes.folder(batch_ids[-1]))
            .drop(_TOMBSTONE_COLUMN)
            .schema
        )

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return self._changes.next_batch()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self._changes.has_batch(batch_id)

    def upsert(
        self, rows: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete the keys in ``remove`` that are not in ``rows``."""
        snapshots, change_batches = self._state(before=batch_id)
        if len(change_batches) >= self._snapshot_every:
            self._fold(snapshots, change_batches)
        changes = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if remove is not None:
            tombstone_columns = dict.fromkeys(
                [*self.key, self._by_day_of or self.key[0]]
            )
            tombstones = remove.select(*tombstone_columns).withColumn(
                _TOMBSTONE_COLUMN, lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._merge(*self._state(before))

    def lookup(
        self,
        lookup_keys: DataFrame,
        column: str,
        before: int | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on ``column``, using null-safe equality.

        Partitions that cannot match are pruned, and the rest are filtered before changes are
        merged. For a table partitioned by day, ``since`` excludes earlier days.
        """
        snapshots, change_batches = self._state(before)
        if not snapshots and not change_batches:
            return empty_frame(self._spark, self.schema)
        is_recent = lit(True)
        if since:
            is_recent = col(self._by_day_of) >= lit(since).cast("timestamp_ntz")
            snapshots = {
                day: batch_id
                for day, batch_id in snapshots.items()
                if day >= (since - _EPOCH).days
            }
        elif snapshots and column == self.key[0] and not self._by_day_of:
            partitions = self._parts_of(lookup_keys)
            snapshots = {
                partition: batch_id
                for partition, batch_id in snapshots.items()
                if partition in partitions
            }

        candidates = self._merge(
            snapshots,
            change_batches,
            lambda df: prefilter_by_key_hash(df.filter(is_recent), lookup_keys, column),
            column,
        )
        distinct_keys = lookup_keys.select(column).distinct()
        return lookup_join(
            candidates, distinct_keys, column, "left_semi", null_safe=True
        )

    def changed_rows(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch, excluding tombstones."""
        return (
            self._changes.read([batch_id])
            .filter(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders the current table no longer needs, for a retention job to delete."""
        *older_manifests, latest_manifest = self._manifests.batches() or [0]
        compacted = [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id < latest_manifest
        ]
        written = {
            (partition, batch_id)
            for batch_id in older_manifests
            for partition in self._written_parts(batch_id)
        }
        stale = sorted(written - self._state(None)[0].items())
        return [
            *(self._snapshot(*entry) for entry in stale),
            *map(self._changes.folder, compacted),
        ]

    def _part(self) -> Column:
        if self._by_day_of:
            return coalesce(unix_date(col(self._by_day_of).cast("date")), lit(0))
        return pmod(xxhash64(self.key[0]), lit(_HASH_PARTITIONS))

    def _parts_of(self, rows: DataFrame) -> set[int]:
        return {
            partition for (partition,) in rows.select(self._part()).distinct().collect()
        }

    def _snapshot(self, partition: int | str, batch_id: int) -> str:
        return files.join(self._snapshots(batch_id), f"{_PARTITION_COLUMN}={partition}")

    def _snapshots(self, batch_id: int) -> str:
        return files.join(self.path, "snapshots", str(batch_id))

    def _written_parts(self, batch_id: int) -> list[int]:
        folders = files.glob(self._spark, self._snapshot("*", batch_id))
        return [int(folder.rpartition("=")[2]) for folder in folders]

    def _state(self, before: int | None) -> tuple[dict[int, int], list[int]]:
        """Return each partition's latest snapshot and the IDs of later change batches.

        Scans back only as far as the latest manifest, to avoid listing a long history.
        """
        change_batches = []
        for batch_id in reversed(
            range(self.next_batch() if before is None else before)
        ):
            if self._manifests.has_batch(batch_id):
                return dict(self._manifests.read([batch_id]).collect()), change_batches
            if self._changes.has_batch(batch_id):
                change_batches.insert(0, batch_id)
        return {}, change_batches

    def _fold(self, snapshots: dict[int, int], change_batches: list[int]) -> None:
        batch_id = change_batches[-1]
        affected = self._parts_of(self._changes.read(change_batches))
        rows = self._merge(
            {
                partition: snapshots[partition]
                for partition in affected & snapshots.keys()
            },
            change_batches,
        )
        writer = (
            rows.withColumn(_PARTITION_COLUMN, self._part())
            .hint("rebalance", _PARTITION_COLUMN)
            .write
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(_PARTITION_COLUMN).parquet(self._snapshots(batch_id))

        current = {
            partition: snapshots[partition] for partition in snapshots.keys() - affected
        }
        current |= dict.fromkeys(self._written_parts(batch_id), batch_id)
        columns = [
            pa.array(list(values), pa.int64()) for values in (current, current.values())
        ]
        manifest = self._spark.createDataFrame(
            pa.table(columns, self._manifests.schema.names)
        )
        self._manifests.write(manifest.coalesce(1), batch_id)

    def _merge(
        self,
        snapshots: dict[int, int],
        change_batches: list[int],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        prefilter_column: str | None = None,
    ) -> DataFrame:
        rows = (
            self._changes.read_numbered(change_batches)
            .filter(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )
        if snapshots:
            folders = (self._snapshot(*entry) for entry in snapshots.items())
            snapshot_rows = self._spark.read.schema(self.schema).parquet(*folders)
            rows = rows.unionByName(snapshot_rows.withColumn(_BATCH_COLUMN, lit(-1)))
        rows = prefilter(rows)
        # The base layer holds most of the table and overrides nothing, so skip aggregating its keys.
        later_batches = change_batches if snapshots else change_batches[1:]
        if not later_batches:
            return rows.drop(_BATCH_COLUMN)

        updates = self._changes.read_numbered(later_batches)
        composite_key = to_json(array(*(col(name).cast("string") for name in self.key)))
        latest_batch_by_key = (
            (prefilter(updates) if prefilter_column in self.key else updates)
            .groupBy(composite_key.alias("_whole_key"))
            .agg(F.max(_BATCH_COLUMN).alias("_new_batch"))
        )
        joined = lookup_join(
            rows.withColumn("_whole_key", composite_key),
            latest_batch_by_key,
            "_whole_key",
            "left",
        )
        is_current = coalesce(col(_BATCH_COLUMN) >= col("_new_batch"), lit(True))
        return joined.filter(is_current).drop(_BATCH_COLUMN, "_whole_key", "_new_batch")
