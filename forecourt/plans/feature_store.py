"""Incrementally update the stored churn features and write historical snapshots."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.functions.times import to_calendar_date, instant
from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import prefilter_by_key_hash
from forecourt.plans.arrivals import DayRange, IngestionTracker
from forecourt.rules import AS_OF
from forecourt.sources import files
from forecourt.sources.batches import BatchTable, KeyedTable
from forecourt.sources.schemas import CHURN_FEATURES
from forecourt.sources.scratch import materialize, scratch_folder, scratch_scope
from forecourt.sources.tables import write_parquet
from forecourt.warehouse.cleaning import drop_orphans
from forecourt.warehouse.features import (
    features_from_activity,
    merge_activity,
    summarize_activity,
)

_KEY = ["customer_id"]
_COMPLETED_BATCH_SCHEMA = "first_day date, last_day date, as_of timestamp_ntz"


class FeatureStore:
    """A churn feature table that is updated incrementally, without rereading historical facts.

    It also stores mergeable activity aggregates per customer, including individual service dates,
    so that a late-arriving service can still split an earlier service interval. The dimension and
    ``as_of`` are fixed for the lifetime of a store. The completed days are written last, so an
    interrupted batch is recomputed from the previous state.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of: datetime = AS_OF):
        self._spark = spark
        self._folder = base_dir
        self._as_of = as_of
        self._features = KeyedTable(
            spark, files.join(base_dir, "features"), CHURN_FEATURES, _KEY
        )
        self._finished = BatchTable(
            spark, files.join(base_dir, "finished_days"), _COMPLETED_BATCH_SCHEMA
        )

    def update(
        self,
        dimension: DataFrame,
        interactions: DataFrame,
        transactions: DataFrame,
        load_days: DayRange,
    ) -> None:
        """Update the features with the facts in ``load_days`` that have not been ingested yet."""
        batch_id = self._finished.next_batch()
        completed = self._finished.read()
        if not completed.filter(col("as_of") != instant(self._as_of)).isEmpty():
            raise ValueError(f"{self._folder} holds features for another as-of time.")
        with scratch_scope(self._spark):
            new_facts = [
                IngestionTracker(self._spark, self._folder, name).take(
                    facts, load_days, batch_id
                )
                for name, facts in [
                    ("interactions", interactions),
                    ("transactions", transactions),
                ]
            ]
            activity = self._absorb(
                summarize_activity(*new_facts, self._as_of), batch_id
            )
            if batch_id:
                dimension = drop_orphans(
                    prefilter_by_key_hash(dimension, activity, "customer_id"), activity
                )
            self._features.upsert(
                features_from_activity(dimension, activity, self._as_of), batch_id
            )
        range_cols = {
            "first_day": lit(load_days.first),
            "last_day": lit(load_days.last),
        }
        entry = self._spark.range(0, 1, 1, 1).withColumns(
            range_cols | {"as_of": instant(self._as_of)}
        )
        self._finished.write(entry, batch_id)

    def features(self) -> DataFrame:
        """Return the feature table as of the last completed batch."""
        return self._features.read(before=self._finished.next_batch())

    def _absorb(self, activity: DataFrame, batch_id: int) -> DataFrame:
        """Merge and upsert new activity, returning the full activity of the affected customers."""
        table = KeyedTable(
            self._spark, files.join(self._folder, "activity"), activity.schema, _KEY
        )
        if batch_id:
            activity = materialize(activity)
            activity = merge_activity(
                union_by_name(
                    [table.lookup(activity, "customer_id", before=batch_id), activity]
                )
            )
        table.upsert(activity, batch_id)
        return table.changed_rows(batch_id)


def write_snapshots(
    snapshots: DataFrame, as_of_times: Sequence[datetime], path: str
) -> DataFrame:
    """Overwrite only the date partitions for ``as_of_times``, even if a snapshot is empty."""
    spark = snapshots.sparkSession
    staging_dir = scratch_folder(snapshots.sparkSession, "snapshots")
    staged = write_parquet(
        snapshots.withColumn("snapshot", to_calendar_date("as_of")),
        staging_dir,
        ["snapshot"],
    )

    def overwrite_partition(day: date) -> None:
        partition_df = staged.filter(col("snapshot") == day).drop("snapshot")
        write_parquet(partition_df, files.join(path, f"snapshot={day}"))

    run_concurrently(
        spark,
        *(
            partial(overwrite_partition, day)
            for day in {ts.date() for ts in as_of_times}
        ),
    )
    return spark.read.schema(staged.schema).parquet(path).drop("snapshot")
