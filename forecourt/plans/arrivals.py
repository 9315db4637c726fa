"""Batch the fact feeds by load date and ingest each row exactly once."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, xxhash64

from forecourt.functions.times import to_calendar_date, days, instant
from forecourt.operators.frames import union_by_name
from forecourt.rules import AS_OF
from forecourt.sources import files
from forecourt.sources.batches import BatchTable
from forecourt.sources.schemas import TABLES
from forecourt.sources.scratch import materialize


class DayRange(NamedTuple):
    """An inclusive range of calendar days from ``first`` to ``last``."""

    first: date
    last: date

    def holds(self, time_col: str) -> Column:
        """Return a range predicate on ``time_col`` that can be pushed down to the Parquet scan."""
        start, last = (instant(datetime.combine(day, time.min)) for day in self)
        return (col(time_col) >= start) & (col(time_col) < last + days(1))


def split_day_ranges(
    tables: Iterable[DataFrame], time_col: str, num_ranges: int
) -> list[DayRange]:
    """Return ``num_ranges`` consecutive, equal-length ranges covering all ``time_col`` values."""
    timestamps = union_by_name(df.select(time_col) for df in tables)
    first, last = timestamps.agg(
        to_calendar_date(F.min(time_col)), to_calendar_date(F.max(time_col))
    ).first()
    if first is None:
        first = last = AS_OF.date()
    length = timedelta(days=(last - first).days // num_ranges + 1)
    starts = [first + i * length for i in range(num_ranges)]
    return [DayRange(start, start + length - timedelta(days=1)) for start in starts]


class IngestionTracker:
    """Tracks the rows a store has ingested from one fact feed, by load time and row hash.

    This allows a day to be loaded before it is complete. Reloading it ingests only the rows added
    since, even if they duplicate earlier rows or have an earlier timestamp.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str):
        path = files.join(base_dir, f"taken_{name}")
        self._taken = BatchTable(spark, path, "loaded_at timestamp_ntz, digest bigint")
        self._columns = TABLES[f"raw_{name}"].names

    def take(self, facts: DataFrame, load_days: DayRange, batch_id: int) -> DataFrame:
        """Return the facts in ``load_days`` not yet ingested and record them under ``batch_id``."""
        in_range = load_days.holds("loaded_at")
        day = to_calendar_date("loaded_at")
        incoming = facts.filter(in_range)
        ingested = self._taken.read(range(batch_id)).filter(in_range)
        prior_totals = _collect_daily_totals(ingested) if batch_id else {}
        new_rows = incoming.filter(~day.isin(*prior_totals))
        if prior_totals:
            current_totals = _collect_daily_totals(
                self._marks(incoming.filter(day.isin(*prior_totals)))
            )
            if changed_days := [
                load_day
                for load_day, _ in current_totals.items() - prior_totals.items()
            ]:
                is_changed = day.isin(changed_days)
                new_rows = new_rows.union(
                    self._additions(
                        incoming.filter(is_changed), ingested.filter(is_changed)
                    )
                )
        self._taken.write(self._marks(new_rows), batch_id)
        return new_rows

    def _marks(self, facts: DataFrame, *extra_cols: Column) -> DataFrame:
        columns = [col(name) for name in self._columns if name in facts.columns]
        digest = xxhash64(*columns, *(column.isNull() for column in columns))
        return facts.select("loaded_at", digest.alias("digest"), *extra_cols)

    def _additions(self, incoming: DataFrame, ingested: DataFrame) -> DataFrame:
        hashed = self._marks(incoming, struct("*").alias("row"), lit(1).alias("copies"))
        return materialize(
            union_by_name([hashed, ingested.withColumn("copies", lit(-1))])
            .groupBy("loaded_at", "digest")
            .agg(
                F.first("row", ignorenulls=True).alias("row"),
                F.sum("copies").alias("copies"),
            )
            .filter(col("copies") > 0)
            .select("row", explode(sequence(lit(1), "copies")))
            .select("row.*")
        )


def _collect_daily_totals(digests: DataFrame) -> dict[date, tuple]:
    checksum = F.sum(col("digest").cast("decimal(20,0)"))
    totals = digests.groupBy(to_calendar_date("loaded_at")).agg(
        struct(count("*"), checksum)
    )
    return dict(totals.collect())
