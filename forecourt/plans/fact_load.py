"""Incrementally load the clean fact tables and record each load in a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from forecourt.functions.times import to_calendar_date
from forecourt.operators.actions import run_concurrently
from forecourt.operators.frames import union_by_name
from forecourt.plans.arrivals import DayRange, IngestionTracker
from forecourt.sources import files
from forecourt.sources.batches import BatchTable
from forecourt.sources.schemas import EVENT_DATE_COLUMNS, TABLES
from forecourt.sources.scratch import scratch_scope
from forecourt.warehouse.cleaning import CLEANERS

_LEDGER_SCHEMA = """
    table_name string, load_day date,
    rows_read bigint, rows_stored bigint, rows_rejected bigint, late_rows bigint
"""


class FactStore:
    """Clean fact tables in a directory, loaded in batches of possibly incomplete days.

    The ledger is written last and commits the batch. A batch that fails before then is not
    visible to readers and is overwritten by the next load.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._ledger = BatchTable(
            spark, files.join(base_dir, "load_ledger"), _LEDGER_SCHEMA
        )

    def load(
        self,
        dimension: DataFrame,
        interactions: DataFrame,
        transactions: DataFrame,
        load_days: DayRange,
    ) -> None:
        """Clean and append the rows in ``load_days`` that have not been loaded yet."""
        batch_id = self._ledger.next_batch()

        def append_facts(name: str, facts: DataFrame) -> DataFrame:
            new_facts = IngestionTracker(self._spark, self._folder, name).take(
                facts, load_days, batch_id
            )
            cleaned = CLEANERS[name](new_facts, dimension)
            table = BatchTable(self._spark, self._path(name), cleaned.schema)
            table.write(cleaned, batch_id)
            return _ledger_entries(name, new_facts, table.read([batch_id]))

        with scratch_scope(self._spark):
            entries = run_concurrently(
                self._spark,
                partial(append_facts, "interactions", interactions),
                partial(append_facts, "transactions", transactions),
            )
            self._ledger.write(union_by_name(entries), batch_id)

    def ledger(self) -> DataFrame:
        """Return read, stored, rejected and late-arriving row counts per table and load day."""
        entries = self._ledger.read()
        sums = (F.sum(name).alias(name) for name in entries.columns[2:])
        return entries.groupBy("table_name", "load_day").agg(*sums)

    def facts(self, name: str) -> DataFrame:
        """Read 'interactions' or 'transactions' from all committed batches."""
        table = BatchTable(self._spark, self._path(name), TABLES[f"clean_{name}"])
        paths = [table.folder(batch_id) for batch_id in self._ledger.batches()]
        return (
            self._spark.read.parquet(*paths, mergeSchema=True)
            if paths
            else table.read([])
        )

    def _path(self, name: str) -> str:
        return files.join(self._folder, f"clean_{name}")


def _ledger_entries(name: str, new_facts: DataFrame, stored: DataFrame) -> DataFrame:
    load_day = to_calendar_date("loaded_at")
    is_late = to_calendar_date(EVENT_DATE_COLUMNS[name]) < load_day
    read_flags = new_facts.select("loaded_at", lit(True).alias("read"))
    stored_flags = stored.select(
        "loaded_at", lit(True).alias("kept"), is_late.alias("late")
    )
    return (
        union_by_name([read_flags, stored_flags])
        .groupBy(lit(name).alias("table_name"), load_day.alias("load_day"))
        .agg(
            count("read").alias("rows_read"),
            count("kept").alias("rows_stored"),
            (count("read") - count("kept")).alias("rows_rejected"),
            count_if("late").alias("late_rows"),
        )
    )
