"""Container for the four star schema tables, built from raw tables or read from a directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.actions import run_concurrently
from forecourt.rules import AS_OF
from forecourt.sources import csv
from forecourt.sources.schemas import cast_to_schema
from forecourt.sources.tables import FORMATS, find_table
from forecourt.warehouse import cleaning, features


class Star(NamedTuple):
    """The dimension, both fact tables and the feature table. Fields match the stored table names."""

    customer_360: DataFrame
    clean_interactions: DataFrame
    clean_transactions: DataFrame
    churn_features: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name."""
        return self._asdict()


def build_star(
    dimension: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    as_of: datetime = AS_OF,
) -> Star:
    """Build the star schema. Pass a materialized dimension, since all four tables read it."""
    flag_cols = [name for name in dimension.columns if name == "is_shadow"]
    derived = run_concurrently(
        dimension.sparkSession,
        lambda: cleaning.clean_interactions(interactions, dimension),
        lambda: cleaning.clean_transactions(transactions, dimension),
        lambda: features.churn_features(
            dimension, interactions, transactions, as_of, keep=flag_cols
        ),
    )
    return Star(dimension, *derived)


def read_star(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = FORMATS
) -> Star:
    """Read the stored outputs with their declared types, exactly as they were written."""

    def read_table(table: str) -> DataFrame:
        path = find_table(spark, data_dir, table, formats)
        df = (
            csv.read_output_csv(spark, path)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        )
        return cast_to_schema(df, table)

    return Star(
        *run_concurrently(
            spark, *(partial(read_table, table) for table in Star._fields)
        )
    )
