"""Test helpers for building inputs and checking results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.skew import HOT_KEY_ROWS_CONF

# Lower the hot key threshold and disable automatic broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

at = datetime.fromisoformat


def create_arrow_table(schema: StructType, records: list) -> pa.Table:
    """Create an Arrow table from dicts or tuples, filling omitted columns with null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, records: list
) -> DataFrame:
    """Create a DataFrame from records and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows_equal(df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_row_counts(df)
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}; missing: {expected - actual}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
