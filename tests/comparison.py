"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RAW_TABLES = (
    "raw_customers",
    "raw_interactions",
    "raw_transactions",
    "raw_campaigns",
    "customer_sync",
    "dealer_logs",
    "crm_webhooks",
    "csv_drops",
    "churn_labels",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query))


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
