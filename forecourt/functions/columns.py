"""General-purpose expressions: null handling, sort keys and monetary amounts."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str

# Use exact decimals for money so that sums do not depend on the order of partition aggregation.
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nulls_last_key(*cols: ColumnOrName) -> Column:
    """Build a composite sort key for ``min_by``, with each column ascending and nulls last."""
    parts = [part for col in map(as_column, cols) for part in (col.isNull(), col)]
    return struct(*(part.alias(f"key_{index}") for index, part in enumerate(parts)))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def money_total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def nan_to_null(field: StructField) -> Column:
    """Return the field's column, replacing NaN with null for floating-point types."""
    col = named(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return when(~isnan(col), col)
    return col


def count_missing_values(fields: Iterable[StructField]) -> Column:
    """Count the null or NaN values in a group across all the given fields."""
    missing_per_row = reduce(
        add, (nan_to_null(field).isNull().cast("int") for field in fields)
    )
    return zero_if_null(F.sum(missing_per_row))
