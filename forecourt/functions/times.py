"""Time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    floor,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
)

from forecourt.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def instant(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: datetime, months_back: int = 0) -> datetime:
    """Return the start of the month ``months_back`` months before ``moment``."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months_back, 12)
    return datetime(year, month + 1, 1)


def days(count: int) -> Column:
    """Create an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def minute_interval(count: int) -> Column:
    """Create an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounded down, so -6 hours gives -1.

    Neither built-in does this: ``datediff`` counts date boundaries and ``timestampdiff`` truncates.
    """
    interval = as_column(end) - as_column(start)
    truncated = extract(lit("DAY"), interval)
    return truncated.cast("long") - (interval < make_dt_interval(truncated)).cast(
        "long"
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from ``start`` to ``end`` with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_calendar_date(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def month_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_calendar_date(moment), "month")


def day_bucket(moment: ColumnOrName, width_days: int) -> Column:
    """Return a timestamp's bucket index. Values in one bucket are under ``width_days`` apart."""
    return floor(unix_date(to_calendar_date(moment)) / width_days)


def minute_bucket(moment: ColumnOrName, width_minutes: int) -> Column:
    """Return a timestamp's bucket index, using fixed buckets of ``width_minutes`` minutes."""
    epoch_seconds = elapsed_seconds(instant(_EPOCH), moment).cast("double")
    return floor(epoch_seconds / (60 * width_minutes))
