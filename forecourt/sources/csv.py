"""Read and write CSV with a header row. Quotes are escaped by doubling; backslashes are literal."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    inline,
    left,
    length,
    lit,
    nvl2,
    posexplode,
    raise_error,
    regexp_extract_all,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType, TimestampNTZType

from forecourt.functions.columns import named
from forecourt.functions.parsing import (
    CSV_LINE,
    split_csv_fields,
    has_unclosed_quote,
    null_if_missing,
    strip_byte_order_mark,
)
from forecourt.sources import files, large_csv

SURPLUS_RECORD = "_surplus_record"
MAX_TASK_BYTES = 32 * 1024**2
_SMALLEST_TASK_BYTES = 4 * 1024**2
_GZIP_FILE_ROWS = 250_000

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4|snappy|deflate)\z"
_CSV_OPTIONS = {"header": True, "escape": '"'}

# With the default nullValue, Spark reads both an empty field and a quoted empty string as null.
# Setting it to a Unicode noncharacter makes only the unquoted empty field null.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def read_extract(
    spark: SparkSession,
    path: str,
    max_task_bytes: int = MAX_TASK_BYTES,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Read an external CSV file or folder as strings, converting missing values to null.

    Types are not inferred, so phone numbers and IDs keep their leading zeros. Lines end in LF or
    CRLF, quoted line breaks are preserved, and a quote is special only at the start of a field.
    Files larger than ``max_task_bytes`` are split across tasks without affecting the result.

    To avoid silent corruption, the read fails on inconsistent headers, an unclosed quote, or a
    record with more fields than the header. With ``lenient``, a record with extra fields is
    instead returned with its raw text in ``SURPLUS_RECORD``, which is null for all other records.
    """
    schema = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).schema
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    is_large = (col("_metadata.file_size") > max_task_bytes) | is_compressed
    whole_files = spark.read.text(path, wholetext=True)
    records = _records(whole_files.filter(~is_large))
    lines = spark.read.text(path, lineSep="\n").filter(is_large)
    if not lines.isEmpty():
        records = records.union(large_csv.records(lines))
    # Repartition a small table with too few files, since field parsing dominates the cost.
    num_partitions = files.total_bytes(spark, path) // _SMALLEST_TASK_BYTES
    if (
        len(whole_files.inputFiles())
        < num_partitions
        <= spark.sparkContext.defaultParallelism
    ):
        records = records.repartition(num_partitions)

    rows = _split_fields(records, schema, path)
    columns = [null_if_missing(named(name)).alias(name) for name in schema.names]
    if lenient:
        return rows.select(*columns, SURPLUS_RECORD)
    surplus_error = raise_error(
        concat(lit(f"Surplus fields in {path}: "), SURPLUS_RECORD)
    )
    return rows.filter(nvl2(SURPLUS_RECORD, surplus_error, lit(True))).select(*columns)


def read_output_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_csv`` output as strings. Empty strings and 'NA' are not treated as null."""
    return spark.read.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        nullValue=_UNUSED_NULL_MARKER,
        **_CSV_OPTIONS,
    )


def write_csv(rows: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Overwrite ``path`` with a folder of CSV files, each with a header row.

    Leading and trailing whitespace and microsecond precision are preserved. Files written with
    ``gzip`` are not splittable, so their row count is capped.
    """
    gzip_options = (
        {"compression": "gzip", "maxRecordsPerFile": _GZIP_FILE_ROWS} if gzip else {}
    )
    timestamp_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    formatted = rows.withColumns(
        {name: named(name).cast("string") for name in timestamp_columns}
    )
    formatted.write.options(**gzip_options).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def _records(whole_files: DataFrame) -> DataFrame:
    """Split whole-file rows into one row per CSV ``record``, with an ``is_header`` flag."""
    matches = regexp_extract_all(strip_byte_order_mark(col("value")), lit(CSV_LINE), 0)
    record_arrays = whole_files.select(
        explode(array(array_remove(matches, "\r"))).alias("records")
    )
    is_truncated = has_unclosed_quote(try_element_at("records", lit(-1)))
    validated = when(
        is_truncated, raise_error(large_csv.UNCLOSED_QUOTE_MESSAGE)
    ).otherwise(col("records"))
    indexed = record_arrays.select(posexplode(validated).alias("place", "record"))
    return indexed.select("record", (col("place") == 0).alias("is_header"))


def _split_fields(records: DataFrame, schema: StructType, path: str) -> DataFrame:
    record = col("record")
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    options = {
        "escape": _CSV_OPTIONS["escape"],
        "columnNameOfCorruptRecord": SURPLUS_RECORD,
    }
    fields = from_csv(record, f"{schema.toDDL()}, {SURPLUS_RECORD} string", options)
    # A generator is evaluated once per row; a plain column would be parsed again in each filter.
    rows = records.select(col("is_header").alias("_is_header"), inline(array(fields)))

    header_error = raise_error(f"The files of {path} differ in their header.")
    is_data = when(~col("_is_header"), True).when(_matches_header(schema.names), False)
    has_extra_fields = array_size(split_csv_fields(col(SURPLUS_RECORD))) > len(schema)
    surplus_record = when(has_extra_fields, col(SURPLUS_RECORD))
    return rows.filter(is_data.otherwise(header_error)).withColumn(
        SURPLUS_RECORD, surplus_record
    )


def _matches_header(column_names: list[str]) -> Column:
    """Check if a row matches the header. Spark appends the index to empty and duplicate names."""
    conditions = (
        coalesce(named(name), lit("_c")).isin(name, name.removesuffix(str(index)))
        for index, name in enumerate(column_names)
    )
    return reduce(Column.__and__, conditions)
