"""Ingest the branches' nightly CSV files, each of which has its own header.

Spark's CSV reader applies one file's header to a whole folder and fails or shifts columns when
layouts vary. Here each file is loaded as one row (``file_id``, ``feed``, ``content``) and parsed
with built-in expressions, so any number of layouts can be read in one parallel pass.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    sha2,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from forecourt.functions.parsing import (
    CSV_RECORD,
    split_csv_fields,
    null_if_missing,
    parse_number,
    parse_time,
    strip_byte_order_mark,
)
from forecourt.operators.skew import lookup_join
from forecourt.sources import files, schemas

FEED_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "interactions": schemas.ANNOTATED_INTERACTIONS,
    "transactions": schemas.TRANSACTIONS,
}
_OPTIONAL_COLUMNS = {"notes"}

ACCEPTED = "accepted"

# By default Spark would list each small file in a separate task, and read only 32 files per task.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "256k",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landing_files(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read ``<landing_dir>/<feed>/*.csv`` as one row per file.

    ``file_id`` is the file name if it is numeric, and a hash of the name otherwise.
    """
    return _load_files(spark.read, landing_dir, feed).union(
        find_empty_files(spark, landing_dir, feed)
    )


def find_empty_files(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Find zero-byte landing files, which Spark's readers skip."""
    paths = files.glob(spark, files.join(landing_dir, feed, "*.csv"), only_empty=True)
    empty_files = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    return empty_files.select(
        _file_id(), lit(feed).alias("feed"), lit("").alias("content")
    )


def stream_landing_files(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each non-empty file once per name, in arrival order. See ``read_landing_files``."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _load_files(reader, landing_dir, feed)


def content_digest() -> Column:
    """Return the SHA-256 digest of a file's content."""
    return sha2("content", 256)


def with_validation_status(landing_files: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``missing_columns``, ``status`` and a ``digest`` of its content.

    The status is 'empty' if the file has no header, 'rejected' if its feed is unknown or a
    required column is missing, and 'accepted' otherwise.
    """
    first_record = regexp_substr(_content_without_bom(), lit(CSV_RECORD))
    required_by_feed = create_map(
        *(
            lit(entry)
            for feed, schema in FEED_SCHEMAS.items()
            for entry in (feed, sorted(set(schema.names) - _OPTIONAL_COLUMNS))
        )
    )
    required_columns = coalesce(try_element_at(required_by_feed, "feed"), array())
    missing_columns = array_except(required_columns, coalesce("header", array()))
    status = (
        when(col("header").isNull(), "empty")
        .when(
            col("feed").isin(*FEED_SCHEMAS) & (col("missing_columns") == ""), ACCEPTED
        )
        .otherwise("rejected")
    )
    return (
        landing_files.withColumn(
            "header", transform(split_csv_fields(first_record), _unquote)
        )
        .withColumn("missing_columns", array_join(missing_columns, ","))
        .withColumns({"status": status, "digest": content_digest()})
    )


def with_record_counts(validated_files: DataFrame) -> DataFrame:
    """Add each file's ``record_count`` and its counts of records with too few or too many fields."""
    records = regexp_extract_all(_content_without_bom(), lit(CSV_RECORD), 0)
    widths = col("widths")
    header_width = array_size("header")
    counts = {
        "record_count": greatest(array_size(widths) - 1, lit(0)),
        "short_records": array_size(
            F.filter(widths, lambda width: width < header_width)
        ),
        "long_records": array_size(
            F.filter(widths, lambda width: width > header_width)
        ),
    }
    field_counts = transform(
        records, lambda record: array_size(split_csv_fields(record))
    )
    return (
        validated_files.withColumn("widths", field_counts)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("widths")
    )


def with_resend_of(validated_files: DataFrame) -> DataFrame:
    """Add ``resend_of``: the lowest ``file_id`` with the same feed and content; null for originals."""
    keyed = validated_files.withColumn("version", concat("digest", "feed"))
    originals = keyed.groupBy("version").agg(F.min("file_id").alias("resend_of"))
    joined = lookup_join(keyed, originals, "version").drop("version")
    return joined.withColumn("resend_of", nullif("resend_of", "file_id"))


def rejection_reason() -> Column:
    """Return a human-readable reason why a file failed validation, or null if it was accepted."""
    return (
        when(col("status") == "empty", "empty file")
        .when(~col("feed").isin(*FEED_SCHEMAS), "unknown feed")
        .when(
            col("status") != ACCEPTED,
            concat(lit("missing columns: "), "missing_columns"),
        )
    )


def typed_schema(feed: str) -> StructType:
    """Return the schema of a feed's typed table."""
    return StructType([schemas.CSV_DROPS["file_id"], *FEED_SCHEMAS[feed]]).add(
        "bad_values", "integer"
    )


def parse_records(accepted_files: DataFrame, feed: str) -> DataFrame:
    """Parse accepted files into one typed row per record, mapping columns by each file's header.

    Short records are padded with nulls. ``bad_values`` counts the timestamps and numbers that were
    present but failed to parse. A record with extra fields may be misaligned with its header, so
    its raw text is kept in ``surplus_record``, which is null for all other records.
    """
    schema = FEED_SCHEMAS[feed]
    positions = [
        array_position("header", name).cast("int").alias(name) for name in schema.names
    ]
    records = (
        accepted_files.select(
            "file_id", "content", array_size("header").alias("width"), *positions
        )
        .select(
            "*",
            posexplode(regexp_extract_all(_content_without_bom(), lit(CSV_RECORD), 0)),
        )
        .filter(col("pos") > 0)
        .withColumn("fields", split_csv_fields(col("col")))
        .withColumns(
            {name: _unquote(get("fields", col(name) - 1)) for name in schema.names}
        )
        .withColumns({name: null_if_missing(col(name)) for name in schema.names})
    )
    parsed = {
        field.name: _parse_field(field)
        for field in schema
        if field.dataType != StringType()
    }
    parse_failures = (
        col(name).isNotNull() & value.isNull() for name, value in parsed.items()
    )
    return records.select(
        "file_id",
        *(parsed.get(name, col(name)).alias(name) for name in schema.names),
        sum(failure.cast("int") for failure in parse_failures).alias("bad_values"),
        when(array_size("fields") > col("width"), col("col")).alias("surplus_record"),
    )


def _load_files(reader, landing_dir: str, feed: str) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
    )
    return reader.load(files.join(landing_dir, feed)).select(
        _file_id(),
        lit(feed).alias("feed"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def _file_id() -> Column:
    file_stem = regexp_extract("path", r"([^/]*)\.csv\z", 1)
    return coalesce(file_stem.try_cast("long"), xxhash64(file_stem)).alias("file_id")


def _content_without_bom() -> Column:
    return strip_byte_order_mark(col("content"))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _parse_field(field: StructField) -> Column:
    if field.dataType == TimestampNTZType():
        return parse_time(col(field.name))
    return parse_number(col(field.name), field.dataType)
