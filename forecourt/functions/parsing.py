"""Parse typed values from text. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, substr, when
from pyspark.sql.types import DataType

# Missing-value tokens written by spreadsheets and dataframe libraries, besides the empty field.
MISSING_VALUE_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Lines end in LF or CRLF; quoted fields escape quotes by doubling and may contain commas and
# line breaks. Possessive quantifiers keep matching linear and avoid stack overflow on long input.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
CSV_RECORD = rf"(?=[^\r\n]|\r(?!\n)){CSV_FIELD}(?:,{CSV_FIELD})*+"

# Matches a record including any trailing CR, or the remaining input if a quote is unclosed. It
# scans only for quotes and line feeds, which is several times faster than matching each field.
CSV_LINE = r'(?:[^"\n]+|(?<![^,\n])"(?:[^"]+|"")*+(?:"|\z)|")++'
_BALANCED_QUOTES = r'\A(?:[^"]+|(?<![^,])"(?:[^"]+|"")*+"|(?<=[^,])")*+\z'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
DATE_WITH_OPTIONAL_TIME = rf"\A{_DATE}(?:[ T]{_TIME})?\z"
ISO_SECONDS = rf"\A{_DATE}T{_TIME}\z"
_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) from a file's text, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a possibly partial CSV record ends inside a quoted field."""
    return ~record.rlike(_BALANCED_QUOTES)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({CSV_FIELD})"), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~text.isin("", *MISSING_VALUE_TOKENS), text)


def parse_time(text: Column, layout: str = DATE_WITH_OPTIONAL_TIME) -> Column:
    """Parse a timestamp matching the ``layout`` regex, returning null if it is invalid.

    A cast alone would also accept '2024' or a time zone suffix.
    """
    return when(text.rlike(layout), text.try_cast("timestamp_ntz"))


def parse_number(text: Column, data_type: DataType | str) -> Column:
    """Parse a plain decimal number as ``data_type``, returning null if invalid or out of range.

    Exponents, spaces and thousands separators are not accepted.
    """
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast(data_type))
