"""Tests for column expressions on edge cases where the usual built-in gives the wrong result."""

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from forecourt.functions import contacts, parsing, times
from tests.helpers import at, create_dataframe


def assert_maps(spark, data_type, column_fn, cases):
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_normalize_email_lowercases_and_trims_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    cases = {f"{space}É{space}@X{space}": f"é{space}@x" for space in spaces}
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    cases |= {" \t": "", None: None, zero_width_text: zero_width_text}
    assert_maps(spark, "string", contacts.normalize_email, cases)


def test_normalize_phone_requires_exactly_eleven_unicode_digits(spark):
    # Synthetic phone numbers.
    unicode_digits = "\N{FULLWIDTH DIGIT ONE}" * 10 + "\N{MATHEMATICAL BOLD DIGIT ONE}"
    cases = {
        "(01) 9.8765-4321": "01987654321",
        f"tel {unicode_digits}": unicode_digits,
        "1198765432\N{SUPERSCRIPT TWO}": None,
        "+55 11 98765-4321": None,
        "11987654321.0": None,
        "": None,
        None: None,
    }
    assert_maps(spark, "string", contacts.normalize_phone, cases)


@pytest.mark.parametrize("end", ["2024-06-01", "2024-03-11 02:30", "2024-03-10 02:30"])
def test_elapsed_days_are_floored_and_ignore_dst(spark, end):
    starts = [
        "2024-05-31 18:00",
        "2024-06-01 06:00",
        "2024-06-02",
        "2024-05-31 00:00:00.000001",
    ]
    starts += ["2024-03-10 02:30", "2024-03-09 03:00", "1900-01-01 12:00"]
    cases = {at(start): (at(end) - at(start)).days for start in starts} | {None: None}
    end_ts = times.instant(at(end))
    assert_maps(
        spark, "timestamp_ntz", lambda start: times.elapsed_days(start, end_ts), cases
    )


def test_month_and_minute_buckets_use_wall_clock_time(spark):
    months = {
        at("2024-02-29 23:59:59"): date(2024, 2, 1),
        at("1969-12-31"): date(1969, 12, 1),
    }
    assert_maps(spark, "timestamp_ntz", times.month_of, months)
    buckets = {
        at("1969-12-31 23:59:59.5"): -1,
        at("1970-01-01"): 0,
        at("1970-01-01 00:30"): 1,
    }
    assert_maps(spark, "timestamp_ntz", lambda ts: times.minute_bucket(ts, 30), buckets)


def test_parse_time_rejects_invalid_and_incomplete_timestamps(spark):
    valid = ["2024-02-29", "2024-03-10 02:30:00", "2024-03-10T23:59:59"]
    invalid = [
        "2023-02-29",
        "2024",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01\n",
        "0000-01-01",
    ]
    invalid += [
        "2024-03-01 10:00",
        "2024-03-01 24:00:00",
        "2024-03-01T10:00:00Z",
        "01/03/2024",
    ]
    invalid += ["2024-03-01 23:59:60"]
    cases = {text: at(text) for text in valid} | dict.fromkeys(invalid)
    assert_maps(spark, "string", parsing.parse_time, cases)


def test_parse_number_requires_plain_decimals_within_range(spark):
    valid = {
        "7": "7",
        "-0.005": "-0.01",
        "007.124": "7.12",
        "0." + "9" * 60: "1",
        "0" * 60: "0",
    }
    invalid = [
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "1,5",
        "\N{FULLWIDTH DIGIT ONE}",
        "9" * 17,
        "9" * 60,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(
        spark, "string", lambda text: parsing.parse_number(text, "decimal(18,2)"), cases
    )


def test_null_if_missing_requires_exact_token_match(spark):
    cases = dict.fromkeys(["", *parsing.MISSING_VALUE_TOKENS]) | {
        "na": "na",
        " NA": " NA",
    }
    assert_maps(spark, "string", parsing.null_if_missing, cases)
