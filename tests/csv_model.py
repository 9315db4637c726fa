"""Reference implementation of branch CSV ingestion, parsing each file with Python's csv module."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from forecourt.functions.parsing import MISSING_VALUE_TOKENS
from forecourt.sources.drops import FEED_SCHEMAS

csv.field_size_limit(10**9)


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV content into records, including the header and skipping empty lines."""
    text = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(text) if record]


def validation_rows(files: list[dict]) -> list[tuple]:
    """Return the expected validation row for each file."""
    rows, original_ids = [], {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        header, *records = parse_csv_records(file["content"]) or [[]]
        required = (
            set(FEED_SCHEMAS[file["feed"]].names) - {"notes"}
            if file["feed"] in FEED_SCHEMAS
            else set()
        )
        missing = ",".join(sorted(required - set(header)))
        status = (
            "empty"
            if not header
            else "rejected" if missing or not required else "accepted"
        )
        num_short = sum(len(record) < len(header) for record in records)
        num_long = sum(len(record) > len(header) for record in records)
        duplicate_of = original_ids.get((file["feed"], file["content"]))
        original_ids.setdefault((file["feed"], file["content"]), file["file_id"])
        rows.append(
            (
                file["file_id"],
                file["feed"],
                status,
                missing,
                len(records),
                num_short,
                num_long,
                duplicate_of,
            )
        )
    return rows


def typed_rows(
    files: list[dict], feed: str, *, skip_resent: bool = False
) -> list[tuple]:
    """Return the expected rows for a feed, cast to its schema."""
    contents = {file["file_id"]: file["content"] for file in files}
    rows = []
    for file_id, file_feed, status, *_, duplicate_of in validation_rows(files):
        if (
            file_feed == feed
            and status == "accepted"
            and not (skip_resent and duplicate_of)
        ):
            header, *records = parse_csv_records(contents[file_id])
            valid_records = (
                dict(zip(header, fields))
                for fields in records
                if len(fields) <= len(header)
            )
            rows += [
                (file_id, *_cast_record(record, FEED_SCHEMAS[feed].names))
                for record in valid_records
            ]
    return rows


def _cast_record(record: dict[str, str], columns: list[str]) -> list:
    non_null_cols = [
        name
        for name in columns
        if record.get(name, "") not in ("", *MISSING_VALUE_TOKENS)
    ]
    values = {name: _parse_value(name, record[name]) for name in non_null_cols}
    return [*map(values.get, columns), list(values.values()).count(None)]


def _parse_value(column: str, text: str) -> object:
    if column.endswith(("_date", "_at")):
        try:
            format_match = re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text)
            return datetime.fromisoformat(text) if format_match else None
        except ValueError:
            return None
    if column not in ("amount", "duration_seconds"):
        return text
    if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return None
    if column == "duration_seconds":
        return float(text)
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None
