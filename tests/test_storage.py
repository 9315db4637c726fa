"""Tests for CSV and Parquet I/O, batch tables and scratch storage."""

import csv
import gzip
import random
import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from forecourt.operators.actions import run_concurrently
from forecourt.sources import scratch
from forecourt.sources.batches import BatchTable, KeyedTable
from forecourt.sources.csv import read_extract, read_output_csv, write_csv
from forecourt.sources.schemas import LOADED_INTERACTIONS, InputError, cast_to_schema
from forecourt.sources.tables import RawTables, write_parquet
from tests.helpers import (
    assert_rows_equal,
    at,
    create_dataframe,
    collect_row_counts,
    settings,
)

# Synthetic strings covering all CSV escaping cases.
TEXTS = ["a,b", 'say "hi"', '"', "a\nb", "a\n\n,\nb", "a\r\nb"]
TEXTS += [" padded ", "C:\\", "é🚗", "007", "#x"]
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "1",
}


def write_csv_records(path, records, encoding="utf-8", **dialect):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(records)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    timestamp = at("2024-03-10 02:30:00.000001")
    records = [
        {
            "interaction_id": text,
            "notes": text,
            "interaction_date": timestamp,
            "duration_seconds": 0.1,
        }
        for text in [*TEXTS, "", "NA", None, "x" * 50_000]
    ]
    df = create_dataframe(spark, LOADED_INTERACTIONS, [*records, {}])
    write_csv(df, str(tmp_path))
    stored_df = cast_to_schema(
        read_output_csv(spark, str(tmp_path)), "clean_interactions"
    )
    assert stored_df.dtypes == df.dtypes
    assert collect_row_counts(stored_df) == collect_row_counts(df)


def test_extracts_are_read_by_column_name(spark, tmp_path):
    header = [
        "amount",
        "branch.name",
        "transaction_type",
        "customer_id",
        "transaction_date",
    ]
    records = [
        header,
        ["1.005", " a ", "N/A", "007", "2024-01-02"],
        ["lots", "", "x", "c", "soon"],
    ]
    write_csv_records(tmp_path / "raw_transactions.csv", records, encoding="utf-8-sig")
    transactions = RawTables(spark, str(tmp_path)).transactions
    assert transactions.columns == header
    assert_rows_equal(
        transactions,
        [
            (Decimal("1.01"), " a ", None, "007", at("2024-01-02")),
            (None, None, "x", "c", None),
        ],
    )


def test_input_errors_name_missing_tables_and_columns(spark, tmp_path):
    write_csv_records(tmp_path / "raw_campaigns.csv", [["campaign_id", "channel"]])
    with pytest.raises(InputError, match="raw_customers not found"):
        RawTables(spark, str(tmp_path)).extracts()
    with pytest.raises(
        InputError, match="raw_campaigns lacks required columns: end_date, start"
    ):
        RawTables(spark, str(tmp_path)).campaigns.count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_large_files_are_read_in_blocks(spark, tmp_path, line_end, line_breaks):
    rng = random.Random(0)
    texts = [text for text in TEXTS if line_breaks or "\n" not in text] + [None]
    records = [(str(index), *rng.choices(texts, k=2)) for index in range(400)]
    for name, part in [("a.csv", records[:250]), ("b.csv", records[250:])]:
        lines = [("id", "one.a", "two"), *part]
        write_csv_records(tmp_path / name, lines, "utf-8-sig", lineterminator=line_end)
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_rows_equal(
            read_extract(spark, str(tmp_path), max_task_bytes=400), records
        )


@pytest.mark.parametrize("max_task_bytes", [1, 10_000])
def test_rejects_mismatched_headers_across_files(spark, tmp_path, max_task_bytes):
    write_csv_records(tmp_path / "a.csv", [("one", "two"), ("a\nb", "c")])
    write_csv_records(tmp_path / "b.csv", [("two", "one"), ("a", "b")])
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path), max_task_bytes).collect()


@pytest.mark.parametrize("max_task_bytes", [1, 2000, 10**6])
def test_parsed_rows_are_independent_of_file_size(spark, tmp_path, max_task_bytes):
    long_text = "many\r\n1,lines\n" * 100
    raw_to_parsed = {
        '"a\r\nb"': "a\r\nb",
        '"a\rb"': "a\rb",
        '"a\r"': "a\r",
        '17" wheel': '17" wheel',
    }
    raw_to_parsed |= {
        '"\n""\n,""\n"': '\n"\n,"\n',
        'a""b"': 'a""b"',
        '"q"': "q",
        f'"{long_text}"': long_text,
    }
    fields = [*raw_to_parsed, *random.Random(0).choices(list(raw_to_parsed), k=100)]
    lines = [f"{index},{field}\r\n" for index, field in enumerate(fields)]
    for name, part in [("a.csv", lines[:8]), ("b.csv", lines[8:90])]:
        (tmp_path / name).write_bytes("".join(["\r\nid,text\r\n\r\n", *part]).encode())
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("".join(["id,text\n", *lines[90:]]).encode())
    )
    with settings(
        spark,
        SMALL_PARTITIONS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        df = read_extract(spark, str(tmp_path), max_task_bytes)
        assert_rows_equal(
            df,
            [(str(index), raw_to_parsed[field]) for index, field in enumerate(fields)],
        )


@pytest.mark.parametrize("max_task_bytes", [1, 10_000])
def test_malformed_records_are_not_silently_truncated(spark, tmp_path, max_task_bytes):
    def write_and_read(name, text, **options):
        (tmp_path / name).write_text(text)
        return read_extract(spark, str(tmp_path / name), max_task_bytes, **options)

    with pytest.raises(Exception, match="ends inside a quoted field"):
        write_and_read("a.csv", 'id,text\n1,"open\n2,b\n').collect()
    with pytest.raises(Exception, match="Surplus fields"):
        write_and_read("b.csv", "id,text\n1,a,b\n").collect()
    df = write_and_read("c.csv", ',text\n1,a,b\n2\n3,"c,d"', lenient=True)
    assert_rows_equal(df, [("1", "a", "1,a,b"), ("2", None, None), ("3", "c,d", None)])


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    df = create_dataframe(
        spark, "part string, value int", [("a", 1), ("b", 2), (None, 3)]
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_parquet(df, str(tmp_path), ["part"])
        stored_df = write_parquet(df.filter("value > 1"), str(tmp_path), ["part"])
    assert_rows_equal(stored_df, [("b", 2), (None, 3)])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert_rows_equal(table.read(), [])
    table.write(spark.range(2), 0)
    table.write(spark.range(5, 9), 1)
    Path(table.folder(1), "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.write(spark.range(7, 8), table.next_batch())
    assert_rows_equal(table.read(), [(0,), (1,), (7,)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    schema = "key string, value int"
    keys = ["a", "b", "c", "", None]
    rng = random.Random(0)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    versions = [[]]
    for batch in range(7):
        rows = [(key, batch) for key in rng.choices(keys, k=3)]
        deleted_key = rng.choice(keys)
        table.upsert(
            create_dataframe(spark, schema, rows),
            batch,
            remove=create_dataframe(spark, schema, [(deleted_key,)]),
        )
        changed_keys = {deleted_key, *(key for key, _ in rows)}
        versions.append(
            [row for row in versions[-1] if row[0] not in changed_keys] + rows
        )
    for batch, expected in enumerate(versions):
        assert_rows_equal(table.read(before=batch), expected)

    superseded = table.superseded_folders()
    assert (
        sum("changes" in Path(folder).parts for folder in superseded)
        == 5
        < len(superseded)
    )
    for folder in superseded:
        shutil.rmtree(folder)
    assert_rows_equal(table.read(), versions[-1])
    assert table.next_batch() == 7


def test_compaction_and_lookup_prune_day_partitions(spark, tmp_path):
    schema = "key int, at timestamp_ntz"
    timestamps = [at(f"2024-01-0{day}") for day in range(1, 6)]
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], snapshot_every=1, by_day_of="at"
    )
    rows = list(enumerate(timestamps))
    updated_row = (0, timestamps[4])
    table.upsert(create_dataframe(spark, schema, rows), 0)
    table.upsert(
        create_dataframe(spark, schema, [updated_row]),
        1,
        remove=create_dataframe(spark, schema, rows[:1]),
    )
    table.upsert(create_dataframe(spark, schema, []), 2)
    assert [len(list(tmp_path.glob(f"snapshots/{batch}/*=*"))) for batch in (0, 1)] == [
        5,
        1,
    ]
    assert_rows_equal(table.read(), [updated_row, *rows[1:]])

    # Corrupt the earliest partitions so the lookup fails unless they are pruned.
    for path in sorted(tmp_path.glob("snapshots/0/*/*.parquet"))[:3]:
        path.write_text("spoiled")
    recent_df = table.lookup(
        create_dataframe(spark, schema, rows[:4]), "key", since=timestamps[3].date()
    )
    assert_rows_equal(recent_df, [updated_row, rows[3]])


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        paths = [Path(path.removeprefix("file:")) for path in scoped_df.inputFiles()]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 3


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    stored_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )
    assert stored_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
