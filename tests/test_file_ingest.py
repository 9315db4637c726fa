"""Tests for branch CSV validation and ingestion, using Python's CSV reader as the reference."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.plans.file_ingest import FeedStore, validate_files
from forecourt.sources import drops
from forecourt.sources.schemas import CSV_DROPS
from forecourt.streaming.landing import load_landed_files
from forecourt.streaming.runner import TriggerConfig
from tests import csv_model
from tests.helpers import assert_rows_equal, create_dataframe, collect_row_counts

TRANSACTIONS_HEADER = (
    "transaction_id,customer_id,transaction_date,transaction_type,amount"
)
INTERACTIONS_HEADER = (
    "interaction_id,customer_id,interaction_date,channel,campaign_id,outcome"
)
LONG_NOTE = 'a ""quoted"", long\n' * 20_000

# Synthetic test files, most of them intentionally malformed.
EDGE_CASE_FILES = [
    {"file_id": file_id, "feed": feed, "content": content}
    for file_id, (feed, content) in enumerate(
        [
            (
                "transactions",
                f'{TRANSACTIONS_HEADER}\nt1,c1,2024-02-30,x,1.005\nt2\n,,,,,\n \n""\n',
            ),
            (
                "transactions",
                f"\N{BYTE ORDER MARK}\r\n\n{TRANSACTIONS_HEADER}\r\n\r\n,,,,{'9' * 17}",
            ),
            ("transactions", "amount,Customer_ID\n1,c1\n"),
            ("transactions", "\N{BYTE ORDER MARK}\n\r\n"),
            ("transactions", TRANSACTIONS_HEADER),
            ("invoices", "a,b\n1\n1,2,3\n"),
            ("invoices", ""),
            (
                "interactions",
                f'"notes",duration_seconds,{INTERACTIONS_HEADER}\n" \\""\r\n\n🚗,",-1.5\n',
            ),
            (
                "interactions",
                f'notes,duration_seconds,{INTERACTIONS_HEADER}\n"{LONG_NOTE}",1e3,"NA"',
            ),
            ("interactions", f"duration_seconds,{INTERACTIONS_HEADER}\n5, i1 ,\\\n"),
            ("interactions", f"duration_seconds,{INTERACTIONS_HEADER}\n5, i1 ,\\\n"),
        ],
        start=1,
    )
]


@pytest.fixture(scope="module")
def files(sample_dir):
    return (
        EDGE_CASE_FILES
        + pq.read_table(Path(sample_dir, "csv_drops.parquet")).to_pylist()
    )


def write_landing_files(base_dir, files):
    for file in files:
        path = base_dir / "landing" / file["feed"] / f"{file['file_id']}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    return str(base_dir / "landing")


def test_validation(spark, tmp_path, files):
    expected = csv_model.validation_rows(files)
    assert_rows_equal(
        validate_files(create_dataframe(spark, CSV_DROPS, files), str(tmp_path)),
        expected,
    )

    quarantine = spark.read.parquet(f"{tmp_path}/quarantined_files.parquet")
    reasons = dict(quarantine.select("file_id", "reason").collect())
    assert set(reasons) == {row[0] for row in expected if row[2] != "accepted"}
    assert reasons[3].startswith("missing columns: customer_id,transaction_date")
    assert (reasons[4], reasons[6]) == ("empty file", "unknown feed")


@pytest.mark.parametrize(
    ("feed", "skip_resent"), [("customers", False), ("interactions", True)]
)
def test_loads_landing_directory_incrementally(
    spark, tmp_path, files, feed, skip_resent
):
    store = FeedStore(spark, str(tmp_path), feed)
    resent = [file | {"file_id": file["file_id"] + 10**12} for file in files[:30]]
    for new_files in (files[:60], files[60:] + resent, []):
        landing_df = drops.read_landing_files(
            spark, write_landing_files(tmp_path, new_files), feed
        )
        store.load_new(landing_df, skip_resent=skip_resent)
    expected = csv_model.typed_rows(files + resent, feed, skip_resent=skip_resent)
    assert_rows_equal(store.rows.read(), expected)


def test_stream_loads_each_file_once_and_quarantines_invalid_files(
    spark, tmp_path, files
):
    feed = "transactions"
    for new_files in (files[:60], files[60:], []):
        landing_dir = write_landing_files(tmp_path, new_files)
        store = load_landed_files(
            spark, landing_dir, feed, str(tmp_path), TriggerConfig(max_files=15)
        )
    assert len(store.rows.batches()) >= 3
    assert_rows_equal(store.rows.read(), csv_model.typed_rows(files, feed))

    quarantined = collect_row_counts(store.quarantine.read().filter("file_id < 100"))
    assert {row[0] for row in quarantined} == {1, 3, 4}
    assert quarantined[1, "surplus fields", ",,,,,"] == 1


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path):
    args = [
        write_landing_files(tmp_path, EDGE_CASE_FILES),
        "transactions",
        str(tmp_path),
    ]
    assert cli.main(["ingest", *args]) == 0
    with pytest.raises(ValueError, match="no checkpoint"):
        cli.main(["watch", *args])
    stored = FeedStore(spark, str(tmp_path), "transactions").rows.read()
    assert_rows_equal(stored, csv_model.typed_rows(EDGE_CASE_FILES, "transactions"))


def test_reloads_modified_file_and_quarantines_zero_byte_file(spark, tmp_path):
    feed = "transactions"
    store = FeedStore(spark, str(tmp_path), "transactions")
    for record in ("t1", "t2", "t2"):
        contents = {7: f"{TRANSACTIONS_HEADER}\n{record}", 8: ""}
        new_files = [
            {"file_id": key, "feed": feed, "content": contents[key]} for key in contents
        ]
        landing_dir = write_landing_files(tmp_path, new_files)
        store.load_new(drops.read_landing_files(spark, landing_dir, feed))
    assert_rows_equal(store.rows.read().select("transaction_id"), [("t1",), ("t2",)])
    for feed_store in (
        store,
        load_landed_files(spark, landing_dir, feed, str(tmp_path / "streamed")),
    ):
        assert_rows_equal(feed_store.quarantine.read(), [(8, "empty file", "")])
