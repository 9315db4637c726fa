"""Tests for jobs that rewrite stored tables in place. Uses synthetic data."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.plans import queries
from forecourt.plans.erasure import erase_customers
from forecourt.plans.quarantine import replay_report
from forecourt.quality.queries import (
    dealer_amount_reconciliation,
    dropped_fact_quarantine,
)
from forecourt.sources import rewrites
from forecourt.sources.tables import read_parquet, write_parquet
from tests import datasets
from tests.faults import InjectedFailure, stop_at_write
from tests.helpers import assert_rows_equal, at, create_dataframe, collect_row_counts

DAY, EARLIER = at("2024-01-02"), at("2020-01-01")
TABLES = {
    "raw_customers": [
        ("kept", "a@example.test", None, None, EARLIER),
        ("twin", "a@example.test", None, None, DAY),
        ("ousted", "b@example.test", None, None, DAY),
    ],
    "customer_sync": [(1, DAY, "new", "b@example.test", None, None, EARLIER)],
    "raw_interactions": [
        ("i1", "kept", EARLIER, "sms", None, None, 5.0, None, DAY),
        *[("i2", "new", DAY, "sms", None, None, -5.0, "a note", DAY)] * 2,
        ("i3", "twin", DAY, "sms", None, "opt_out", 5.0, None, DAY),
        ("i4", None, None, "sms", None, "opt_out", 5.0, None, DAY),
    ],
    "raw_transactions": [
        ("t1", "new", DAY, "purchase", Decimal(0), DAY),
        ("t2", "ousted", DAY, "purchase", Decimal(7), DAY),
        ("t3", "stranger", DAY, "service", Decimal(9), DAY),
    ],
}


def inject_failure_after_delete(table_path):
    """Simulate a worst-case failure immediately after a table's existing rows are deleted."""

    def write_or_fail(df, path, partition_by=()):
        if path == str(table_path):
            write_parquet(df.limit(0), path)
            raise InjectedFailure
        return write_parquet(df, path, partition_by)

    return patch.object(rewrites, "write_parquet", write_or_fail)


def read_stored_customer_ids(output_dir):
    part_files = (
        path
        for path in output_dir.rglob("part-*")
        if "erasure_receipt" not in path.parent.name
    )
    return {
        row.get("customer_id")
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    }


def test_replay_moves_full_rows_exactly_once_despite_failures(spark, tmp_path):
    data_dir = datasets.write_tables(tmp_path / "data", TABLES)
    output_dir = str(tmp_path / "output")
    queries.parquet_publish(spark, data_dir, output_dir)
    dropped_fact_quarantine(spark, data_dir, output_dir)
    queries.customer_360_upsert(spark, data_dir, output_dir, batches=1)
    untouched_files = list(
        Path(output_dir).glob(
            "clean_interactions.parquet/event_month=2020-01-01/part-*"
        )
    )
    faults = [
        stop_at_write("journal", 0, "before"),
        inject_failure_after_delete(Path(output_dir, "dropped_interactions.parquet")),
    ]
    for fault in faults:
        with fault, pytest.raises(InjectedFailure):
            cli.main(["replay", output_dir, output_dir])
    assert cli.main(["replay", output_dir, output_dir]) == 0

    assert_rows_equal(
        replay_report(spark, output_dir).drop(
            "table_name", "customer_id", "event_date", "loaded_at"
        ),
        [
            *[("i2", "released", None, None, None, None)] * 2,
            ("i3", "held", "dropped_duplicate", None, None, None),
            ("i4", "held", "missing_id", None, None, None),
            ("t1", "released", None, None, 0, True),
            ("t2", "withdrawn", "dropped_duplicate", None, None, None),
            ("t3", "held", "unknown_customer", None, None, None),
        ],
    )
    clean_df = read_parquet(spark, output_dir, "clean_interactions").filter(
        "event_month = '2024-01-01'"
    )
    assert_rows_equal(
        clean_df.select("interaction_id", "notes"), [("i2", "a note")] * 2
    )
    assert [
        pq.read_table(path)["interaction_id"].to_pylist() for path in untouched_files
    ] == [["i1"]]
    assert_rows_equal(
        read_parquet(spark, output_dir, "clean_transactions").select("amount"), [(0,)]
    )
    manifest = read_parquet(spark, output_dir, "manifest").filter(
        "table_name = 'clean_interactions'"
    )
    assert_rows_equal(manifest.select("row_count"), [(1,), (2,)])


def test_erasure_resumes_after_failure_and_removes_all_copies(spark, tmp_path):
    data_dir = datasets.write_tables(tmp_path / "data", TABLES)
    output_dir = tmp_path / "output"
    with inject_failure_after_delete(
        output_dir / "customer_360.parquet"
    ), pytest.raises(InjectedFailure):
        queries.customer_erasure(spark, data_dir, str(output_dir))
    expected_receipt = [("twin", True, 0, 0, 0, 0, 1), ("kept", False, 1, 1, 0, 1, 0)]
    assert_rows_equal(
        queries.customer_erasure(spark, data_dir, str(output_dir)), expected_receipt
    )
    profiles = read_parquet(spark, str(output_dir), "customer_360")
    assert_rows_equal(profiles.select("customer_id"), [("ousted",)])

    (tmp_path / "requests.csv").write_text("customer_id\ntwin\nnew\nnew\nnobody\n")
    assert (
        cli.main(["erase", data_dir, str(output_dir), str(tmp_path / "requests.csv")])
        == 0
    )
    expected_receipt += [("new", True, 0, 0, 0, 0, 3), ("nobody", True, 0, 0, 0, 0, 0)]
    assert_rows_equal(
        read_parquet(spark, str(output_dir), "erasure_receipt"), expected_receipt
    )
    assert read_stored_customer_ids(output_dir) == {"ousted", "stranger", None}


def test_rebuild_from_raw_tables_does_not_restore_erased_customers(spark, tmp_path):
    data_dir = datasets.write_tables(tmp_path / "data", TABLES)
    output_dir = str(tmp_path / "output")
    queries.parquet_publish(spark, data_dir, output_dir)
    dropped_fact_quarantine(spark, data_dir, output_dir)
    requests = create_dataframe(spark, "customer_id string", [("kept",), ("new",)])
    erase_customers(
        output_dir,
        requests,
        create_dataframe(spark, "customer_id string, master_id string", []),
    )
    manifest = collect_row_counts(read_parquet(spark, output_dir, "manifest"))

    assert (
        collect_row_counts(queries.parquet_publish(spark, data_dir, output_dir))
        == manifest
    )
    dropped_fact_quarantine(spark, data_dir, output_dir)
    assert read_stored_customer_ids(Path(output_dir)) == {
        "twin",
        "ousted",
        "stranger",
        None,
    }
    features = queries.churn_features_with_shadows(spark, data_dir, output_dir)
    assert_rows_equal(features.select("customer_id"), [("ousted",)])


def test_dealer_reconciliation_uses_latest_version_from_both_sources(spark, tmp_path):
    crm = [
        ("t1", 5, EARLIER),
        ("t1", 3, DAY),
        ("t1", None, DAY),
        ("t2", 9, DAY),
        ("t3", 1, DAY),
    ]
    logs = [
        ("d1", "t1", "service", 3),
        ("d1", "t1", "service", 7),
        ("d1", "t2", "purchase", 8),
    ]
    logs += [
        ("d1", "t3", None, 1),
        ("d2", "t1", "service", 3),
        ("d3", "t9", "service", 1),
    ]
    tables = {
        "raw_transactions": [
            (txn_id, None, None, "service", amount and Decimal(amount), loaded_at)
            for txn_id, amount, loaded_at in crm
        ],
        "dealer_logs": [
            (index, dealer_id, txn_id, None, None, txn_type, Decimal(amount))
            for index, (dealer_id, txn_id, txn_type, amount) in enumerate(logs)
        ],
    }
    data_dir = datasets.write_tables(tmp_path, tables)
    expected = [("d1", 3, 1, 2, 1, 3, 3, 5), ("d2", 1, *[0] * 6), ("d3", *[0] * 7)]
    assert_rows_equal(dealer_amount_reconciliation(spark, data_dir, data_dir), expected)
    assert_rows_equal(
        read_parquet(spark, data_dir, "dealer_disagreements"),
        [
            ("d1", "t1", "service", "service", 7, 3),
            ("d1", "t2", "purchase", "service", 8, 9),
            ("d1", "t3", None, "service", 1, 1),
        ],
    )
