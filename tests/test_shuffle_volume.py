"""Test that facts avoid extra shuffles when IDs cannot be broadcast. Uses synthetic data."""

import random
from decimal import Decimal

import pytest

from forecourt.functions.times import month_start
from forecourt.operators import membership
from forecourt.plans import queries
from forecourt.plans.nightly import run_batch
from forecourt.rules import AS_OF
from forecourt.sources.csv import read_output_csv, write_csv
from forecourt.sources.tables import RawTables, read_parquet
from tests import datasets
from tests.helpers import (
    assert_rows_equal,
    create_dataframe,
    collect_row_counts,
    settings,
)
from tests.shuffles import shuffled

FACTS, NOTE_BYTES = 2000, 4000
TOTAL_NOTE_BYTES = FACTS * NOTE_BYTES


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.forecourt.inPlaceBytes": "99999",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write 100 customers with 20 long notes each. c0 is sync-only, and c1 has opted out."""
    rng = random.Random(0)
    customers = [(f"c{n}", f"c{n}@example.test") for n in range(100)]
    interactions = [
        {
            "customer_id": f"c{n % 100}",
            "interaction_date": month_start(AS_OF, n // 100),
            "outcome": "opt_out" if n == 1 else None,
            "notes": rng.randbytes(NOTE_BYTES // 2).hex(),
        }
        for n in range(FACTS)
    ]
    tables = {
        "raw_customers": customers[1:],
        "customer_sync": [(1, AS_OF, *customers[0])],
        "raw_interactions": interactions,
        "raw_transactions": [("t1", "c2", AS_OF, "purchase", Decimal(7), AS_OF)],
    }
    return datasets.write_tables(tmp_path_factory.mktemp("wordy"), tables)


@pytest.mark.parametrize(
    ("how", "extra", "room"),
    [
        ("left_semi", None, 1 << 20),
        ("left_anti", "k0", 1 << 20),
        ("left_anti", None, 0),
    ],
)
def test_filter_by_keys_handles_false_positives(spark, monkeypatch, how, extra, room):
    monkeypatch.setattr(membership, "_MAX_IMPOSTOR_BYTES", room)
    records = [(f"k{n % 3000}", n) for n in range(4000)] + [(None, -1), ("", -2)] * 2
    filter_keys = [f"k{n}" for n in range(0, 4000, 9)] + [extra]
    keys_df = create_dataframe(spark, "key string", [(key,) for key in filter_keys])
    df = create_dataframe(spark, "key string, n int", records)
    with settings(spark, {membership.MAX_SHUFFLE_BYTES_CONF: "0"}):
        filtered_df = membership.filter_by_keys(df, keys_df, "key", how)
    assert_rows_equal(
        filtered_df,
        [row for row in records if (row[0] in filter_keys) == (how == "left_semi")],
    )


def test_replay_shuffles_facts_only_to_partition_by_month(spark, wordy_dir, tmp_path):
    with shuffled(spark) as metrics:
        status_counts = collect_row_counts(
            queries.quarantine_replay(spark, wordy_dir, str(tmp_path)), "status"
        )
    assert status_counts == {("released",): 20}
    stored_df = read_parquet(spark, str(tmp_path), "clean_interactions")
    assert collect_row_counts(stored_df, "notes") == collect_row_counts(
        RawTables(spark, wordy_dir).interactions, "notes"
    )
    assert 0.5 * TOTAL_NOTE_BYTES < metrics.bytes < 1.5 * TOTAL_NOTE_BYTES


def test_erasure_shuffles_facts_only_to_partition_by_month(spark, wordy_dir, tmp_path):
    with shuffled(spark) as metrics:
        receipt = queries.customer_erasure(spark, wordy_dir, str(tmp_path))
    assert_rows_equal(receipt, [("c1", True, 1, 20, 0, 1, 0)])
    assert (
        read_parquet(spark, str(tmp_path), "clean_interactions").count() == FACTS - 40
    )
    assert 0.5 * TOTAL_NOTE_BYTES < metrics.bytes < 1.5 * TOTAL_NOTE_BYTES
    assert metrics.rows < 3 * FACTS


def test_nightly_batch_does_not_shuffle_full_fact_rows(spark, wordy_dir, tmp_path):
    for name, df in RawTables(spark, wordy_dir).extracts().items():
        write_csv(df, f"{tmp_path}/raw_{name}.csv")
    with shuffled(spark) as metrics:
        run_batch(spark, str(tmp_path), f"{tmp_path}/output")
    assert (
        read_output_csv(spark, f"{tmp_path}/output/clean_interactions.csv").count()
        == FACTS - 20
    )
    assert 0 < metrics.bytes < 0.1 * TOTAL_NOTE_BYTES
