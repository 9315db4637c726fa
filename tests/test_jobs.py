"""Tests for batch job reruns, failure recovery, replays and the CLI."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, month

from forecourt import cli
from forecourt.analytics.queries import winback_audience
from forecourt.identity.queries import merged_customer_history
from forecourt.identity.shadows import build_placeholders
from forecourt.plans import queries
from forecourt.plans.arrivals import DayRange
from forecourt.plans.fact_load import FactStore
from forecourt.plans.feature_store import FeatureStore
from forecourt.plans.synchronisation import DimensionStore, ProfileStore
from forecourt.quality.queries import dropped_fact_quarantine, orphan_report
from forecourt.sources.csv import read_output_csv
from forecourt.sources.tables import RawTables
from forecourt.specs import build_spec_sql
from forecourt.warehouse.cleaning import registrations
from forecourt.warehouse.star import Star, read_star
from tests import datasets
from tests.comparison import assert_same_table, run_sql
from tests.faults import InjectedFailure, stop_at_write
from tests.helpers import assert_rows_equal, at, collect_row_counts
from tests.worked_example import FILES, write_example

EARLY_RANGE = DayRange(date(2020, 1, 1), date(2023, 6, 1))
MIDDLE_RANGE = DayRange(date(2023, 6, 2), date(2024, 3, 10))
OVERLAPPING_RANGE = DayRange(date(2023, 1, 1), date(2030, 1, 1))


@pytest.fixture
def raw(spark, awkward_dir):
    return RawTables(spark, awkward_dir)


@pytest.fixture
def expect(awkward_dir):
    return lambda result, name: assert_same_table(
        result, run_sql(awkward_dir, build_spec_sql(name))
    )


def test_fact_load_handles_failure_replay_and_overlapping_ranges(
    spark, tmp_path, raw, expect
):
    store = FactStore(spark, str(tmp_path))
    inputs = registrations(raw.customers), raw.interactions, raw.transactions
    store.load(*inputs, EARLY_RANGE)
    count_before = store.facts("interactions").count()
    with stop_at_write("load_ledger", 1, "before"), pytest.raises(InjectedFailure):
        store.load(*inputs, OVERLAPPING_RANGE)
    assert store.facts("interactions").count() == count_before

    for day_range in (MIDDLE_RANGE, MIDDLE_RANGE, OVERLAPPING_RANGE):
        store.load(*inputs, day_range)
    expect(store.ledger(), "daily_fact_load")
    expect(store.facts("interactions"), "clean_interactions")
    expect(store.facts("transactions"), "clean_transactions")


def test_feature_update_handles_failure_replay_and_overlapping_ranges(
    spark, tmp_path, raw, expect
):
    store = FeatureStore(spark, str(tmp_path))
    inputs = registrations(raw.customers), raw.interactions, raw.transactions
    store.update(*inputs, MIDDLE_RANGE)
    rows_before = collect_row_counts(store.features())
    assert rows_before.total() == inputs[0].count()
    with stop_at_write("features", 1, "after"), pytest.raises(InjectedFailure):
        store.update(*inputs, EARLY_RANGE)
    assert collect_row_counts(store.features()) == rows_before

    for day_range in (OVERLAPPING_RANGE, MIDDLE_RANGE, EARLY_RANGE):
        store.update(*inputs, day_range)
    expect(store.features(), "churn_features")
    with pytest.raises(ValueError, match="another as-of time"):
        FeatureStore(spark, str(tmp_path), at("2025-01-01")).update(
            *inputs, EARLY_RANGE
        )


def test_late_arriving_rows_are_loaded_exactly_once(spark, tmp_path):
    tables = datasets.generate_edge_case_tables()
    data_dir = datasets.write_tables(tmp_path, tables)
    for _ in range(2):
        for name in ("daily_fact_load", "churn_features_incremental"):
            result = getattr(queries, name)(
                spark, data_dir, f"{data_dir}/{name}", batches=1
            )
            assert_same_table(result, run_sql(data_dir, build_spec_sql(name)))
        expected = run_sql(data_dir, build_spec_sql("clean_transactions"))
        stored = FactStore(spark, f"{data_dir}/daily_fact_load").facts("transactions")
        assert_same_table(stored, expected)
        for name in ("raw_interactions", "raw_transactions"):
            max_loaded_at = max(row["loaded_at"] for row in tables[name])
            latest_rows = [
                row | {"loaded_at": max_loaded_at} for row in tables[name][:30]
            ]
            datasets.write_part_file(tmp_path, name, latest_rows + tables[name][:30])


def test_upsert_preserves_extra_columns(spark, tmp_path, raw):
    customers = raw.customers.withColumns({"branch": lit("old"), "remark": lit("kept")})
    DimensionStore(spark, str(tmp_path)).initialize(customers)
    DimensionStore(spark, str(tmp_path)).apply(
        raw.customer_sync.withColumn("branch", lit("new"))
    )
    stored = DimensionStore(spark, str(tmp_path)).dimension()
    assert stored.columns == [*customers.columns, "is_duplicate_email"]
    assert set(collect_row_counts(stored, "branch", "remark")) == {
        ("old", "kept"),
        ("new", None),
    }


def test_audit_logs_revenue_discrepancy(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "forecourt"):
        queries.output_audit(spark, awkward_dir)
    rows = run_sql(awkward_dir, build_spec_sql("revenue_discrepancy")).to_pylist()
    (discrepancy,) = (row["discrepancy"] for row in rows if row["scope"] == "total")
    assert discrepancy > 0 and f"discrepancy {discrepancy}" in caplog.text


def test_upsert_handles_out_of_order_and_replayed_sync_records(
    spark, tmp_path, raw, expect
):
    store = DimensionStore(spark, str(tmp_path))
    store.initialize(raw.customers)
    is_recent = col("synced_at") > "2024-01-01"
    with stop_at_write("dimension", 1, "before"), pytest.raises(InjectedFailure):
        store.apply(raw.customer_sync)
    expect(store.dimension(), "customer_360")

    for predicate in (is_recent, ~is_recent, is_recent):
        store.initialize(raw.customers)
        store.apply(raw.customer_sync.filter(predicate))
    expect(store.dimension(), "customer_360_upsert")


def test_profile_merge_is_order_independent_and_idempotent(
    spark, tmp_path, raw, expect
):
    store = ProfileStore(spark, str(tmp_path))
    for predicate in ("sync_id >= 15", "sync_id < 20"):
        store.apply(raw.customer_sync.filter(predicate))
        store.add_placeholders(build_placeholders(raw.customers, raw.interactions))
    expect(store.profiles(), "merge_profiles")


def test_publish_overwrites_all_tables_and_preserves_values(
    spark, tmp_path, sample_dir, awkward_dir, expect
):
    for source_dir in (sample_dir, awkward_dir):
        queries.parquet_publish(spark, source_dir, str(tmp_path))
    for name, df in read_star(spark, str(tmp_path)).tables().items():
        expect(df.drop("event_month"), name)
    march_partition = spark.read.parquet(
        f"{tmp_path}/clean_interactions.parquet/event_month=2024-03-01"
    )
    assert set(collect_row_counts(march_partition, month("interaction_date"))) == {(3,)}


def test_snapshot_rerun_overwrites_only_requested_snapshot(
    spark, tmp_path, sample_dir, awkward_dir, empty_dir
):
    def run_snapshots(source, output, *as_of_times):
        return collect_row_counts(
            queries.churn_feature_snapshots(spark, source, output, as_of_times)
        )

    june, july = at("2023-06-01"), at("2023-07-01")
    run_snapshots(sample_dir, str(tmp_path), june, july)
    actual = run_snapshots(awkward_dir, str(tmp_path), july)
    assert actual == run_snapshots(sample_dir, None, june) + run_snapshots(
        awkward_dir, None, july
    )
    assert run_snapshots(empty_dir, str(tmp_path), june) == run_snapshots(
        awkward_dir, None, july
    )


def test_quarantined_and_clean_rows_reconcile_with_raw_rows(
    spark, tmp_path, awkward_dir, raw
):
    dropped_fact_quarantine(spark, awkward_dir, str(tmp_path))
    dropped = spark.read.parquet(f"{tmp_path}/dropped_transactions.parquet").drop(
        "reason"
    )
    clean = run_sql(awkward_dir, build_spec_sql("clean_transactions"))
    assert dropped.count() + clean.num_rows == raw.transactions.count()
    assert not collect_row_counts(dropped) - collect_row_counts(raw.transactions)


def test_merged_facts_preserve_original_customer_id(spark, tmp_path, awkward_dir, raw):
    merged_customer_history(spark, awkward_dir, str(tmp_path))
    merged = spark.read.parquet(f"{tmp_path}/merged_transactions.parquet")
    expected = raw.transactions.join(raw.customers, "customer_id", "left_semi")
    restored = merged.withColumn("customer_id", col("original_customer_id"))
    assert collect_row_counts(restored, *expected.columns) == collect_row_counts(
        expected
    )
    assert not merged.filter("customer_id <> original_customer_id").isEmpty()


def test_winback_audience_is_exported_per_channel(spark, tmp_path, sample_dir):
    audience = winback_audience(spark, sample_dir, str(tmp_path)).orderBy(
        "priority", "address"
    )
    for channel in ("sms", "email"):
        exported_rows = read_output_csv(
            spark, f"{tmp_path}/winback_{channel}.csv"
        ).collect()
        expected = [
            row.address for row in audience.collect() if row.contact_channel == channel
        ]
        assert [row.address for row in exported_rows] == expected
    assert any(row.address.startswith("0") for row in audience.collect())


def test_orphan_records_log_warning(spark, awkward_dir, empty_dir, caplog):
    with caplog.at_level(logging.WARNING, "forecourt"):
        orphan_report(spark, empty_dir)
        assert not caplog.text
        orphan_report(spark, awkward_dir)
    assert "have no customer in the master" in caplog.text


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_batch_audit_and_reports(self, spark, tmp_path, capsys):
        # Add an extra column of synthetic text and ensure every customer has an email.
        header, *records = (
            FILES["raw_customers.csv"].replace("c5,,", "c5,x@y,").splitlines()
        )
        csv_rows = [
            f'" a,""b""\nc ",{record}'
            for record in records
            if not record.startswith("c6")
        ]
        customers_csv = "\n".join([f"remark,{header}", *csv_rows])
        data_dir = write_example(tmp_path / "in", raw_customers=customers_csv)
        star_dir = str(tmp_path / "out")

        assert (
            cli.main(
                ["batch", data_dir, star_dir, "--shadows", "--as-of", "2025-01-01"]
            )
            == 0
        )
        placeholder = (
            read_star(spark, star_dir)
            .churn_features.filter("customer_id = 'x1'")
            .first()
        )
        assert (placeholder.recency_days, placeholder.total_revenue) == (297, 900)

        assert cli.main(["batch", data_dir, star_dir]) == 0
        stored = read_star(spark, star_dir)
        assert Star(*(df.count() for df in stored)) == (6, 7, 13, 6)
        assert_rows_equal(stored.customer_360.select("remark"), [(' a,"b"\nc ',)] * 6)
        assert cli.main(["audit", star_dir]) == 0

        assert (
            cli.main(["reports", data_dir, star_dir, star_dir, "--last-rank", "1"]) == 0
        )
        assert_rows_equal(
            spark.read.parquet(f"{star_dir}/top_customers.parquet"),
            [("SP", "c1", 500, 1)],
        )
        assert "top_customers" in capsys.readouterr().out

        statement = "SELECT sum(amount), typeof('2024-01-01'::timestamp) FROM clean_transactions"
        assert cli.main(["sql", data_dir, star_dir, statement]) == 0
        assert "|1600.00|timestamp_ntz|" in capsys.readouterr().out.replace(" ", "")

        export_args = ["--export", f"{star_dir}/export", "--format", "csv"]
        statement = (
            "SELECT remark, '' AS blank, string(NULL) AS absent FROM customer_360"
        )
        assert cli.main(["sql", data_dir, star_dir, statement, *export_args]) == 0
        for failing_sql in (
            "SELECT nothing",
            "SELECT 1 / amount FROM clean_transactions",
        ):
            assert (
                cli.main(["sql", data_dir, star_dir, failing_sql, *export_args])
                == cli.EXIT_BAD_INPUT
            )
        assert_rows_equal(
            read_output_csv(spark, f"{star_dir}/export"), [(' a,"b"\nc ', "", None)] * 6
        )

    def test_failed_audit_returns_error_code_and_writes_full_report(
        self, spark, tmp_path
    ):
        data_dir = write_example(tmp_path, raw_campaigns=None)
        assert cli.main(["batch", data_dir, data_dir]) == 0
        assert cli.main(["audit", data_dir]) == cli.EXIT_CHECK_FAILED
        report = spark.read.parquet(f"{data_dir}/audit_report.parquet")
        assert collect_row_counts(report, "passed") == {(True,): 5, (False,): 1}
        assert (
            spark.read.parquet(f"{data_dir}/audit_evidence.parquet").first().top_spender
            == "c3"
        )

    def test_missing_input_is_reported_before_writing_output(self, tmp_path, caplog):
        data_dir = write_example(tmp_path, raw_transactions=None)
        assert cli.main(["batch", data_dir, f"{data_dir}/out"]) == cli.EXIT_BAD_INPUT
        assert "raw_transactions.csv" in caplog.text
        assert not (tmp_path / "out").exists()

    def test_runs_query_on_csv_input_and_writes_output(self, spark, tmp_path, capsys):
        data_dir = write_example(tmp_path)
        assert (
            cli.main(["run", "inactive_customers", data_dir, "--output", data_dir]) == 0
        )
        stored = spark.read.parquet(f"{data_dir}/inactive_customers.parquet")
        assert_rows_equal(stored, [("c7", "fleet", 180)])
        assert cli.main(["list"]) == 0
        assert "rfm_scores" in capsys.readouterr().out

    def test_loads_facts_for_date_range(self, spark, tmp_path, awkward_dir):
        args = [awkward_dir, str(tmp_path), "2024-03-10", "2024-03-10"]
        assert cli.main(["load-facts", *args]) == 0
        ledger = FactStore(spark, str(tmp_path)).ledger()
        assert_rows_equal(ledger.select("load_day"), [(date(2024, 3, 10),)] * 2)

    def test_feature_updates_and_snapshots(self, spark, tmp_path, awkward_dir, expect):
        dir_args = [awkward_dir, str(tmp_path)]
        assert cli.main(["update-features", *dir_args, "2020-01-01", "2030-01-01"]) == 0
        expect(FeatureStore(spark, str(tmp_path)).features(), "churn_features")
        assert cli.main(["snapshots", *dir_args, "2024-02-15"]) == 0
        stored = spark.read.parquet(f"{tmp_path}/churn_feature_snapshots.parquet")
        assert set(collect_row_counts(stored, "as_of")) == {(at("2024-02-15"),)}
