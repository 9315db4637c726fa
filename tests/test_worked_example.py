"""Test the nightly batch, reports and audit against hand-calculated results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from forecourt import catalog
from forecourt.plans.nightly import run_batch
from forecourt.sources.tables import RawTables
from forecourt.warehouse import checks, cleaning, evidence, features, reports
from forecourt.warehouse.star import read_star
from tests.helpers import assert_rows_equal, at, collect_row_counts
from tests.worked_example import write_example


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_example(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def input_report(spark, folder):
    return run_batch(spark, folder, f"{folder}/output")


@pytest.fixture(scope="module")
def star(spark, folder, input_report):
    return read_star(spark, f"{folder}/output")


def test_inputs_are_profiled_before_cleaning(input_report):
    assert sorted(input_report.tables) == [
        ("campaigns", 3, 0),
        ("customers", 9, 15),
        ("interactions", 9, 5),
        ("transactions", 15, 1),
    ]
    assert input_report.orphans == (9, 1, 1)


def test_deduplication_keeps_earliest_record_per_email(star):
    assert_rows_equal(
        star.customer_360.select("customer_id", "email", "phone", "is_duplicate_email"),
        [
            ("c1", "ana@example.com", "11987654321", True),
            ("c3", "bo@example.com", None, True),
            ("c5", None, None, True),
            ("c7", "cy@example.com", "01198765432", False),
            ("c8", "di@example.com", None, False),
            ("c9", "ed@example.com", None, False),
        ],
    )


def test_deduplication_can_skip_records_without_email(spark, folder):
    customers = RawTables(spark, folder).customers
    dimension = cleaning.build_dimension(customers, merge_missing_emails=False)
    without_email = dimension.filter("email IS NULL").select(
        "customer_id", "is_duplicate_email"
    )
    assert_rows_equal(without_email, [("c5", False), ("c6", False)])
    assert dimension.count() == 7


def test_facts_for_duplicate_and_unknown_customers_are_dropped(star):
    assert_rows_equal(
        star.clean_interactions.select("interaction_id", "duration_seconds"),
        [
            ("i1", 60),
            ("i2", None),
            ("i3", 0),
            ("i4", None),
            ("i5", 30),
            ("i6", 10),
            ("i7", 10),
        ],
    )
    assert collect_row_counts(star.clean_transactions, "amount_flag") == {
        (False,): 12,
        (True,): 1,
    }
    assert star.clean_transactions.filter("amount_flag").first().customer_id == "c3"


def test_interaction_cleaning_is_idempotent(star):
    cleaned_twice = cleaning.clean_interactions(
        star.clean_interactions, star.customer_360
    )
    assert collect_row_counts(cleaned_twice) == collect_row_counts(
        star.clean_interactions
    )


def test_churn_features(star):
    assert_rows_equal(
        star.churn_features,
        [
            ("c1", 0, 2, 2, 366, 500, 2 / 3, 0, 187.5),
            ("c3", -1, 2, 2, 548, 400, None, 0, None),
            ("c5", 180, 0, 2, 30, 300, None, 0, None),
            ("c7", 180, 0, 1, 31, 300, None, 1, None),
            ("c8", None, 0, 1, 31, 100, None, 0, None),
            ("c9", None, 0, 0, None, 0, None, 0, None),
        ],
    )


def test_features_are_relative_to_as_of_time(star):
    result = features.churn_features(*star[:3], as_of=at("2024-06-02 18:00"))
    assert result.filter("customer_id = 'c1'").first()[1:5] == (2, 1, 2, 367)


def test_service_window_excludes_purchase_time_and_includes_day_365(star):
    tables = star.customer_360, star.clean_transactions
    expected = [("c1", at("2023-01-01"), at("2024-01-01"))]
    assert_rows_equal(reports.service_after_purchase(*tables), expected)
    assert reports.service_after_purchase(*tables, within_days=366).count() == 2


def test_campaign_window_ends_at_start_of_end_date(spark, folder, star):
    campaigns = RawTables(spark, folder).campaigns
    assert_rows_equal(
        reports.channel_response(star.customer_360, star.clean_interactions, campaigns),
        [("email", 2, 3, 1, Decimal("33.33")), ("sms", 1, 0, 0, None)],
    )


def test_response_rate_rounds_half_up(spark, folder, star):
    outcome = when(col("copy") <= 201, "interested")
    contacts = (
        star.clean_interactions.filter("interaction_id = 'i1'")
        .withColumn("copy", explode(sequence(lit(1), lit(20_000))))
        .withColumn("outcome", outcome)
    )
    campaigns = RawTables(spark, folder).campaigns
    rates = reports.channel_response(star.customer_360, contacts, campaigns)
    assert rates.filter("channel = 'email'").first().response_rate_pct == Decimal(
        "1.01"
    )


def test_inactivity_requires_more_than_180_days(star):
    inactive = reports.inactive_customers(star.customer_360, star.clean_interactions)
    assert_rows_equal(inactive, [("c7", "fleet", 180)])


def test_inactive_customers_are_sorted_by_inactivity_descending(star):
    inactive = reports.inactive_customers(
        *star[:2], as_of=at("2025-06-01 23:30"), silent_days=30
    )
    assert [row.customer_id for row in inactive.collect()] == ["c7", "c5", "c1", "c3"]


def test_top_customers_includes_ties_at_rank_cutoff(star):
    assert_rows_equal(
        reports.top_customers(star.customer_360, star.clean_transactions),
        [
            ("SP", "c1", 500, 1),
            ("SP", "c3", 400, 2),
            ("SP", "c5", 300, 3),
            ("SP", "c7", 300, 3),
        ],
    )


def test_audit_groups_by_interaction_channel_and_deducts_refunds(star):
    assert_rows_equal(
        evidence.audit_evidence(*star[:3]), [(1, 1, "sms", 1.0, "c3", 400)]
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("dropped_fact_quarantine", 4),
        ("customer_timeline", 20),
        ("key_integrity_report", 3),
    ],
)
def test_arrival_times_and_transaction_ids_are_optional(spark, folder, name, rows):
    assert len(catalog.queries()[name](spark, folder).collect()) == rows


def get_failed_checks(star):
    return {
        row.check_name for row in checks.run_checks(star).collect() if not row.passed
    }


def test_retained_null_email_fails_only_the_uniqueness_check(star):
    assert get_failed_checks(star) == {"unique_emails"}


@pytest.mark.parametrize(
    ("table", "damage", "check"),
    [
        ("clean_interactions", {"customer_id": "'x9'"}, "interaction_orphans"),
        ("clean_transactions", {"customer_id": "string(NULL)"}, "transaction_orphans"),
        ("clean_interactions", {"duration_seconds": "-1"}, "negative_durations"),
        (
            "churn_features",
            {"total_revenue": "total_revenue + 0.01"},
            "revenue_reconciled",
        ),
        ("customer_360", {"copy": "explode(array(1, 2))"}, "feature_grain"),
    ],
)
def test_corrupted_data_fails_the_matching_check(star, table, damage, check):
    columns = {name: expr(expression) for name, expression in damage.items()}
    corrupted_star = star._replace(**{table: star.tables()[table].withColumns(columns)})
    assert get_failed_checks(corrupted_star) == {"unique_emails", check}
