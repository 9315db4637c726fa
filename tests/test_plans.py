"""Tests for physical plan properties whose performance impact only shows at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from forecourt import catalog
from forecourt.identity.shadows import build_placeholders
from forecourt.plans.audit import run_audit
from forecourt.sources.tables import RawTables
from tests.helpers import settings

QUERIES = catalog.queries()

# These queries aggregate interactions per customer before joining the dimension.
AGGREGATION_QUERIES = [
    "churn_features",
    "inactive_customers",
    "inactivity_spells",
    "rolling_active_customers",
    "cohort_retention",
    "survivorship_bias_report",
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def find_first_wide_operator_on_interactions(plan):
    """Return the first aggregate, join or shuffle downstream of the interactions scan."""
    above_scan = re.split(r"FileScan parquet \[[^\]]*interaction_date", plan)[0]
    return re.findall(r"Aggregate|Join|Exchange", above_scan)[-1]


@pytest.mark.parametrize("name", AGGREGATION_QUERIES)
def test_interactions_are_aggregated_before_any_shuffle(
    spark, sample_dir, explain, name
):
    plan = explain(QUERIES[name](spark, sample_dir))
    assert find_first_wide_operator_on_interactions(plan) == "Aggregate"
    assert "notes#" not in plan


def test_placeholders_are_aggregated_before_lookup(spark, sample_dir, explain):
    raw = RawTables(spark, sample_dir)
    plan = explain(build_placeholders(raw.customers, raw.interactions))
    assert find_first_wide_operator_on_interactions(plan) == "Aggregate"


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["customer_360"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan


def test_top_customers_applies_rank_limit_before_shuffle(spark, sample_dir, explain):
    plan = explain(QUERIES["top_customers"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_split_preserves_predicate_pushdown_and_column_pruning(
    spark, sample_dir, explain
):
    clean_df = QUERIES["clean_interactions"](spark, sample_dir)
    plan = explain(
        clean_df.filter(col("channel") == "sms").select("outcome"), "formatted"
    )
    assert "C000000042" in plan
    assert plan.count("EqualTo(channel,sms)") == 2
    assert "notes" not in plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.mark.usefixtures("as_if_huge")
def test_audit_scans_each_fact_table_once(spark, sample_dir, tmp_path, written_plans):
    QUERIES["parquet_publish"](spark, sample_dir, str(tmp_path))
    written_plans.clear()
    run_audit(spark, str(tmp_path))
    for column in ("interaction_date", "duration_seconds", "transaction_type"):
        assert (
            len(
                re.findall(
                    rf"FileScan parquet \[[^\]]*{column}", "".join(written_plans)
                )
            )
            == 1
        )


def test_reports_do_not_shuffle_raw_interactions_by_customer(
    spark, sample_dir, written_plans
):
    """The broadcast threshold fits the campaign calendar but is too low for any customer list."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        QUERIES["sql_reports_run"](spark, sample_dir)
    plans = [plan for plan in written_plans if "interaction_date" in plan]
    assert len(plans) == 2
    for plan in plans:
        above_scan, _ = re.split(r"FileScan parquet \[[^\]]*interaction_date", plan)
        assert re.findall(r"Aggregate|Exchange hash", above_scan)[-1] == "Aggregate"


@pytest.mark.usefixtures("as_if_huge")
def test_features_join_dimension_without_null_safe_key(spark, sample_dir, explain):
    assert "hashpartitioning(coalesce" not in explain(
        QUERIES["churn_features"](spark, sample_dir)
    )


def test_small_audience_overlap_uses_single_partition_regardless_of_cluster_size(
    spark, awkward_dir, explain
):
    plan = explain(QUERIES["approx_audience_overlap"](spark, awkward_dir))
    assert plan.count("SinglePartition, REPARTITION_BY_NUM") == 2
