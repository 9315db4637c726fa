"""Tests comparing sketch estimates and Markov attribution with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise

import numpy as np
import pytest

from forecourt.analytics import audiences
from forecourt.analytics import queries as analytics
from forecourt.models.queries import campaign_response_propensity
from forecourt.operators.chains import expected_visits
from forecourt.operators.frames import union_by_name
from forecourt.quality import queries as quality
from forecourt.specs import build_spec_sql
from tests import datasets
from tests.comparison import run_sql
from tests.helpers import create_dataframe


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(data_dir, table, columns, clauses=""):
    source = table if table.startswith("raw_") else f"({build_spec_sql(table)})"
    result = run_sql(data_dir, f"SELECT {columns} FROM {source} {clauses}")
    return list(zip(*(column.to_pylist() for column in result.columns)))


def assert_near(estimate, expected):
    assert abs(estimate - expected) <= max(0.04 * expected, 1)


def test_column_cardinality(spark, folder):
    actual = {
        row[:3]: row[3:]
        for row in quality.approx_column_cardinality(spark, folder).collect()
    }
    columns = {key[:2] for key in actual}
    assert len(columns) == 15
    for table, column in columns:
        expr = f"nullif({column}::TEXT, 'nan')"
        projection = f"date_trunc('month', loaded_at)::DATE m, count({expr}), count(DISTINCT {expr})"
        for month, non_null, distinct in select(
            folder, f"raw_{table}", projection, "GROUP BY CUBE (m)"
        ):
            count, estimate = actual.pop((table, column, month))
            assert count == non_null
            assert_near(estimate, distinct)
            assert estimate == 0 or non_null > 0
    assert not actual


def test_value_quantiles(spark, folder):
    values = defaultdict(list)
    for table, measure, category, condition in [
        ("clean_interactions", "duration_seconds", "channel", "IS NOT NULL"),
        ("clean_transactions", "amount", "transaction_type", "> 0"),
    ]:
        clauses = f"WHERE {measure} {condition} ORDER BY 2"
        for name, value in select(folder, table, f"{category}, {measure}", clauses):
            values[measure, name].append(float(value))
    actual = quality.approx_value_quantiles(spark, folder).collect()
    assert len(actual) == 6 * len(values)
    for measure, category, percentile, count, estimate in actual:
        ordered = values[measure, category]
        assert count == len(ordered)
        min_rank = bisect_left(ordered, estimate) + 1
        max_rank = bisect_right(ordered, estimate)
        tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_ids(spark, folder):
    actual = quality.frequent_customer_ids(spark, folder).collect()
    for table in ("interactions", "transactions"):
        clauses = "WHERE customer_id IS NOT NULL GROUP BY 1"
        counts = Counter(
            dict(select(folder, f"raw_{table}", "customer_id, count(*)", clauses))
        )
        total = counts.total()
        rows_by_id = {row.customer_id: row for row in actual if row.table_name == table}
        assert {key for key in counts if counts[key] >= 0.002 * total} <= set(
            rows_by_id
        )
        for customer_id, row in rows_by_id.items():
            assert row.table_rows == total
            assert counts[customer_id] >= 0.001 * total
            assert abs(row.approx_rows - counts[customer_id]) <= 0.001 * total


def test_campaign_reach(spark, folder, tmp_path):
    contacts = defaultdict(list)
    columns = "channel, date_trunc('month', interaction_date)::DATE, customer_id"
    clauses = "WHERE customer_id || campaign_id || interaction_date IS NOT NULL"
    for channel, month, customer in select(
        folder, "clean_interactions", columns, clauses
    ):
        contacts[channel, month].append(customer)
    actual = (
        analytics.approx_campaign_reach(spark, folder, str(tmp_path))
        .orderBy("month")
        .collect()
    )
    assert len(actual) == len(contacts)
    cumulative_customers = defaultdict(set)
    for channel, month, count, monthly_reach, cumulative_reach in actual:
        cumulative_customers[channel].update(contacts[channel, month])
        assert count == len(contacts[channel, month])
        assert_near(monthly_reach, len(set(contacts[channel, month])))
        assert_near(cumulative_reach, len(cumulative_customers[channel]))

    months = date(2024, 2, 1), date(2024, 3, 1)
    summaries = spark.read.parquet(f"{tmp_path}/reach_summaries.parquet")
    email = (
        audiences.estimate_reach_between(summaries, *months)
        .filter("channel = 'email'")
        .first()
    )
    assert_near(
        email.reach,
        len({customer for month in months for customer in contacts["email", month]}),
    )


def test_audience_overlap(spark, folder):
    clauses = "SEMI JOIN raw_campaigns USING (campaign_id) WHERE customer_id IS NOT NULL GROUP BY 1"
    audience_rows = select(
        folder, "clean_interactions", "campaign_id, list(customer_id)", clauses
    )
    members = {campaign: set(customers) for campaign, customers in audience_rows}
    actual = analytics.approx_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(members), 2))
    for campaign_a, campaign_b, approx_union, approx_intersection in actual:
        intersection_size = len(members[campaign_a] & members[campaign_b])
        union_size = (
            len(members[campaign_a]) + len(members[campaign_b]) - intersection_size
        )
        assert_near(approx_union, union_size)
        assert abs(approx_intersection - intersection_size) <= max(0.02 * union_size, 1)


def test_audience_overlap_above_sketch_capacity(spark):
    id_ranges = {
        "a": (0, 200_000),
        "b": (100_000, 400_000),
        "c": (0, 200_000),
        "d": (399_000, 400_000),
    }
    contacts = union_by_name(
        spark.range(*id_range).selectExpr(
            f"'{campaign}' AS campaign_id", "id AS customer_id"
        )
        for campaign, id_range in id_ranges.items()
    )
    campaigns = contacts.select("campaign_id").distinct()
    actual = audiences.estimate_audience_overlap(contacts, contacts, campaigns)
    for campaign_a, campaign_b, approx_union, approx_intersection in actual.collect():
        ids_a = set(range(*id_ranges[campaign_a]))
        ids_b = set(range(*id_ranges[campaign_b]))
        assert_near(approx_union, len(ids_a | ids_b))
        assert abs(approx_intersection - len(ids_a & ids_b)) <= 0.02 * len(
            ids_a | ids_b
        )


@pytest.mark.usefixtures("as_if_huge")
def test_removal_effects_match_per_channel_markov_chain_solutions(spark, folder):
    clauses = "WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL GROUP BY 1"
    converted_at = dict(
        select(
            folder, "clean_transactions", "customer_id, min(transaction_date)", clauses
        )
    )
    columns = "customer_id, interaction_date, channel"
    clauses = (
        "WHERE customer_id || interaction_date || channel IS NOT NULL ORDER BY ALL"
    )
    paths = defaultdict(list)
    for customer, event_time, channel in select(
        folder, "clean_interactions", columns, clauses
    ):
        if event_time < converted_at.get(customer, datetime.max):
            paths[customer].append(channel)
    transitions = Counter(
        pair
        for customer, path in paths.items()
        for pair in pairwise([None, *path, customer in converted_at])
    )
    touches = Counter(channel for path in paths.values() for channel in path)
    outgoing_counts = {None: len(paths), **touches}

    def solve_conversion_prob(states):
        matrix = np.array(
            [
                [transitions[a, b] / outgoing_counts[a] for b in [*states, True]]
                for a in states
            ]
        )
        return np.linalg.solve(np.eye(len(states)) - matrix[:, :-1], matrix[:, -1])[0]

    baseline = solve_conversion_prob(list(outgoing_counts))
    removal_probs = {
        c: solve_conversion_prob([s for s in outgoing_counts if s != c])
        for c in touches
    }
    effects = {channel: 1 - prob / baseline for channel, prob in removal_probs.items()}
    actual = analytics.channel_removal_attribution(spark, folder).collect()
    assert {row.channel for row in actual} == set(touches)
    for name, *metrics in actual:
        share = effects[name] / sum(effects.values())
        assert metrics == pytest.approx(
            [touches[name], baseline, removal_probs[name], effects[name], share]
        )


def test_removal_effects_are_null_without_purchases(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path, datasets.generate_edge_case_tables() | {"raw_transactions": []}
    )
    actual = analytics.channel_removal_attribution(spark, data_dir).collect()
    assert {row[2:] for row in actual} == {(0, 0, None, None)}


def test_results_include_all_channels_at_high_cardinality(spark, tmp_path):
    """Ten customers each interact with their own 250 channels, then the first four convert."""
    event_time = datetime(2023, 1, 1)
    tables = {
        "raw_customers": [(f"c{n}", f"{n}@example.test") for n in range(10)],
        "raw_interactions": [
            (None, f"c{n // 250}", event_time, f"{n:04}", "k") for n in range(2500)
        ],
        "raw_transactions": [
            (None, f"c{n}", datetime(2024, 1, 1), "purchase") for n in range(4)
        ],
    }
    data_dir = datasets.write_tables(tmp_path, tables)
    actual = sorted(analytics.channel_removal_attribution(spark, data_dir).collect())
    assert [row.removal_effect for row in actual] == pytest.approx(
        [0.25] * 1000 + [0] * 1500
    )
    propensities = campaign_response_propensity(spark, data_dir)
    assert propensities.selectExpr("count(*)", "sum(past_contacts)").first() == (
        25_000,
        2500,
    )


def test_tiled_expected_visits_match_fundamental_matrix(spark):
    probs = np.random.default_rng(0).random((30, 30)) ** 4
    probs *= 0.999 / probs.sum(axis=1, keepdims=True)
    entries = [
        (origin, target, prob) for (origin, target), prob in np.ndenumerate(probs)
    ]
    transitions = create_dataframe(
        spark, "origin int, target int, chance double", entries
    )
    actual = sorted(
        expected_visits(
            transitions, transitions.drop("chance"), tile_states=8
        ).collect()
    )
    expected = np.linalg.inv(np.eye(30) - probs).ravel()
    assert [row.visits for row in actual] == pytest.approx(expected)
