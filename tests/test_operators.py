"""Test skew-resistant operators against brute-force results and check partition balance."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from forecourt.operators import ranks
from forecourt.operators.actions import run_concurrently
from forecourt.operators.components import connected_components
from forecourt.operators.intervals import merge_intervals
from forecourt.operators.sequences import with_running_aggregates
from forecourt.operators.skew import find_hot_keys, lookup_join
from tests.helpers import (
    assert_rows_equal,
    create_dataframe,
    collect_row_counts,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

RNG = random.Random(0)
EVENTS = [
    (RNG.choice(["hot", "hot", "warm", None, f"k{RNG.randrange(60)}"]), position, value)
    for position, value in enumerate(RNG.choices([None] * 30 + [-3, 0, 5, 7], k=900))
]
JOIN_LOOKUP = {"hot": 1, None: 2, "k1": 3, "k2": 4, "unused": 5}


@pytest.fixture
def events(spark):
    return create_dataframe(spark, "key string, place int, value int", EVENTS)


@pytest.fixture
def partners(spark):
    return create_dataframe(spark, "key string, partner int", list(JOIN_LOOKUP.items()))


def get_largest_task_share(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        row_counts = collect_row_counts(df.select(spark_partition_id(), *df.columns))
    partition_sizes = Counter(row[0] for row in row_counts.elements())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_keys_include_null(events):
    assert set(find_hot_keys(events, "key")) == {"hot", "warm", None}


@pytest.mark.parametrize("null_safe", [False, True])
def test_hot_key_isolation_preserves_join_results(events, partners, null_safe):
    lookup = {
        key: value for key, value in JOIN_LOOKUP.items() if null_safe or key is not None
    }
    expected = {
        "inner": [(*event, lookup[event[0]]) for event in EVENTS if event[0] in lookup],
        "left": [(*event, lookup.get(event[0])) for event in EVENTS],
        "left_semi": [event for event in EVENTS if event[0] in lookup],
        "left_anti": [event for event in EVENTS if event[0] not in lookup],
    }
    for how, rows in expected.items():
        assert_rows_equal(
            lookup_join(events, partners, "key", how, null_safe=null_safe), rows
        )


def test_hot_key_join_avoids_skew_even_with_identical_rows(events, partners):
    hot_key_df = events.filter("key = 'hot'")
    for df in (hot_key_df, hot_key_df.select("key")):
        assert get_largest_task_share(lookup_join(df, partners, "key")) < 0.4


@pytest.mark.parametrize("restricted", [False, True])
def test_running_aggregates_match_reference_loop(events, partners, restricted):
    expected, sums, last_values = [], Counter(), {}
    for key, position, value in reversed(EVENTS):
        if key is not None and (key in JOIN_LOOKUP or not restricted):
            expected.append((key, position, value, sums[key], last_values.get(key)))
        if value is not None:
            sums[key] += value
            last_values[key] = value
    actual = with_running_aggregates(
        events,
        "key",
        [desc("place")],
        totals={"total": col("value")},
        latest={"last": col("value")},
        among=partners if restricted else None,
    )
    assert_rows_equal(actual, expected)


def test_running_aggregates_number_duplicate_events_without_skew(spark):
    duplicates = spark.range(0, 4000, numPartitions=16).select(lit("hot").alias("key"))
    numbered = with_running_aggregates(
        duplicates, "key", ["key"], totals={"earlier": lit(1)}
    )
    assert_rows_equal(numbered, [("hot", prior_count) for prior_count in range(4000)])
    assert get_largest_task_share(numbered) < 0.4


def test_medians_and_quantiles_are_exact_across_buckets(spark):
    rng = random.Random(1)
    values = {
        group: [
            rng.choice([0.0, -2.5, 1e9 + rng.random(), rng.gauss(0, 9)])
            for _ in range(n)
        ]
        for group, n in [("one", 1), ("two", 2), ("odd", 301), (None, 400)]
    }
    records = [(group, value) for group, samples in values.items() for value in samples]
    df = create_dataframe(
        spark, "name string, value double", [*records, ("none", None), ("two", None)]
    )

    medians = {group: statistics.median(samples) for group, samples in values.items()}
    assert dict(ranks.exact_median(df, "value", ["name"]).collect()) == pytest.approx(
        medians
    )

    sorted_values = sorted(value for _, value in records)
    deciles = [
        sorted_values[math.ceil(k * len(sorted_values) / 10) - 1] for k in range(1, 10)
    ]
    measures = {"value": col("value"), "blank": lit(None).cast("double")}
    assert ranks.quantile_boundaries(df, measures, 10) == {
        "value": deciles,
        "blank": [],
    }


def test_merges_intervals_overlapped_by_long_interval(spark):
    spans = [(1, 9), (2, 3), (5, 6), (9, 10), (12, 12), (12, 12), (15, 16)]
    intervals = create_dataframe(
        spark, "key int, low int, high int", [(None, *span) for span in spans]
    )
    merged = merge_intervals(intervals, ["key"], "low", "high", count("*"))
    assert_rows_equal(merged.drop("key"), [(1, 10, 4), (12, 12, 2), (15, 16, 1)])
    merged_with_gap = merge_intervals(intervals, ["key"], "low", "high", gap=lit(2))
    assert_rows_equal(merged_with_gap.drop("key"), [(1, 12), (15, 16)])


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(leaf, 1000) for leaf in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    nodes_by_component = {}
    edges = create_dataframe(spark, "a int, b int", chain + star + cycle)
    for node, component in connected_components(edges).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(401), range(1000, 1300), range(2000, 2003)]
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(nodes) for nodes in expected
    ]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
