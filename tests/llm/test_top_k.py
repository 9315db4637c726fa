"""Test that the threshold algorithm matches brute-force top-k and terminates early if possible."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.llm.top_k import SortedListIndex, quantize, find_top_inner_products
from tests.helpers import assert_rows_equal, create_dataframe

VECTORS_SCHEMA = (
    "vec_id long, vector array<long>, score string, shard string, digest string"
)


def compute_reference_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-math.sumprod(*zip(*zip(query, vector), (0, 0))), i)
            for i, vector in vectors
        ]
        ranked = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked, start=1)
        ]
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 150),
    st.integers(1, 4),
    st.sampled_from([0, 1, 3, 50]),
    st.integers(1, 6),
)
def test_single_shard_with_ties_matches_reference(count, dimensions, spread, k):
    vectors = np.random.default_rng(count).integers(
        -spread, spread + 1, (count, dimensions)
    )
    ids = np.arange(count)
    rows = list(enumerate(vectors.tolist()))
    actual = SortedListIndex(ids, vectors * 1.0).search(ids[:3], vectors[:3] * 1.0, k)
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in compute_reference_top_k(rows[:3], rows, k)
    ]
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize("spread", [0, 1000])
def test_search_terminates_early(spread):
    vectors = 1.0 + np.random.default_rng(0).integers(-spread, spread + 1, (20_000, 2))
    index = SortedListIndex(np.arange(len(vectors)), vectors)
    index.search(np.array([-1]), np.array([[3.0, -2.0]]), 5)
    assert index.scored < len(vectors) / 5


def test_multiple_tiles_with_edge_case_rows_match_reference(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-3, 4, (200, 6)).tolist()))
    rows += [(i, [3] * 6) for i in range(200, 300)] + [
        (-10, []),
        (310, [9]),
        (320, [0] * 6),
    ]
    rows += [(0, [1, 1]), (330, [2**30 + 1, -(2**30)]), (331, [2**30 + 3, 1])]
    invalid_rows = [(None, [5] * 6), (400, None), (410, [1, None])]
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, rows + rows[:30] + invalid_rows
    )
    result = find_top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, tile_values=120
    )
    assert_rows_equal(
        result,
        compute_reference_top_k([row for row in rows if row[0] % 10 == 0], rows, 5),
    )


def test_handles_fewer_than_k_vectors_overflow_and_empty_input(spark):
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [8])])
    empty_df = create_dataframe(spark, VECTORS_SCHEMA, [])
    expected = [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)]
    assert_rows_equal(find_top_inner_products(vectors_df, vectors_df, 5), expected)
    assert_rows_equal(find_top_inner_products(vectors_df, empty_df, 5), [])
    assert_rows_equal(find_top_inner_products(empty_df, vectors_df, 5), [])


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    cases = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], [], [3e38]]
    df = create_dataframe(spark, "x array<float>", [(case,) for case in cases])
    result = [row[0] for row in df.select(quantize(col("x"), 256)).collect()]
    assert result == [[128, -1], None, None, None, None, [], [2**63 - 1]]
