"""Test that PFOR blocks and token files round-trip losslessly."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from forecourt.llm import pfor
from forecourt.llm.token_files import (
    parse_token_file,
    read_token_files,
    write_token_files,
)
from tests import helpers
from tests.llm.corpus import documents, build_edge_case_rows, prose

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 900),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(count, bits, percentile, data):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 1 << bits, count).astype(np.uint32)
    values[rng.random(count) < 0.03] = data.draw(
        st.sampled_from([0, 70_000, 2**32 - 1])
    )
    encoded = pfor.encode(values, percentile)
    start, stop = data.draw(st.tuples(st.integers(0, 1000), st.integers(0, 1000)))
    assert pfor.decode(encoded).tolist() == values.tolist()
    assert pfor.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_and_high_minimum_do_not_increase_bit_width():
    values = (1_000_000 + np.arange(25_600) % 16).astype(np.uint32)
    values[::100] = 2**31
    assert len(pfor.encode(values)) < 0.7 * len(values)
    assert len(pfor.encode(values, percentile=100)) > 3.8 * len(values)


def test_edge_case_rows_form_contiguous_ordered_stream(spark, tmp_path, ids_of):
    rows = build_edge_case_rows() + [
        (doc_id, prose(doc_id, 40)) for doc_id in range(-60, 0)
    ]
    with helpers.settings(spark, NO_COALESCE_CONF):
        write_token_files(documents(spark, rows), str(tmp_path), 2, file_tokens=300)
    tokens_df = read_token_files(spark, str(tmp_path))
    expected = [(doc_id, ids_of(text, 2)) for doc_id, text in rows]
    helpers.assert_rows_equal(tokens_df.select("doc_id", "ids"), expected)

    stream = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.start for row in stream[1:]] == [
        row.start + row.n_tokens for row in stream[:-1]
    ]
    assert stream[0].start == 0
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stream] == [None, None, *non_null_ids]

    paths = sorted((tmp_path / "shards").glob("part-*"))
    decoded_without_spark = b"".join(
        pfor.decode(parse_token_file(path.read_bytes())[2]) for path in paths
    )
    assert decoded_without_spark == b"".join(row.ids for row in stream)
    assert len(paths) > 8


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    docs_df = spark.range(0, 400, 1, 4).selectExpr("7 AS doc_id", "'the same' AS text")
    with helpers.settings(spark, NO_COALESCE_CONF):
        write_token_files(docs_df, str(tmp_path), 2)
    offsets_df = read_token_files(spark, str(tmp_path)).select("start")
    helpers.assert_rows_equal(offsets_df, [(start,) for start in range(0, 1200, 3)])
    assert spark.read.parquet(str(tmp_path / "parts")).count() == 4


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), 2)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token file"):
        parse_token_file(bytes(100))
