"""Test the corpus queries and pipeline on realistic tables."""

import hashlib
import zlib
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.llm import queries, simhash
from forecourt.llm.__main__ import main
from forecourt.specs import build_spec_sql
from tests.comparison import assert_same_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, build_edge_case_rows


def table(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def read_column_by_id(data_dir, table_name, column):
    return {
        row["doc_id"]: row[column] for row in table(data_dir, table_name).to_pylist()
    }


def collect_holdout_predictions(df, ground_truth, column):
    rows = df.filter("held_out").collect()
    return [
        (row[column], ground_truth[row.doc_id])
        for row in rows
        if row.doc_id in ground_truth
    ]


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_holdout_precision_and_recall_for_minority_class(
    spark, large_dir, query, label, rare
):
    ground_truth = read_column_by_id(large_dir, "labels", label)
    outcomes = collect_holdout_predictions(
        query(spark, large_dir), ground_truth, "predicted"
    )
    true_positives = outcomes.count((rare, rare))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1 - rare, rare)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((rare, 1 - rare)))


def test_holdout_language_accuracy(spark, large_dir):
    result = queries.document_languages(spark, large_dir)
    ground_truth = read_column_by_id(large_dir, "documents", "lang")
    outcomes = collect_holdout_predictions(result, ground_truth, "lang_pred")
    assert sum(predicted == actual for predicted, actual in outcomes) >= 0.99 * len(
        outcomes
    )
    assert result.filter("rejected").count() < 0.01 * len(ground_truth)


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = table(sample_dir, "labels").to_pylist()
    for row in labels:
        checksum = zlib.crc32(str(row["doc_id"]).encode())
        row["quality"] ^= checksum % 5 == 0
        row["toxic"] ^= checksum % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = table(sample_dir, "documents").select(["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
            query(spark, sample_dir).collect()
        )


@pytest.mark.usefixtures("spark")
def test_cli_writes_verdict_for_every_page(sample_dir, tmp_path):
    def get_expected_verdict(url):
        _, host, path, _, _ = urlsplit(url)
        host_rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matches = [
            (len(rule.name), rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        return max(matches, default=(0, "allow"))[1]

    main(["url_verdicts", sample_dir, str(tmp_path)])
    actual = {
        row["page_id"]: row["verdict"]
        for row in table(tmp_path, "url_verdicts").to_pylist()
    }
    pages = table(sample_dir, "pages").to_pylist()
    assert actual == {
        page["page_id"]: get_expected_verdict(page["url"].lower()) for page in pages
    }


def test_token_digests(spark, sample_dir, ids_of):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    texts = sorted(read_column_by_id(sample_dir, "documents", "text").items())
    ids_with_eos = [ids_of(text, 2) for _, text in texts]
    starts = accumulate((len(ids) // 4 for ids in ids_with_eos), initial=0)
    rows = list(zip(texts, ids_with_eos, starts))
    assert_rows_equal(
        queries.token_file_digests(spark, sample_dir),
        [
            (doc_id, start, len(ids) // 4, zlib.crc32(ids))
            for (doc_id, _), ids, start in rows
        ],
    )
    assert_rows_equal(
        queries.bpe_round_trip(spark, sample_dir),
        [
            (doc_id, len(ids) // 4 - 1, sha256_hex(ids[:-4]), sha256_hex(text.encode()))
            for (doc_id, text), ids, _ in rows
        ],
    )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    ids = {doc_id: ids[:-4] + bytes(4) for (doc_id, _), ids, _ in rows}
    for piece in pieces:
        piece_ids = ids[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_ids)
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, ids_with_eos))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_nearest_vectors_match_sql_spec(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register("embeddings", table(sample_dir, "embeddings"))
        expected = pa.table(connection.sql(build_spec_sql("nearest_vectors")))
    assert_same_table(queries.nearest_vectors(spark, sample_dir), expected)


def test_pipeline_packs_exactly_the_documents_that_pass_filters(spark, sample_dir):
    toxic_rows = (
        queries.toxicity_scores(spark, sample_dir).filter("predicted = 1").collect()
    )
    rejected_rows = (
        queries.document_languages(spark, sample_dir).filter("rejected").collect()
    )
    texts = read_column_by_id(sample_dir, "documents", "text")
    accepted_ids = texts.keys() - {row.doc_id for row in toxic_rows + rejected_rows}
    groups_df = simhash.near_duplicate_groups(
        documents(spark, [(i, texts[i]) for i in accepted_ids])
    )
    canonical_ids = {row.component_id for row in groups_df.collect()}
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    } == canonical_ids
    assert 0.7 * len(texts) < len(canonical_ids) < len(accepted_ids) < 0.95 * len(texts)


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_and_row_values(spark, sample_dir, rows):
    docs_df = documents(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, docs_df, sample_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        filtered_rows = set(map(tuple, filtered_df.collect()))
        assert filtered_rows <= {(*row, *CONFLICTING_COLUMN_NAMES) for row in rows}
        assert bool(filtered_rows) == bool(rows)
    assert {row.doc_id for row in pack(spark, docs_df, sample_dir).collect()} == dict(
        rows
    ).keys()
