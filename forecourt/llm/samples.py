"""Size-limited stratified samples of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    desc,
    expr,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from forecourt.llm.tasks import sanitize_text
from forecourt.operators.actions import persisted
from forecourt.operators.skew import lookup_join


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total bytes of text in a training sample."""

    rows: int = 4000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class Sample:
    """Distinct, untruncated texts in deterministic pseudo-random order, roughly class-balanced.

    ``weights`` sum to 1 and restore the label distribution of the full labelled dataset.
    """

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string falls in ``fold``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_by_table(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Sample texts labelled 0 or 1 in ``labels``, joined on ``doc_id``. Conflicts resolve to 1."""
    doc_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return _collect_sample(
        docs,
        lookup_join(
            docs.select("doc_id", *_hash_and_size_columns()), doc_labels, "doc_id"
        ),
        limits,
    )


def sample_by_column(docs: DataFrame, label_col: str, limits: SampleLimits) -> Sample:
    """Sample texts labelled by the ``label_col`` column of ``docs``, skipping null labels."""
    labelled = docs.filter(col(label_col).isNotNull())
    return _collect_sample(
        labelled,
        labelled.select(col(label_col).alias("label"), *_hash_and_size_columns()),
        limits,
    )


def _hash_and_size_columns() -> tuple[Column, Column]:
    """Return the text's hash and size. Sampling on these avoids shuffling unselected texts."""
    return xxhash64(sanitize_text()).alias("key"), octet_length(sanitize_text()).alias(
        "size"
    )


def _select_stratified(candidates: DataFrame, max_rows: int) -> list[Row]:
    """Take up to ``max_rows`` rows, ordered by hash scaled to an expected rank within the label."""
    totals = candidates.groupBy("label").agg(count("*").alias("total"))
    totals = totals.orderBy(desc("total"), "label").limit(max_rows).toArrow()
    label_counts = totals["total"].to_numpy()
    max_rank = 64
    # Find a rank cutoff to filter on. Without it, every task would return a full-size sample.
    while np.minimum(label_counts, max_rank).sum() < min(
        2 * max_rows, label_counts.sum()
    ):
        max_rank *= 2
    rank = shiftrightunsigned("key", 1) / 2.0**63 * col("total")
    with_totals = candidates.join(
        broadcast(candidates.sparkSession.createDataFrame(totals)), "label"
    )
    return (
        with_totals.filter(rank <= max_rank)
        .orderBy(rank, "key", "label")
        .take(max_rows)
    )


def _collect_sample(
    docs: DataFrame, candidates: DataFrame, limits: SampleLimits
) -> Sample:
    with persisted(
        candidates.select("key", "size", "label").distinct()
    ) as distinct_candidates:
        sampled = _select_stratified(distinct_candidates, limits.rows)

    selected, remaining_bytes = [], limits.text_bytes
    for row in sampled:
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    if not selected:
        return Sample([], np.zeros(0, int), np.zeros(0))

    is_selected = expr(f"key IN ({', '.join(f'{row.key}L' for row in selected)})")
    texts = (
        docs.select(_hash_and_size_columns()[0], sanitize_text().alias("text"))
        .filter(is_selected)
        .distinct()
    )
    text_by_key = dict(texts.collect())
    labels = np.array([row.label for row in selected])
    _, label_indices, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = np.array([row.total for row in selected]) / sample_counts[label_indices]
    return Sample(
        [text_by_key[row.key] for row in selected], labels, weights / weights.sum()
    )
