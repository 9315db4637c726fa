"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task sorts
one shard by each dimension and scans the sorted lists for one block. The values at the current depth
give an upper bound on the score of any unseen vector, so a query terminates once its k-th result
exceeds that bound. Spark then merges the per-shard results.

The bound drops quickly if a query's weight is concentrated in a few dimensions or vector norms vary.
For unit vectors spread evenly over many dimensions, nearly all are scanned before termination.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

_SCORES_PER_BATCH = 1 << 22
_MIN_SHARD_ROWS = 1024
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null, NaN or infinite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return when(all_finite, transform(values, lambda value: floor(value * scale)))


def find_top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, *, tile_values: int = 1 << 21
) -> DataFrame:
    """Return up to ``k`` top matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Duplicate rows count once, but distinct vectors that share an id count separately.
    Shorter vectors are zero-padded. Scores are exact, but clamped to the int64 range. The result is
    empty if either input is empty.

    A shard or block holds at most about ``tile_values`` components. Rows are hash-partitioned on id
    and vector, so copies of one vector are spread across all shards.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    (query_count, query_dim), (vector_count, vector_dim) = map(
        _get_matrix_shape, (queries, vectors)
    )
    tile_rows = max(tile_values // max(query_dim, vector_dim), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(query_count / tile_rows), 1)
    shards_for_parallelism = min(
        math.ceil(parallelism / num_blocks), vector_count // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(vector_count / tile_rows), shards_for_parallelism, 1)

    def search(query_block: pa.Table, vector_shard: pa.Table) -> pa.Table:
        return _search_tile(query_block, vector_shard, k)

    num_partitions = min(
        num_shards * num_blocks, max(num_shards, num_blocks, 4 * parallelism)
    )
    tiled_queries = _replicate_to_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).repartition(num_partitions, "shard", "block")
    tiled_vectors = _replicate_to_tiles(
        vectors, "shard", num_shards, "block", num_blocks
    ).repartition(num_partitions, "shard", "block")
    candidates = (
        tiled_queries.groupBy("shard", "block")
        .cogroup(tiled_vectors.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, digest long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id", "digest").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedListIndex:
    """Index of one shard: vectors sorted by id, plus row indices sorted by value per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, vector ids and scores of each query's top ``k``, unordered.

        All queries scan together, doubling the depth on each iteration. The sign of a query's weight
        determines which end of a list it scans from. Newly seen vectors are scored against all
        active queries in one matrix product.
        """
        count, num_dims = self._vectors.shape
        # Pack each result into one sort key, score * count + reversed row index, to break ties too.
        top_keys = np.full((len(queries), k), -np.inf, queries.dtype)
        seen = np.zeros(count, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            weights = queries[active]
            depth_slice = slice(depth, depth := min(2 * depth + 1, count))
            from_top = self._rows[::-1][depth_slice, (weights > 0).any(axis=0)]
            from_bottom = self._rows[depth_slice, (weights < 0).any(axis=0)]
            is_candidate = np.zeros(count, bool)
            is_candidate[from_top] = is_candidate[from_bottom] = is_candidate[
                depth_slice
            ] = True
            rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            self.scored += len(rows) * len(active)

            sort_keys = (weights * count) @ self._vectors[rows].T
            sort_keys += (count - 1 - rows).astype(top_keys.dtype)
            sort_keys[query_ids[active, None] == self._ids[rows]] = -np.inf
            active_top_keys = np.partition(
                np.hstack([top_keys[active], sort_keys]), -k, axis=1
            )[:, -k:]
            top_keys[active] = active_top_keys

            dim_indices = np.arange(num_dims)
            highs, lows = (
                self._vectors[self._rows[position], dim_indices]
                for position in (-depth, depth - 1)
            )
            upper_bound = np.maximum(weights, 0) @ highs + np.minimum(weights, 0) @ lows
            # The ids are scanned as an extra sorted list, so the search stops early even with many ties.
            active = active[
                active_top_keys[:, 0] < upper_bound * count + (count - depth)
            ]

        query_indices, slots = np.nonzero(top_keys > -np.inf)
        sort_keys = top_keys[query_indices, slots]
        return (
            query_indices,
            self._ids[count - 1 - (sort_keys % count).astype(int)],
            sort_keys // count,
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    has_no_nulls = forall("vector", lambda value: value.isNotNull())
    return typed.filter(col("vec_id").isNotNull() & has_no_nulls)


def _get_matrix_shape(rows: DataFrame) -> tuple[int, int]:
    count, max_dim = rows.agg(F.count("*"), F.max(size("vector"))).first()
    return count, max_dim or 1


def _replicate_to_tiles(
    rows: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    hashed = rows.distinct().withColumn("digest", xxhash64("vec_id", "vector"))
    bucketed = hashed.withColumn(
        bucket_col, pmod("digest", lit(num_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _search_tile(query_block: pa.Table, vector_shard: pa.Table, k: int) -> pa.Table:
    batch_results = [[np.zeros(0, np.int64)] * 4]
    if query_block.num_rows and vector_shard.num_rows:
        vector_shard = vector_shard.sort_by("vec_id")
        queries, vectors = _to_exact_matrices(
            query_block["vector"], vector_shard["vector"]
        )
        query_ids = query_block["vec_id"].to_numpy()
        digests = query_block["digest"].to_numpy()
        index = SortedListIndex(vector_shard["vec_id"].to_numpy(), vectors)
        batch_size = max(_SCORES_PER_BATCH // len(vectors), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            query_indices, ids, scores = index.search(
                query_ids[batch], queries[batch], k
            )
            scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            batch_results.append(
                [
                    query_ids[batch][query_indices],
                    digests[batch][query_indices],
                    ids,
                    scores,
                ]
            )
    column_names = ["query_id", "digest", "vec_id", "score"]
    return pa.table(
        [np.concatenate(parts) for parts in zip(*batch_results)], column_names
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert to float64 matrices if all sums stay exact, otherwise to arbitrary-precision ints."""
    combined = pa.chunked_array(queries.chunks + vectors.cast(queries.type).chunks)
    lengths = pc.list_value_length(combined).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        combined
    ).to_numpy()
    magnitudes = np.abs(matrix.astype(float))
    score_bound = (
        magnitudes[: len(queries)].sum(axis=1).max() * magnitudes[len(queries) :].max()
    )
    matrix = matrix.astype(
        float if (score_bound + 1) * len(vectors) < 2**52 else object
    )
    return matrix[: len(queries)], matrix[len(queries) :]
