"""Helpers for running numpy and Arrow code inside Spark tasks with bounded memory."""

import gc
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from forecourt.llm.ragged import (
    to_binary_array,
    to_python_list,
    flatten,
    lengths_to_offsets,
)

T = TypeVar("T")
Kernel = Callable[[pa.Array], pa.Array]

WHITESPACE_PATTERN = re.compile(rb"\s")

SLICE_BYTES = 1 << 20
MEMO_BYTES = 32 << 20
_CACHE_ENTRY_BYTES = 110


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each under ``SLICE_BYTES`` excluding its last row."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def get_segment_size() -> int:
    """Return the target segment size in bytes for processing long texts."""
    return SLICE_BYTES // 2


def find_split_offsets(
    text: bytes | np.ndarray, boundary: re.Pattern[bytes]
) -> Iterator[int]:
    """Yield split offsets for a long text, at the first ``boundary`` after each full segment.

    Intermediate arrays are many times larger than the text, so processing a very long document at
    once would exhaust the worker's memory. The last segment is at least half the segment size.
    """
    segment_size, offset = get_segment_size(), 0
    while match := boundary.search(
        text, offset + segment_size, len(text) - segment_size // 2
    ):
        offset = match.start()
        yield offset


def split_into_segments(
    texts: pa.Array, boundary: re.Pattern[bytes]
) -> tuple[list[pa.Array], np.ndarray]:
    """Return zero-copy text segments in bounded slices, and each text's segment offsets."""
    data, offsets = flatten(texts)
    split_offsets = [
        offsets[row] + offset
        for row in np.flatnonzero(np.diff(offsets) > get_segment_size())
        for offset in find_split_offsets(
            data[offsets[row] : offsets[row + 1]], boundary
        )
    ]
    starts = np.sort(np.append(offsets, np.array(split_offsets, np.int64)))
    segments = to_binary_array(data, starts).view(pa.string())
    slices = [segments[row_slice] for row_slice in iter_bounded_slices(segments)]
    return slices, np.arange(len(offsets)) + np.searchsorted(split_offsets, offsets)


def release_memory() -> None:
    """Release unused Arrow and system allocator memory, which counts against memory limits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``build`` once per Python worker, caching the result across tasks.

    A worker keeps its own copy of a broadcast value for as long as its tasks reference it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            # Objects from earlier jobs are held by reference cycles, which Python frees too late.
            gc.collect()
            release_memory()
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


def apply_kernel(
    spark: SparkSession, build: Callable[[], Kernel], values: Column, result_type: str
) -> Column:
    """Apply the kernel from ``build`` to a string or binary column in bounded slices.

    Nulls are treated as empty. Directly chained kernels run in the same Python worker.
    """
    get_kernel = cache_per_worker(spark, build)

    @arrow_udf(result_type)
    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            filled = batch.fill_null("") if batch.null_count else batch
            for row_slice in iter_bounded_slices(filled):
                yield get_kernel()(filled[row_slice])
                release_memory()

    return kernel(values)


class MemoizedKernel:
    """A kernel that caches its result for each distinct key, since words repeat frequently.

    The cache is cleared at about ``MEMO_BYTES``, which affects performance but not results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._result_type = result_type
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._bytes > MEMO_BYTES:
            self._known, self._bytes = {}, 0
        encoded = keys.dictionary_encode()
        distinct_keys = to_python_list(encoded.dictionary)
        results = list(map(self._known.get, distinct_keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if miss_indices:
            new_keys = encoded.dictionary.take(pa.array(miss_indices))
            for i, result in zip(miss_indices, self._compute(new_keys), strict=True):
                results[i] = self._known[distinct_keys[i]] = result
            self._bytes += _CACHE_ENTRY_BYTES * len(miss_indices) + 3 * new_keys.nbytes
        return pa.array(results, self._result_type).take(encoded.indices)
