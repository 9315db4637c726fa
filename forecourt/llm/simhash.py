"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a given Hamming radius share a variant within half that radius of both.
Each distinct fingerprint therefore emits its half-radius Hamming ball, and rows are shuffled by
variant. A variant is emitted only by the fingerprints in its own ball, at most 65 for radius 2,
so there are no hot keys regardless of the corpus.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forecourt.llm.ragged import to_python_list
from forecourt.llm.tasks import (
    WHITESPACE_PATTERN,
    apply_kernel,
    find_split_offsets,
    sanitize_text,
)
from forecourt.operators.components import connected_components
from forecourt.operators.skew import lookup_join, shuffle_partitions
from forecourt.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42

# Row v holds the bits of byte value v, least significant first.
_BYTE_TO_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little") * 1.0
)
_BYTE_BIN_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's fingerprint, the bitwise majority of its shingle hashes, as a signed integer.

    A bit is set if it is set in more than half the hashes. Words are split on ASCII whitespace and
    A-Z is lowercased. Every occurrence of a shingle counts. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words returns 0.
    """
    bit_counts, num_shingles = np.zeros((8, 8)), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS
        bit_counts += (
            np.bincount(bins.ravel(), minlength=8 * 256).reshape(8, 256) @ _BYTE_TO_BITS
        )
        num_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and are
    clustered like any other. Duplicate rows are preserved. ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprint = _compute_fingerprint(docs.sparkSession, shingle_words)
    fingerprints = materialize(docs.select("doc_id", fingerprint.alias("fingerprint")))
    representatives = _find_cluster_representatives(fingerprints, col("doc_id"), radius)
    clustered = lookup_join(fingerprints, representatives, "fingerprint")
    return clustered.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicate_groups`` cluster.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text
    hash, and arbitrarily among rows that share both id and text.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ).alias("identity")
    fingerprint = _compute_fingerprint(docs.sparkSession, shingle_words)
    fingerprints = materialize(docs.select(row_key, fingerprint.alias("fingerprint")))
    representatives = _find_cluster_representatives(
        fingerprints, col("identity"), radius
    ).filter("leader = first")
    # Duplicates are dropped before the shuffle. The join needs a plain key to reuse the partitioning.
    keyed_docs = docs.select(
        row_key.cast("string").alias("key"), struct("*").alias("row")
    )
    representative_keys = representatives.select(
        col("leader").cast("string").alias("key")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representative_keys, "key")
        .select("row.*")
    )


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return enough edges ``(a, b)`` within ``radius`` to connect all distinct near duplicates.

    A bucket's members are paired only with the member nearest to the variant. If the variant is
    the midpoint of two members, both are within the radius of the nearest one, so connectivity is
    preserved. For an odd radius, the ball radius is rounded up and the final Hamming distance
    filter removes pairs that exceed ``radius``.
    """
    variant = col("fingerprint").bitwiseXOR(col("flipped")).alias("variant")
    # Repartition first: stored fingerprints are so small that a few tasks would emit all variants.
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    exploded = repartitioned.select(
        "fingerprint", explode(_hamming_ball_masks((radius + 1) // 2)).alias("flipped")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        bit_count("flipped"), "flipped"
    )
    nearest = first("flipped").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        exploded.select(variant, "flipped")
        .withColumn("nearest", nearest)
        .filter(col("flipped") != col("nearest"))
        .selectExpr("variant ^ flipped AS a", "variant ^ nearest AS b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .filter(bit_count(col("a").bitwiseXOR(col("b"))) <= radius)
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one segment at a time, carrying trailing words over to the next segment."""
    words, is_short = [], True
    for start, end in pairwise(
        [0, *find_split_offsets(text, WHITESPACE_PATTERN), len(text)]
    ):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        if len(words) >= shingle_words:
            is_short = False
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
    if is_short and words:
        yield [b" ".join(words)]


def _compute_fingerprint(spark: SparkSession, shingle_words: int) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in to_python_list(texts)], pa.int64()
        )

    return apply_kernel(spark, lambda: kernel, sanitize_text().cast("binary"), "long")


def _hamming_ball_masks(radius: int) -> Column:
    """Return all bitmasks with at most ``radius`` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return lit(masks.view(np.int64))


def _find_cluster_representatives(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> DataFrame:
    """Return the minimum ``sort_key`` of each fingerprint (``first``) and its cluster (``leader``)."""
    min_keys = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_near_duplicate_edges(min_keys, radius))
    members = materialize(
        min_keys.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_mins = members.groupBy("component").agg(F.min("first").alias("head"))
    assignments = lookup_join(members, component_mins, "component").select(
        "fingerprint", "head"
    )
    representative = coalesce("head", "first").alias("leader")
    return min_keys.join(assignments, "fingerprint", "left").select(
        "fingerprint", "first", representative
    )
