"""Semi and anti joins against a key set too large to broadcast, without shuffling the rows.

A Bloom filter of the keys takes about one byte per key and has no false negatives. Its few false
positives are found by comparing only the key columns. Broadcasting both the filter and the false
positives gives an exact membership test within each partition.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    some,
    xxhash64,
)

from forecourt.operators.frames import null_safe_join, union_by_name
from forecourt.operators.skew import estimated_bytes, fits_broadcast, lookup_join
from forecourt.sources.scratch import materialize

MAX_SHUFFLE_BYTES_CONF = "spark.forecourt.inPlaceBytes"
_DEFAULT_MAX_SHUFFLE_BYTES = 8 * 1024**2

# Each key sets four bits of one 64-bit word, for a false positive rate of about 3%.
_KEYS_PER_WORD = 8

# Broadcast size limits for the Bloom filter and its false positives.
_MAX_WORDS = 1 << 21
_MAX_IMPOSTOR_BYTES = 8 * 1024**2


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` join on ``key``.

    The key column of ``rows`` may be evaluated twice, so it must be deterministic. Falls back to
    a shuffle join when tens of millions of keys saturate the Bloom filter.
    """
    keys = keys.select(key).distinct()
    # Equal values of different types have different hashes.
    has_string_keys = rows.select(key).dtypes == keys.dtypes == [(key, "string")]
    if has_string_keys and requires_large_shuffle(rows, keys):
        keys = materialize(keys)
        flagged = _with_bloom_filter_flag(rows, keys, key)
        false_positives = materialize(
            _unmatched_keys(flagged.filter("_passes"), keys, key)
        )
        if estimated_bytes(false_positives) <= _MAX_IMPOSTOR_BYTES:
            joined = null_safe_join(flagged, broadcast(false_positives), [key], "left")
            is_member = coalesce("_is_listed", "_passes")
            predicate = {"left_semi": is_member, "left_anti": ~is_member}[how]
            return joined.filter(predicate).drop("_is_listed", "_passes")
    return lookup_join(rows, keys, key, how, null_safe=True)


def requires_large_shuffle(rows: DataFrame, lookup: DataFrame) -> bool:
    """Whether a join would shuffle a table of more than ``spark.forecourt.inPlaceBytes``."""
    max_bytes = int(
        rows.sparkSession.conf.get(
            MAX_SHUFFLE_BYTES_CONF, str(_DEFAULT_MAX_SHUFFLE_BYTES)
        )
    )
    return not fits_broadcast(lookup) and estimated_bytes(rows) > max_bytes


def _with_bloom_filter_flag(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``_passes``, which is true for every key in ``keys`` and for a few false positives."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 24) % num_words
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6, 12, 18)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn("_passes", might_contain).drop("_word", "_bits")


def _unmatched_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in ``rows`` that are missing from ``keys``.

    Partial aggregation deduplicates hot keys before the shuffle.
    """
    sources = {False: rows, True: keys}
    unioned = union_by_name(
        df.select(key, lit(flag).alias("_is_listed")) for flag, df in sources.items()
    )
    membership = unioned.groupBy(key).agg(some("_is_listed").alias("_is_listed"))
    return membership.filter(~col("_is_listed"))
