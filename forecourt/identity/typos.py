"""Find customers whose emails are at edit distance 1.

The search is exact and avoids pairwise fuzzy comparison. Two emails are joined only if a
single-character deletion makes them equal, so every match is a result, barring hash collisions.
The cost is linear in the email length.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substr,
    when,
    xxhash64,
)

from forecourt.sources.scratch import materialize

_PREFILTER_SEGMENTS = 3

# The planner estimates an exploded table at the size of its source and might broadcast it.
_SORT_MERGE_HINT = "merge"


def find_near_duplicate_emails(customer_dim: DataFrame) -> DataFrame:
    """Return all email pairs that differ by one inserted, deleted or substituted code point."""
    customers = materialize(
        customer_dim.filter(col("email") != "").select(
            xxhash64("email").alias("id"), "email", "customer_id", "phone", "birth_date"
        )
    )
    candidates = materialize(_prefilter_emails(customers))

    def suffix_columns(suffix: str) -> DataFrame:
        return candidates.toDF(*(f"{name}_{suffix}" for name in candidates.columns))

    def delete_edited_char(suffix: str) -> Column:
        email = f"email_{suffix}"
        position = col(f"place_{suffix}")
        return concat(F.left(email, position - 1), substr(email, position + 1))

    def columns_match(name: str) -> Column:
        return coalesce(col(f"{name}_a") == col(f"{name}_b"), lit(False))

    return (
        _find_single_edit_pairs(candidates)
        .join(suffix_columns("a"), "id_a")
        .join(suffix_columns("b"), "id_b")
        .filter(col("email_a") < col("email_b"))
        .filter(delete_edited_char("a") == delete_edited_char("b"))
        .select(
            "email_a",
            "email_b",
            "customer_id_a",
            "customer_id_b",
            columns_match("phone").alias("same_phone"),
            columns_match("birth_date").alias("same_birth_date"),
        )
    )


def _prefilter_emails(customers: DataFrame) -> DataFrame:
    """Drop emails that cannot match, using six blocking keys each instead of one per character.

    An edit falls within one third of the shorter email and leaves the prefix and suffix around that
    segment unchanged. Each email is keyed as both the shorter and the longer of a pair.
    """
    keys = []
    for min_len in (length("email"), length("email") - 1):
        bounds = [
            (min_len * k / _PREFILTER_SEGMENTS).cast("int")
            for k in range(_PREFILTER_SEGMENTS + 1)
        ]
        for segment, (start, end) in enumerate(pairwise(bounds)):
            affixes = F.left("email", start), F.right("email", min_len - end)
            keys.append(xxhash64(min_len, lit(segment), *affixes))
    email_keys = customers.select("id", explode(array(*keys)).alias("key"))
    shared_keys = email_keys.groupBy("key").count().filter(col("count") > 1)
    candidate_ids = (
        email_keys.join(shared_keys.hint(_SORT_MERGE_HINT), "key", "left_semi")
        .select("id")
        .distinct()
    )
    return customers.join(candidate_ids, "id")


def _hash_deletion_variants(candidates: DataFrame) -> DataFrame:
    """Hash every single-character deletion variant of each email.

    ``place`` is the deleted position (0 deletes nothing) and ``rest`` is the variant's hash: the
    XOR of one hash per (character, position). Running XORs therefore give the hashes of the prefix
    before the deletion and of the suffix after it, shifted left by one.
    """
    characters = array_prepend(regexp_extract_all("email", lit("(?s)."), 0), "")
    emails = candidates.repartition("id")
    exploded = emails.select("id", posexplode(characters).alias("place", "one"))
    position = col("place")
    email_window = Window.partitionBy("id").orderBy("place")
    running_window = email_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = email_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = when(position > 0, xxhash64("one", position)).otherwise(0)
    shifted_hash = xxhash64("one", position - 1)
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    variant_hash = when(position > 0, prefix_hash.bitwiseXOR(suffix_hash)).otherwise(
        bit_xor(char_hash).over(full_window)
    )
    return exploded.select("id", "place", variant_hash.alias("rest"))


def _find_single_edit_pairs(candidates: DataFrame) -> DataFrame:
    """Return the ids and edit positions of distinct pairs at edit distance 1, in both orders."""
    # Distinct emails sharing a variant differ in one character, so the alphabet bounds this window.
    variant_window = Window.partitionBy("rest")
    shared_variants = materialize(
        _hash_deletion_variants(candidates)
        .withColumn(
            "meets", F.min("id").over(variant_window) < F.max("id").over(variant_window)
        )
        .filter("meets")
    )
    edit = struct("id", "place")
    left, right = (
        shared_variants.select("rest", "place", edit.alias(side))
        for side in ("own", "other")
    )
    substitutions = left.join(right, ["rest", "place"])
    insertions = left.join(right.filter(col("place") == 0).drop("place"), "rest")
    pairs = substitutions.unionByName(insertions).filter(
        col("own.id") != col("other.id")
    )
    a, b = col("pair")[0], col("pair")[1]
    both_orders = array(array("own", "other"), array("other", "own"))
    positions = struct(a["place"].alias("place_a"), b["place"].alias("place_b"))
    return (
        pairs.select(explode(both_orders).alias("pair"))
        .groupBy(a["id"].alias("id_a"), b["id"].alias("id_b"))
        .agg(F.min(positions).alias("places"))
        .select("id_a", "id_b", "places.*")
        .hint(_SORT_MERGE_HINT)
    )
