"""Probabilistic linkage of synchronised records to master records (Fellegi and Sunter, 1969).

The model estimates how often each field agrees among matches and non-matches (the m and u
probabilities) without using labels or customer ids. Spark generates and compares the candidate
pairs; expectation-maximisation runs on the driver over the counts of at most 144 agreement
patterns.
"""

import math
from collections import Counter
from dataclasses import dataclass
from datetime import date
from itertools import count, permutations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exp,
    explode,
    inline,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    size,
    struct,
    substring_index,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from forecourt.functions.contacts import extract_phone_digits, normalized_email_or_null
from forecourt.functions.times import to_calendar_date
from forecourt.identity.typos import find_near_duplicate_emails
from forecourt.operators.frames import join_single_rows, union_by_name
from forecourt.operators.skew import lookup_join
from forecourt.rules import MAX_CONTACT_HOLDERS
from forecourt.sources.scratch import materialize

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
CONTACT_FIELDS = ("email", "phone")
PERSONAL_FIELDS = ("birth_date", "state")
FIELDS = CONTACT_FIELDS + PERSONAL_FIELDS

# Sentinel value that forms store when the birth date is left blank.
_DEFAULT_BIRTH_DATE = date(1970, 1, 1)
# Matches a trailing ".0" added by a spreadsheet, or an extension that starts with a letter.
_PHONE_SUFFIX_PATTERN = r"(?s)\.0\z|\p{L}.*"
# Number of trailing digits unaffected by the country code, area code and mobile prefix.
_SUBSCRIBER_DIGITS = 8
_MAX_EMAIL_EDIT_DISTANCE = 3
# Prefix and suffix lengths for blocking on an email's local part. The shortest is used only
# in combination with the birth date.
_FRAGMENTS = (6, 12, 15, 18, 22, 28)
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class LinkageModel:
    """Prior natural-log odds that a random pair matches, and weights per field agreement level."""

    prior: float
    weights: dict[str, dict[str, float]]

    def log_odds(self) -> Column:
        """Compute the match log odds from a row's agreement levels. Null fields contribute 0."""
        total = lit(self.prior)
        for field, levels in self.weights.items():
            cases = [
                when(col(field) == level, weight) for level, weight in levels.items()
            ]
            total += coalesce(*cases, lit(0.0))
        return total


def match_profiles(sync_records: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each synchronised record against every master id that shares a blocking key with it.

    The blocking keys are the email, the subscriber number, a prefix or suffix of the email's local
    part, and a shorter prefix or suffix combined with the birth date. Blocks with more than
    ``MAX_CONTACT_HOLDERS`` master records are split by longer fragments, birth date and state,
    and are never dropped. Only a full email or phone above that threshold is ignored as a
    placeholder. Records in the same block are compared on all fields, as are records from split
    blocks whose emails are one edit apart at any position.

    Return one row per ``sync_id`` and ``master_id``, with each field's agreement level,
    ``match_probability`` and ``is_match``.
    """
    records = _normalize_records(sync_records, customers)
    incoming = records.filter(col("sync_id").isNotNull())
    masters = records.filter(col("sync_id").isNull()).drop("sync_id")
    pairs = materialize(_compare_candidates(_generate_candidate_pairs(records)))
    model = fit_linkage(
        pairs.groupBy(*FIELDS).count().collect(),
        _compute_background_stats(incoming, masters),
    )

    scored = pairs.withColumn("match_probability", 1 / (1 + exp(-model.log_odds())))
    agreement_columns = [col(field).alias(f"{field}_agreement") for field in FIELDS]
    return (
        scored.groupBy("sync_id", "customer_id", "master_id")
        .agg(F.max(struct("match_probability", *agreement_columns)).alias("best"))
        .select("sync_id", "customer_id", "master_id", "best.*")
        .withColumn("is_match", col("match_probability") > 0.5)
    )


def fit_linkage(patterns: list[Row], background_stats: Row) -> LinkageModel:
    """Fit the model to the candidates' agreement pattern counts by expectation-maximisation.

    Blocking selects pairs that already partly agree, so candidates are a biased sample of
    non-matches. ``background_stats`` approximates the remaining pairs: it gives their number
    and the probability that two unrelated records share a birth date or a state.
    """
    total_pairs = background_stats.incoming * background_stats.masters
    match_probs = [0.9] * len(patterns)
    for _ in range(_EM_ITERATIONS):
        matches = [
            prob * pattern["count"] for prob, pattern in zip(match_probs, patterns)
        ]
        non_matches = [
            pattern["count"] - expected for expected, pattern in zip(matches, patterns)
        ]
        weights = {}
        for field in FIELDS:
            if field in CONTACT_FIELDS:
                u_counts = _count_levels(patterns, field, non_matches) + Counter(
                    {DIFFERENT: total_pairs}
                )
            else:
                agreeing_pairs = (background_stats[field] or 0) * total_pairs
                u_counts = Counter(
                    {SAME: agreeing_pairs, DIFFERENT: total_pairs - agreeing_pairs}
                )
            m_counts = _count_levels(patterns, field, matches)
            weights[field] = {
                level: _smoothed_log_probability(m_counts, level)
                - _smoothed_log_probability(u_counts, level)
                for level in m_counts
            }
        prior = math.log((sum(matches) + 1) / (total_pairs - sum(matches) + 1))
        scores = (
            sum(weights[name].get(row[name], 0) for name in FIELDS) for row in patterns
        )
        match_probs = [1 / (1 + math.exp(-prior - score)) for score in scores]
    return LinkageModel(prior, weights)


def _count_levels(patterns: list[Row], field: str, pair_counts: list[float]) -> Counter:
    level_counts = Counter()
    for pattern, pair_count in zip(patterns, pair_counts):
        if pattern[field] is not None:
            level_counts[pattern[field]] += pair_count
    return level_counts


def _smoothed_log_probability(level_counts: Counter, level: str) -> float:
    return math.log((level_counts[level] + 0.5) / (level_counts.total() + 1.5))


def _normalize_records(sync_records: DataFrame, customers: DataFrame) -> DataFrame:
    """Union, normalise and deduplicate both inputs, setting placeholder contacts to null."""
    number = regexp_replace("phone", _PHONE_SUFFIX_PATTERN, "")
    digits = translate(
        extract_phone_digits(number), "０１２３４５６７８９", "0123456789"
    )
    subscriber_number = F.right(digits, lit(_SUBSCRIBER_DIGITS))
    records = materialize(
        union_by_name([sync_records, customers.filter(col("customer_id").isNotNull())])
        .select(
            "sync_id",
            "customer_id",
            normalized_email_or_null("email").alias("email"),
            digits.alias("digits"),
            when(F.length(digits) >= _SUBSCRIBER_DIGITS, subscriber_number).alias(
                "phone"
            ),
            nullif(to_calendar_date("birth_date"), lit(_DEFAULT_BIRTH_DATE)).alias(
                "birth_date"
            ),
            upper(trim("state")).alias("state"),
        )
        .distinct()
    )
    masters = records.filter(col("sync_id").isNull())
    for field, join_key in [("email", "email"), ("phone", "digits")]:
        flagged = lookup_join(
            records, _find_oversized_blocks(masters, join_key), join_key, "left"
        )
        valid_contact = when(col("count").isNull(), col(field))
        records = flagged.withColumn(field, valid_contact).drop("count")
    return materialize(records)


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair each incoming record with every ``master`` in its blocks, splitting oversized blocks.

    Splitting uses exact keys and can separate a mistyped email from its master record, so those
    pairs are added separately.
    """
    is_master, pairs = col("sync_id").isNull(), []
    pending = records.select("*", explode(_blocking_keys()).alias("details"))
    for depth in count(1):
        keyed = pending.withColumn("block", xxhash64(F.slice("details", 1, depth)))
        # Materialise so the planner sees the exploded rows' true size and avoids a bad broadcast.
        oversized_blocks = materialize(
            _find_oversized_blocks(keyed.filter(is_master), "block")
        )
        flagged = materialize(lookup_join(keyed, oversized_blocks, "block", "left"))
        is_final = col("count").isNull() | (size("details") == depth)
        masters = flagged.filter(is_final & is_master)
        masters = masters.select(struct(*records.columns).alias("master"), "block")
        incoming = flagged.filter(is_final & ~is_master).select(
            *records.columns, "block"
        )
        pairs.append(lookup_join(incoming, masters, "block").drop("block"))
        pending = flagged.filter(~is_final).drop("block", "count")
        if pending.isEmpty():
            return union_by_name(pairs).distinct()
        if depth == 1:
            pairs.append(
                _find_email_typo_candidates(pending.select(*records.columns).distinct())
            )


def _find_email_typo_candidates(records: DataFrame) -> DataFrame:
    """Pair each incoming record with every ``master`` whose email differs by one character."""
    records = materialize(records)
    is_master = col("sync_id").isNull()
    near_duplicates = find_near_duplicate_emails(records.dropDuplicates(["email"]))
    ordered_pairs = (
        struct(col(left).alias("email"), col(right).alias("typed"))
        for left, right in permutations(["email_a", "email_b"])
    )
    email_variants = materialize(near_duplicates.select(inline(array(*ordered_pairs))))
    masters = records.filter(is_master).join(email_variants, "email")
    masters = masters.select(
        struct(*records.columns).alias("master"), col("typed").alias("email")
    )
    return lookup_join(records.filter(~is_master), masters, "email")


def _blocking_keys() -> Column:
    """Build a record's blocking keys, each followed by sub-keys for splitting oversized blocks.

    Every key array ends with a full email or phone, which few master records share.
    """
    local_part = substring_index("email", "@", 1)
    birth_date = col("birth_date").cast("string")
    personal_keys = [coalesce(birth_date, lit("")), coalesce("state", lit(""))]
    keys = {
        "email": [col("email")],
        "number": [col("phone"), col("digits")],
        "subscriber": [col("phone"), *personal_keys, col("digits")],
    }
    for side, substring_fn in [("start", F.left), ("end", F.right)]:
        short, *longer = (
            substring_fn(local_part, lit(length)) for length in _FRAGMENTS
        )
        keys[side] = [*longer, *personal_keys, col("email")]
        keys[f"birth and {side}"] = [
            concat(birth_date, short),
            *personal_keys[1:],
            *longer,
            col("email"),
        ]
    key_arrays = (
        when(
            base_key.isNotNull(),
            array(concat(lit(f"{key_type} "), base_key), *sub_keys),
        )
        for key_type, (base_key, *sub_keys) in keys.items()
    )
    return array_compact(array(*key_arrays))


def _find_oversized_blocks(masters: DataFrame, key_column: str) -> DataFrame:
    return (
        masters.groupBy(key_column).count().filter(col("count") > MAX_CONTACT_HOLDERS)
    )


def _compare_candidates(candidates: DataFrame) -> DataFrame:
    def agrees(name: str) -> Column:
        return col(name) == col(f"master.{name}")

    edit_distance = levenshtein(
        "email", "master.email", threshold=_MAX_EMAIL_EDIT_DISTANCE
    )
    agreement = {
        "email": when(agrees("email"), SAME).when(edit_distance > 0, CLOSE),
        "phone": when(agrees("phone") & agrees("digits"), SAME).when(
            agrees("phone"), CLOSE
        ),
        "birth_date": when(agrees("birth_date"), SAME),
        "state": when(agrees("state"), SAME),
    }
    return candidates.select(
        "sync_id",
        "customer_id",
        col("master.customer_id").alias("master_id"),
        *(
            level.when(~agrees(field), DIFFERENT).alias(field)
            for field, level in agreement.items()
        ),
    )


def _compute_background_stats(incoming: DataFrame, masters: DataFrame) -> Row:
    frequency = col("count").cast("double")
    chance_agreement_rates = [
        masters.groupBy(field)
        .count()
        .dropna()
        .agg((F.sum(frequency**2) / F.sum(frequency) ** 2).alias(field))
        for field in PERSONAL_FIELDS
    ]
    return join_single_rows(
        incoming.agg(F.count("*").alias("incoming")),
        masters.agg(F.count("*").alias("masters")),
        *chance_agreement_rates,
    ).first()
