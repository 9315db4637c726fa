"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from forecourt.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    build_edge_case_rows,
    prose,
    find_connected_components,
)


def signed(value):
    return value - (value >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def compute_reference_clusters(fingerprints, radius):
    edges = [
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= radius
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_near_duplicate_edges_preserve_connected_components(spark, radius):
    rng, fingerprints = random.Random(radius), [0, 2**64 - 1]
    while len(fingerprints) < 150:
        flipped_bits = rng.sample(
            [0, 1, 2, 9, 17, 31, 32, 33, 40, 51, 62, 63], rng.randint(1, 5)
        )
        noise_mask = (1 << rng.randrange(64)) * (rng.random() < 0.5)
        fingerprints.append(
            rng.choice(fingerprints[-4:])
            ^ sum(1 << bit for bit in flipped_bits)
            ^ noise_mask
        )
    fingerprints = set(map(signed, fingerprints))
    edges = find_near_duplicate_edges(
        create_dataframe(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        radius,
    ).collect()
    assert len(set(edges)) == len(edges)
    assert all(distance(a, b) <= radius for a, b in edges)
    assert find_connected_components(fingerprints, edges) == compute_reference_clusters(
        fingerprints, radius
    )


@pytest.mark.usefixtures("as_if_huge")
def test_clusters_edge_cases_hot_keys_and_chained_near_duplicates(spark):
    words, rows = prose(0, 500).split(), build_edge_case_rows()
    rows += [(doc_id, "One much copied text.") for doc_id in range(100, 160)]
    for step in range(40):
        words[step * 7] = "changed"
        rows.append((300 - step, " ".join(words)))
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    clusters = compute_reference_clusters(fingerprints, 2)
    assert len(set(clusters.values())) < len(clusters) - 5

    def get_canonical_id(fp):
        ids = (
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if clusters[other_fp] == clusters[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (row[0], fp, get_canonical_id(fp)) for row, fp in zip(rows, fingerprints)
    ]
    assert_rows_equal(near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    unique_rows = [
        (1, "a b c d"),
        (2, None),
        (1, "other words here"),
        (None, "alone without id"),
    ]
    duplicate_rows = [
        (1, "a b c d"),
        (None, "a b c d"),
        (7, "A  b c\nd"),
        (3, ""),
        unique_rows[3],
    ]
    result = drop_near_duplicates(documents(spark, unique_rows + duplicate_rows))
    assert_rows_equal(
        result, [(*row, *CONFLICTING_COLUMN_NAMES) for row in unique_rows]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_shuffles_input_and_retained_keys_once_each(spark, capsys):
    drop_near_duplicates(documents(spark, [(1, "a"), (2, "b")])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key#") == 2


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
