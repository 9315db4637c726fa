"""Tests for email typos, identity clusters and probabilistic matching. All data is synthetic."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import pytest

from forecourt.identity.clusters import identity_clusters
from forecourt.identity.matching import match_profiles
from forecourt.identity.queries import probabilistic_profile_matching
from forecourt.identity.typos import find_near_duplicate_emails
from forecourt.sources.schemas import CUSTOMER_SYNC, CUSTOMERS
from forecourt.specs import build_spec_sql
from tests.comparison import run_sql
from tests.helpers import assert_rows_equal, at, create_dataframe, collect_row_counts


def is_one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_each_pair_at_edit_distance_one_exactly_once(spark):
    emails = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("aé🚗", repeat=length)
    ]
    for pos in (0, 333, 334, 999):
        long_email = f"{pos:04}" * 250
        emails += [long_email, long_email[:pos] + "x" + long_email[pos + pos % 2 :]]
    dimension = create_dataframe(
        spark, CUSTOMERS, [(None, email) for email in [*emails, "", None]]
    )
    expected = [
        pair for pair in combinations(sorted(emails), 2) if is_one_edit_apart(*pair)
    ]
    assert_rows_equal(
        find_near_duplicate_emails(dimension).select("email_a", "email_b"), expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_clustering_is_transitive_and_ignores_contact_shared_by_21_customers(spark):
    at_limit = [(f"a{n:02}", "family@example.test") for n in range(20)] * 2
    over_limit = [(f"b{n:02}", None, "00000000000") for n in range(21)]
    chain = [
        (f"c{n:03}", f"{n // 2}@example.test", f"1{(n + 1) // 2:010}")
        for n in range(150)
    ]
    clusters = identity_clusters(
        create_dataframe(spark, CUSTOMERS, at_limit + over_limit + chain)
    )
    singletons = {(record[0], 1): 1 for record in over_limit}
    linked = {("a00", 20): 20, ("c000", 150): 150}
    assert (
        collect_row_counts(clusters, "master_id", "cluster_size") == linked | singletons
    )


@pytest.mark.usefixtures("as_if_huge")
def test_matching_tolerates_typos_and_ignores_placeholders(spark):
    def make_profile(index, **overrides):
        return {
            "customer_id": f"c{index}",
            "email": f"{index * 7919**3:x}@example.test",
            "phone": f"119{index * 104729:08}" if index < 30 else "(00) 00000-0000",
            "birth_date": at(f"{1900 + index}-05-05"),
            "state": ["SP", "RJ", "MG"][index % 3],
        } | overrides

    incoming = [
        make_profile(1),
        make_profile(2, email="x" + make_profile(2)["email"].upper(), phone=None),
        make_profile(3, email=None, phone="+55 " + make_profile(3)["phone"]),
        make_profile(40, birth_date=None),
        make_profile(99),
        {"customer_id": "c5"},
    ]
    sync = create_dataframe(
        spark,
        CUSTOMER_SYNC,
        [row | {"sync_id": n} for n, row in enumerate(incoming)] * 2,
    )
    masters = create_dataframe(
        spark, CUSTOMERS, [{}, *map(make_profile, range(1, 60)), make_profile(1)]
    )
    matches = (
        match_profiles(sync, masters).filter("is_match").select("sync_id", "master_id")
    )
    assert_rows_equal(matches, [(0, "c1"), (1, "c2"), (2, "c3"), (3, "c40")])


def test_matching_finds_true_pairs_among_many_similar_names(spark):
    def make_profile(
        index, local_part="maria.da.silva.{:03}.dos.santos.neta", **overrides
    ):
        birth_date = at("1950-01-01") + timedelta(days=7 * index)
        record = {"customer_id": f"c{index}", "birth_date": birth_date, "state": "SP"}
        return (
            record | {"email": local_part.format(index) + "@example.test"} | overrides
        )

    incoming = [
        make_profile(500, "maria.da.silva.x00.dos.santos.neta"),
        make_profile(600, "maria.da.silva.600.dos.santos.net", birth_date=None),
        make_profile(700, "mari.da.silva.700.dos.santos.neta", birth_date=None),
    ]
    sync = create_dataframe(
        spark, CUSTOMER_SYNC, [row | {"sync_id": n} for n, row in enumerate(incoming)]
    )
    pairs = match_profiles(
        sync, create_dataframe(spark, CUSTOMERS, [*map(make_profile, range(1000))])
    ).collect()
    assert sum(pair.customer_id == pair.master_id for pair in pairs) == 3
    assert len(pairs) < 100


@pytest.mark.parametrize("crowd", [20, 21, 1000])
def test_mistyped_email_is_paired_with_master_regardless_of_block_size(spark, crowd):
    format_email = "maria.da.silva.{}.dos.santos.neta@example.test".format
    masters = [
        (f"c{n}", format_email(f"{n % 1000:03}")) for n in range(500, 500 + crowd)
    ]
    mistyped = [format_email(typo) for typo in ("50x0", "5x0", "50")]
    sync = create_dataframe(
        spark,
        CUSTOMER_SYNC,
        [{"sync_id": n, "email": e} for n, e in enumerate(mistyped)],
    )
    actual = collect_row_counts(
        match_profiles(sync, create_dataframe(spark, CUSTOMERS, masters)),
        "sync_id",
        "master_id",
    )
    expected = {
        (sync_id, master_id)
        for (sync_id, sync_email), (master_id, master_email) in product(
            enumerate(mistyped), masters
        )
        if is_one_edit_apart(sync_email, master_email)
    }
    assert {(0, "c500"), (1, "c500"), (2, "c500")} <= expected <= actual.keys()
    assert len(actual) < 100


def test_long_emails_are_compared_without_truncation(spark):
    emails = ["ab" * 100_000 + middle + "c" * 100_000 for middle in ("", "x", "yz")]
    dimension = create_dataframe(
        spark, CUSTOMERS, [(str(len(email) % 10), email) for email in emails]
    )
    pairs = find_near_duplicate_emails(dimension)
    assert_rows_equal(pairs.select("customer_id_a", "customer_id_b"), [("0", "1")])


def test_matching_meets_recall_and_precision_thresholds(spark, large_dir):
    """Customer IDs are not model features, so they serve as ground truth."""
    matches = (
        probabilistic_profile_matching(spark, large_dir).filter("is_match").collect()
    )
    ground_truth_sql = "SELECT DISTINCT sync_id FROM customer_sync SEMI JOIN raw_customers USING (customer_id)"
    true_positives = sum(match.customer_id == match.master_id for match in matches)
    assert true_positives >= 0.95 * run_sql(large_dir, ground_truth_sql).num_rows

    clusters = run_sql(large_dir, build_spec_sql("identity_clusters")).to_pylist()
    cluster_ids = {row["customer_id"]: row["master_id"] for row in clusters}
    outcomes = Counter(
        cluster_ids.get(row.customer_id) == cluster_ids[row.master_id]
        for row in matches
    )
    assert outcomes[True] >= 0.95 * outcomes.total()


@pytest.mark.usefixtures("as_if_huge")
def test_matching_handles_edge_case_records(spark, awkward_dir):
    pairs = probabilistic_profile_matching(spark, awkward_dir)
    assert set(collect_row_counts(pairs, "sync_id", "master_id").values()) == {1}
    assert all(0 <= pair.match_probability <= 1 for pair in pairs.collect())
