"""Test that anchors match the closed syncmer definition and locate shared passages."""

import random
import re
import struct

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from forecourt.llm import syncmers
from forecourt.llm.syncmers import Scheme, with_anchors
from tests.helpers import create_dataframe
from tests.llm.corpus import documents, build_edge_case_rows, prose

WORD_PATTERN = "[^ \t-\r\u0e00-\u0eff\u2e80-\u9fff]+|[\u0e00-\u0eff\u2e80-\u9fff]"


def compute_chained_hash(values):
    state = 42
    for value in values:
        state = xxh64_intdigest(struct.pack("<Q", value), state)
    return state


def compute_reference_anchors(text, pattern, k, s):
    token_hashes = [
        xxh64_intdigest(token.encode(), 42) for token in re.findall(pattern, text or "")
    ]
    smer_hashes = [
        compute_chained_hash(token_hashes[pos : pos + s]) ^ 1 << 63
        for pos in range(len(token_hashes) - s + 1)
    ]
    return [
        (pos, compute_chained_hash(token_hashes[pos : pos + k]) >> 32)
        for pos in range(len(token_hashes) - k + 1)
        if min(smer_hashes[pos : pos + k - s + 1])
        in (smer_hashes[pos], smer_hashes[pos + k - s])
    ]


def compare_text_pairs(spark, *pairs):
    df = create_dataframe(spark, "a string, b string", pairs)
    df = with_anchors(with_anchors(df, "a", "a"), "b", "b")
    anchor_cols = col("a"), col("b")
    return df.select(
        syncmers.jaccard_similarity(*anchor_cols),
        syncmers.find_shared_passages(*anchor_cols),
    ).collect()


@pytest.mark.parametrize(
    ("scheme", "pattern"),
    [
        (Scheme(), WORD_PATTERN),
        (Scheme(3, 1), WORD_PATTERN),
        (Scheme(12, 4, syncmers.CHARACTER_PATTERN), "(?s)."),
    ],
)
def test_anchors_match_reference_on_edge_case_rows(spark, scheme, pattern):
    rows = build_edge_case_rows() + [(seed, prose(seed, seed)) for seed in range(60)]
    result = with_anchors(documents(spark, rows), scheme=scheme).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = compute_reference_anchors(row.text, pattern, scheme.k, scheme.s)
        assert list(map(tuple, row.anchors)) == (expected or [(0, row.anchors[0].hash)])


def test_jaccard_similarity_reflects_text_overlap(spark):
    common, left_only, right_only = (prose(seed, 600) for seed in range(3))
    pairs = [
        (common, common),
        (None, ""),
        ("hi", "hi"),
        ("hi", "ho"),
        (left_only, right_only),
    ]
    *exact, partial = compare_text_pairs(
        spark, *pairs, (f"{common} {left_only}", f"{right_only} {common}")
    )
    assert [row[0] for row in exact] == [1, 1, 1, 0, 0]
    assert partial[0] == pytest.approx(1 / 3, abs=0.04)


def test_locates_reordered_passages(spark):
    first, second = prose(1, 80), prose(2, 50)
    left = " ".join([prose(3, 10), first, prose(4, 30), second])
    right = " ".join([second, prose(5, 200), first])
    ((_, passages),) = compare_text_pairs(spark, (left, right))
    assert len(passages) == 2
    for passage, (start, shift, length) in zip(
        passages, [(10, 240, 80), (120, -120, 50)]
    ):
        assert passage.right_start - passage.left_start == shift
        assert passage.left_start == pytest.approx(start, abs=2)
        assert passage.length == pytest.approx(length, abs=4)


@pytest.mark.parametrize(
    ("copies", "places"),
    [
        ((2, 1), [(10, 20), (80, 20)]),
        ((1, 2), [(10, 20), (10, 100)]),
        ((2, 2), [(10, 20), (80, 100)]),
    ],
)
def test_finds_every_occurrence_of_repeated_passage(spark, copies, places):
    left = " ".join(f"{prose(10 + i, 10)} {prose(1, 60)}" for i in range(copies[0]))
    right = " ".join(f"{prose(20 + i, 20)} {prose(1, 60)}" for i in range(copies[1]))
    ((_, passages),) = compare_text_pairs(spark, (left, right))
    assert len(passages) == len(places)
    for passage, (left_start, right_start) in zip(passages, places):
        assert passage.right_start - passage.left_start == right_start - left_start
        assert passage.left_start == pytest.approx(left_start, abs=2)
        assert passage.length == pytest.approx(60, abs=4)


def test_passages_are_maximal_matches_covering_all_shared_anchors(spark):
    rng = random.Random(0)
    lines = [prose(seed, 3 + 2 * seed) for seed in range(6)]
    pairs = [
        tuple(" ".join(rng.choices(lines, k=size)) for size in (9, 14))
        for _ in range(40)
    ]
    for pair, (_, passages) in zip(
        pairs, compare_text_pairs(spark, *pairs), strict=True
    ):
        left, right = (text.split() for text in pair)
        left_anchors, right_anchors = (
            dict(compute_reference_anchors(text, WORD_PATTERN, 5, 2)) for text in pair
        )
        assert len(set(passages)) == len(passages)
        for left_start, right_start, length, *_ in passages:
            assert (
                left[left_start : left_start + length]
                == right[right_start : right_start + length]
            )
            for pos in left_anchors.keys() - range(left_start, left_start + length - 4):
                start = min(pos, left_start)
                end = max(pos + 5, left_start + length)
                shift = right_start - left_start
                assert (
                    start + shift < 0
                    or left[start:end] != right[start + shift : end + shift]
                )
        for side, (anchors, other_anchors) in enumerate(
            [(left_anchors, right_anchors), (right_anchors, left_anchors)]
        ):
            covered = {
                passage[side] + offset
                for passage in passages
                for offset in range(passage.length - 4)
            }
            assert {
                pos
                for pos, digest in anchors.items()
                if digest in other_anchors.values()
            } <= covered


def test_highly_repetitive_text_yields_few_passages(spark):
    line = "many short words again "
    equal, halved = compare_text_pairs(
        spark, (line * 12_000, line * 12_000), (line * 12_000, line * 6_001)
    )
    assert [passage.length for passage in equal[1]] == pytest.approx([48_000], abs=4)
    assert sum(passage.length for passage in halved[1]) >= 47_996
    assert len(halved[1]) < 10


def generate_random_hex(seed, length):
    """Return a seeded random hex string for use as synthetic test data."""
    return random.Random(seed).randbytes(length // 2).hex()


def test_all_anchor_levels_match_reference(spark):
    rows = build_edge_case_rows() + [(seed, prose(seed, seed)) for seed in range(40)]
    for words in (0, 5, 15, 200):
        rows.append(
            (
                words,
                f"😀{generate_random_hex(1, 50)}\n{prose(1, words)} 語{generate_random_hex(2, 32)} {generate_random_hex(3, 30)}",
            )
        )
    for row in with_anchors(documents(spark, rows)).collect():
        text = row.text or ""
        words = list(re.finditer(WORD_PATTERN, text))
        long_word_positions = {
            pos
            for word in words
            if len(word[0]) >= 32
            for pos in range(*word.span())[:-7]
        }
        thresholds = [
            (2 - count / safe_length) * 2**32
            for count, safe_length in [(len(words), 14), (len(text), 22)]
        ]
        anchors_k8, anchors_k2 = (
            compute_reference_anchors(text, "(?s).", k, k // 2) for k in (8, 2)
        )
        levels = [
            compute_reference_anchors(text, WORD_PATTERN, 5, 2)
            or [(0, row.anchors[0].hash)],
            [
                (pos, digest)
                for pos, digest in anchors_k8
                if pos in long_word_positions or digest < thresholds[0]
            ],
            [(pos, digest) for pos, digest in anchors_k2 if digest < thresholds[1]],
        ]
        expected = [
            (*anchor, level)
            for level, anchors in enumerate(levels)
            for anchor in anchors
        ]
        assert list(map(tuple, row.anchors)) == expected


def test_short_and_unspaced_texts_stay_similar_after_single_character_edit(spark):
    texts = [
        generate_random_hex(1, 4000),
        "This.",
        *(prose(num_words, num_words) for num_words in range(2, 40)),
    ]
    # Inject a synthetic typo in the middle of each text.
    typo_pairs = [
        (text, f"{text[: len(text) // 2]}#{text[len(text) // 2 + 1 :]}")
        for text in texts
    ]
    unrelated, unspaced, *short = compare_text_pairs(
        spark, (generate_random_hex(1, 4000), generate_random_hex(2, 4000)), *typo_pairs
    )
    assert unrelated[0] == 0
    assert unspaced[0] > 0.98
    assert all(similarity > 0 and passages for similarity, passages in short)


def test_texts_of_varying_length_stay_similar_after_appending_word(spark):
    pairs = [(" ".join(prose(1, 40).split()[:count]),) * 2 for count in range(8, 40)]
    assert (
        min(
            row[0]
            for row in compare_text_pairs(spark, *((a, f"{b} more") for a, b in pairs))
        )
        > 0.6
    )


def test_passage_inside_long_word_uses_character_offsets(spark):
    common = generate_random_hex(1, 400)
    left = f"{prose(1, 50)} {generate_random_hex(2, 60)}{common}"
    right = f"{generate_random_hex(3, 40)} {common}! {prose(2, 90)}"
    ((_, (passage,)),) = compare_text_pairs(spark, (left, right))
    assert passage.level == 1
    assert passage.right_start - passage.left_start == right.index(common) - left.index(
        common
    )
    assert passage.left_start == pytest.approx(left.index(common), abs=3)
    assert passage.length == pytest.approx(400, abs=6)


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark, capsys):
    assert with_anchors(documents(spark, [])).collect() == []
    with_anchors(spark.range(3).selectExpr("string(id) AS text")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
