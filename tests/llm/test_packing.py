"""Test that packing follows the sum-of-squares heuristic, preserves tokens and limits padding."""

import random
from collections import Counter, defaultdict

import pytest

from forecourt.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    pack_stream,
    explode_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, build_edge_case_rows, prose


def test_every_placement_minimises_the_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(20), Counter()

    def simulate_placement(level, length):
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < 20}
        )

    for length in rng.choices(range(1, 21), k=2000):
        candidates = [level for level in {0, *level_counts} if level + length <= 20]
        costs = {
            level: sum(n * n for n in simulate_placement(level, length).values())
            for level in candidates
        }
        best_level = min(candidates, key=lambda level: (costs[level], -level))
        assert packer.best_level(length) == best_level
        packer.place(Piece(0, length, 0, bytes(4 * length)))
        level_counts = simulate_placement(best_level, length)


@pytest.mark.parametrize("lengths", [range(1, 3000), [600], [1, 1024]])
def test_padding_is_low_even_if_no_two_documents_fit_together(lengths):
    doc_lengths = random.Random(0).choices(lengths, k=3000)
    stream = ((doc_id, bytes(4 * length)) for doc_id, length in enumerate(doc_lengths))
    token_counts = [
        sum(piece.length for piece in sequence)
        for sequence in pack_stream(stream, 1024, 500, 16)
    ]
    assert sum(token_counts) == sum(doc_lengths)
    assert 0 < min(token_counts) <= max(token_counts) <= 1024
    assert sum(token_counts) > 0.995 * 1024 * len(token_counts)


def test_heuristic_packs_efficiently_without_splitting_documents():
    doc_lengths = random.Random(0).choices(range(1, 60), k=5000)
    stream = ((doc_id, bytes(4 * length)) for doc_id, length in enumerate(doc_lengths))
    sequences = list(pack_stream(stream, 100, 4096, min_gap=100))
    assert sum(map(len, sequences)) == len(doc_lengths)
    assert sum(doc_lengths) > 0.99 * 100 * len(sequences)


def test_pieces_reconstruct_documents_and_are_contiguous_in_sequences(spark, ids_of):
    texts = EDGE_CASE_TEXTS + [prose(seed, seed) for seed in range(120)]
    pieces = explode_pieces(
        pack_documents(documents(spark, enumerate(texts)), 0, 64)
    ).collect()
    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: ids_of(text, 0) for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert 4 * piece.doc_tokens == len(reconstructed[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64


def test_packs_rows_with_null_or_duplicate_ids(spark, ids_of):
    expected, actual = Counter(), Counter()
    for doc_id, text in build_edge_case_rows():
        expected[doc_id] += len(ids_of(text, 0)) // 4
    for piece in explode_pieces(
        pack_documents(documents(spark, build_edge_case_rows()), 0)
    ).collect():
        actual[piece.doc_id] += piece.length
    assert actual == expected


@pytest.mark.parametrize(
    ("text", "tokens", "stored"), [("a b c", 4, 4), ("a b", 3, 16)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, tokens, stored):
    (sequence,) = pack_documents(documents(spark, [(1, text)]), 0, 16).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (tokens, 4 * stored)


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), 0).collect() == []
