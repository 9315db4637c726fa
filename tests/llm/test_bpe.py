"""Test that both encoders match the tokenizers library on full texts and decode losslessly."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from forecourt.llm import bpe, tasks
from forecourt.llm.tokenization import (
    ChunkEncoder,
    build_library_encoder,
    read_tokenizer,
)
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, build_edge_case_rows

FRAGMENTS = [*" \n\t\r.,!'1aé×à\u00a0\u2009\u1680\u205f\u3000"]
FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def speculative():
    return bpe.SpeculativeEncoder(json.loads(read_tokenizer()))


@pytest.fixture(scope="module")
def kernels(speculative):
    return [
        ChunkEncoder(speculative.encode, speculative.sizes),
        build_library_encoder(read_tokenizer()),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_chunking_preserves_token_ids(kernels, ids_of, texts):
    for kernel in kernels:
        assert kernel(pa.array(texts)).to_pylist() == [ids_of(text) for text in texts]


def test_cache_eviction_preserves_token_ids(kernels, ids_of, monkeypatch):
    monkeypatch.setattr(tasks, "MEMO_BYTES", 0)
    for text in EDGE_CASE_TEXTS[1:11]:
        assert kernels[1](pa.array([text])).to_pylist() == [ids_of(text)]


def test_pair_is_compatible_iff_retokenization_preserves_it(speculative, tokenizer):
    pairs = np.random.default_rng(0).integers(0, 3000, (5000, 2))
    words = ("".join(map(tokenizer.id_to_token, pair)) for pair in pairs)
    retokenized = [
        [token.id for token in tokenizer.model.tokenize(word)] for word in words
    ]
    expected = [ids == pair for ids, pair in zip(retokenized, pairs.tolist())]
    assert speculative.merges.compatible(*pairs.T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_only_words_that_fail_verification_are_merged(speculative, ids_of, monkeypatch):
    calls = []
    original_apply = speculative.merges.apply
    monkeypatch.setattr(
        speculative.merges,
        "apply",
        lambda ids: calls.append(ids) or original_apply(ids),
    )
    text = "the quick brown fox theaornd"
    assert speculative.encode([text]).tobytes() == ids_of(text)
    assert [len(word) for word in calls] == [len(" theaornd")]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if len(merged_token := "".join(pair)) <= 6 and merged_token not in tokens:
            merges.append(pair)
            tokens.append(merged_token)
    vocab = {token: token_id for token_id, token in enumerate(alphabet + tokens[2:])}
    reference_tokenizer = Tokenizer(models.BPE(vocab, merges))
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    text = "".join(rng.choices("aaaabbb ", k=3000))
    encoder = bpe.SpeculativeEncoder(json.loads(reference_tokenizer.to_str()))
    assert encoder.encode([text]).tolist() == reference_tokenizer.encode(text).ids


def test_edge_case_rows_round_trip(spark, ids_of):
    result = bpe.decode(bpe.encode(documents(spark, build_edge_case_rows())))
    expected = [
        (doc_id, ids_of(text), text or "", "score")
        for doc_id, text in build_edge_case_rows()
    ]
    assert_rows_equal(result.select("doc_id", "ids", "decoded", "score"), expected)


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    sequences = [
        [],
        [50256, 99_999, 13],
        *np.random.default_rng(0).integers(0, 400, (50, 9)).tolist(),
    ]
    rows = [(None,), *((np.array(ids, "<u4").tobytes(),) for ids in sequences)]
    expected = [
        ("",),
        *((tokenizer.decode(ids, skip_special_tokens=False),) for ids in sequences),
    ]
    assert_rows_equal(
        bpe.decode(create_dataframe(spark, "ids binary", rows)).select("decoded"),
        expected,
    )


def test_empty_input(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_non_byte_level_tokenizer_skips_chunking(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = Tokenizer.from_file(path).encode("Some  Words.", add_special_tokens=False).ids
    encoded = build_library_encoder(read_tokenizer(path))(pa.array(["Some  Words."]))
    assert np.frombuffer(encoded[0].as_py(), "<u4").tolist() == ids
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), path)
