"""Test that long texts are processed in full with bounded memory. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import language, passages, quality, simhash, tasks, toxicity
from forecourt.llm.samples import Sample
from forecourt.llm.tokenization import build_library_encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TEXTS = [
    *(text[:3000] for text in EDGE_CASE_TEXTS if text is not None),
    prose(1, 300) + " snarflug grobwitch",
    "one" + " " * 200 + "two",
    "one" + " " * 200 + "two" + "\n" * 200 + "three",
    "é\u00a0 \u2003 ü\u3000\n\n日本 " * 40,
]


@pytest.fixture(scope="module")
def kernels():
    texts = [prose(seed, 60) + " snarflug grobwitch" * (seed % 2) for seed in range(60)]
    sample = Sample(texts, np.arange(60) % 2, np.full(60, 1 / 60))
    language_model = language.fit(sample, 50, 0.002, 0.6)
    return {
        "quality": quality.fit(sample, 5).assess,
        "toxicity": toxicity.fit(sample, 32_000).kernel(),
        "language": lambda texts: pa.array(
            [language_model.predict(text.as_py())[1] for text in texts]
        ),
        "simhash": lambda texts: pa.array(
            [simhash.simhash(text.as_buffer().to_pybytes(), 3) for text in texts]
        ),
        "tokens": build_library_encoder(read_tokenizer()),
    }


@pytest.mark.parametrize(
    "name", ["quality", "toxicity", "language", "simhash", "tokens"]
)
def test_peak_memory_is_bounded_relative_to_text_size(kernels, monkeypatch, name):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1 << 15)
    texts = pa.array([(prose(0, 2000) + " ") * 400])
    tracemalloc.start()
    try:
        kernels[name](texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * texts.nbytes


@pytest.mark.parametrize("name", ["quality", "toxicity", "simhash", "tokens"])
@pytest.mark.parametrize("slice_bytes", [4, 14, 100])
def test_slicing_preserves_results(kernels, monkeypatch, name, slice_bytes):
    expected = kernels[name](pa.array(TEXTS))
    monkeypatch.setattr(tasks, "SLICE_BYTES", slice_bytes)
    assert kernels[name](pa.array(TEXTS)) == expected


@pytest.mark.parametrize("slice_bytes", [4, 14, 100])
def test_slicing_preserves_subwords(monkeypatch, slice_bytes):
    expected = [sorted(language.hash_subwords(text)) for text in TEXTS]
    monkeypatch.setattr(tasks, "SLICE_BYTES", slice_bytes)
    assert [sorted(language.hash_subwords(text)) for text in TEXTS] == expected


@pytest.mark.parametrize("slice_bytes", [4, 3000, 10_000])
def test_slicing_preserves_repetition_and_word_features(monkeypatch, slice_bytes):
    long_text = " ".join(
        [prose(1, 200), prose(2, 3000), " " * 2000, "ab" * 4000, prose(1, 200)]
    )
    texts = pa.array([*TEXTS, long_text, "", long_text, "x" * 1024, "y", ""])
    expected = passages.extract_passage_features(texts)
    monkeypatch.setattr(tasks, "SLICE_BYTES", slice_bytes)
    assert all(map(np.array_equal, passages.extract_passage_features(texts), expected))


def test_slicing_preserves_language_confidence(kernels, monkeypatch):
    expected = kernels["language"](pa.array(TEXTS)).to_pylist()
    monkeypatch.setattr(tasks, "SLICE_BYTES", 100)
    assert kernels["language"](pa.array(TEXTS)).to_pylist() == pytest.approx(
        expected, abs=1e-5
    )


def test_attention_is_normalized_across_slices(kernels, monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4096)
    results = kernels["quality"](pa.array(["", "x" * 512 * 40, "short"])).to_pylist()
    assert [len(row["attention"]) for row in results] == [1, 40, 1]
    assert [sum(row["attention"]) for row in results] == pytest.approx([1, 1, 1])
