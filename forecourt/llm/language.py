"""Language identification with a linear softmax classifier on averaged hashed subword embeddings.

The model follows Joulin et al. (2017). Its confidence is calibrated on held-out texts with a
length-dependent temperature, because an average over few subwords is noisy.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.llm.ragged import to_python_list
from forecourt.llm.samples import SampleLimits, Sample, sample_by_column
from forecourt.llm.tasks import apply_kernel, get_segment_size, sanitize_text

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SUBWORDS_PER_BATCH = 1 << 15
_SPACE = ord(" ")

# Training and calibration excerpt lengths are drawn log-uniformly from this range.
_EXCERPT_CHARACTERS = (8, 512)
_CALIBRATION_EXCERPTS = 4000
_CALIBRATION_STRIDE = 5
_LEARNING_RATE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. For n subwords, scales logits by ``sharpness * n / (n + damping)``."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    threshold: float = 1.0

    def logits(self, segments: Iterable[np.ndarray]) -> tuple[np.ndarray, int]:
        """Return the logits of the mean embedding across all segments, and the subword count."""
        total, count = np.zeros(_EMBEDDING_DIM), 0
        for buckets in segments:
            count += len(buckets)
            for start in range(0, len(buckets), _SUBWORDS_PER_BATCH):
                vectors = self.embeddings.take(
                    buckets[start : start + _SUBWORDS_PER_BATCH], axis=0
                )
                total += np.ones(len(vectors), np.float32) @ vectors
        return total / count @ self.output, count

    def predict(self, text: str) -> tuple[str, float]:
        """Return the full text's most likely language and its probability; ties break by name."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        logits, count = self.logits(_iter_segment_subwords(text))
        probs = _softmax(self.sharpness * count / (count + self.damping) * logits)
        return self.languages[probs.argmax()], float(probs.max())


def train(
    docs: DataFrame,
    label_col: str = "lang",
    *,
    limits: SampleLimits = SampleLimits(),
    steps: int = 20_000,
    false_rejection_rate: float = 0.002,
    max_threshold: float = 0.6,
) -> LanguageModel:
    """Fit a model on a sample, capped by ``limits``, of labelled rows whose text has a letter.

    A fifth of the sample is held out for calibration. The rejection threshold is the
    ``false_rejection_rate`` quantile of the held-out confidence scores, capped at
    ``max_threshold``. A target error rate is not used because mixed-language and mislabelled texts
    make it unattainable.
    """
    docs_with_letters = docs.filter(sanitize_text().rlike(r"\p{L}"))
    return fit(
        sample_by_column(docs_with_letters, label_col, limits),
        steps,
        false_rejection_rate,
        max_threshold,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``rejected`` columns.

    Predictions use the full ``text`` and nothing else, so identical texts get identical results.
    Rejected texts keep their top prediction. Null texts, texts without letters, and all texts if
    the model had no training data, are labelled ``und`` with score 0 and rejected.
    Duplicate rows and other columns, including nulls, pass through. Empty input yields empty output.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        arrow_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [model.predict(text) for text in to_python_list(texts)], arrow_type
        )

    return_type = "struct<lang_pred: string, score: double>"
    prediction = apply_kernel(
        docs.sparkSession, lambda: predict_batch, sanitize_text(), return_type
    )
    scored_docs = docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )
    return scored_docs.withColumn("rejected", col("score") < model.threshold)


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash buckets of each word's character 2- to 4-grams, including boundary spaces."""
    return np.concatenate(list(_iter_segment_subwords(text)))


def fit(
    sample: Sample, steps: int, false_rejection_rate: float, max_threshold: float
) -> LanguageModel:
    """Train a model by stochastic gradient descent, one excerpt per step, then calibrate it."""
    rng = np.random.default_rng(0)
    languages, targets = np.unique(sample.labels, return_inverse=True)
    examples = [
        pair for pair in zip(sample.texts, targets.tolist()) if _has_letter(pair[0])
    ]
    # Initialize embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output = rng.normal(0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(languages)))
    if not examples:
        return LanguageModel([], embeddings[:0], output)
    model = LanguageModel([str(language) for language in languages], embeddings, output)

    train_set, holdout_set = _split(examples)
    for step, (buckets, target) in enumerate(_sample_excerpts(train_set, steps, rng)):
        lr = _LEARNING_RATE * (1 - step / steps)
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        weights = (counts / len(buckets)).astype(np.float32)
        vectors = embeddings[unique_buckets]
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[target] -= 1
        embeddings[unique_buckets] = vectors - np.outer(
            weights, (lr * output @ error).astype(np.float32)
        )
        output -= lr / _EXCERPT_CHARACTERS[1] * np.outer(hidden, error)

    holdout_set = holdout_set or train_set
    model = _calibrate_temperature(
        model, list(_sample_excerpts(holdout_set, _CALIBRATION_EXCERPTS, rng))
    )
    threshold = np.quantile(
        [model.predict(text)[1] for text, _ in holdout_set], false_rejection_rate
    )
    return replace(model, threshold=min(float(threshold), max_threshold))


def _iter_segment_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the buckets of subwords starting in each segment, reading ahead to complete them."""
    padded = f" {text.lower()} "
    size = get_segment_size()
    for start in range(0, len(padded) - 1, size):
        segment = padded[start : start + size + _MAX_SUBWORD_LENGTH - 1]
        codes = np.frombuffer(segment.encode("utf-32-le"), "<u4")
        in_word = ((codes >= ord("a")) & (codes <= ord("z"))) | (codes >= ord("ª"))
        codes = np.where(in_word, codes, np.uint32(_SPACE))
        hashes = (codes[:-1] * _HASH_MULTIPLIER + codes[1:]) * _HASH_MULTIPLIER
        ngram_hashes = [hashes[:size][(in_word[:-1] | in_word[1:])[:size]]]
        same_word = in_word[1:]
        for offset in range(2, _MAX_SUBWORD_LENGTH):
            hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
            same_word = same_word[:-1] & in_word[offset - 1 : -1]
            ngram_hashes.append(hashes[:size][same_word[:size]])
        yield np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _split(examples: list[tuple[str, int]]) -> tuple[list, list]:
    """Hold out every fifth text per language, so that every language is in the training set."""
    train_set, holdout_set, counts = [], [], {}
    for text, target in examples:
        counts[target] = counts.get(target, 0) + 1
        (train_set if counts[target] % _CALIBRATION_STRIDE else holdout_set).append(
            (text, target)
        )
    return train_set, holdout_set


def _sample_excerpts(
    examples: list[tuple[str, int]], count: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, int]]:
    sizes = (
        np.exp(rng.uniform(*np.log(_EXCERPT_CHARACTERS), count)).astype(int).tolist()
    )
    indices = rng.integers(len(examples), size=count)
    for index, size, start_fraction in zip(indices, sizes, rng.random(count)):
        text, target = examples[index]
        start = int(start_fraction * max(len(text) - size + 1, 0))
        if len(buckets := hash_subwords(text[start : start + size])):
            yield buckets, target


def _calibrate_temperature(model: LanguageModel, excerpts: list) -> LanguageModel:
    """Grid-search the logit scaling that minimizes negative log-likelihood on the excerpts."""
    if not excerpts:
        return model
    logits = np.array([model.logits([buckets])[0] for buckets, _ in excerpts])
    sizes = np.array([[len(buckets)] for buckets, _ in excerpts])
    targets = np.array([target for _, target in excerpts])

    def loss(params: tuple[float, float]) -> float:
        sharpness, damping = params
        probs = _softmax(sharpness * sizes / (sizes + damping) * logits)
        return -np.log(probs[np.arange(len(targets)), targets] + 1e-9).sum()

    sharpness, damping = min(
        product(np.geomspace(0.25, 8, 16), (0, 8, 16, 32, 64, 128)), key=loss
    )
    return replace(model, sharpness=float(sharpness), damping=damping)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
