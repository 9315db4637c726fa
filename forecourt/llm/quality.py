"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels are per document, but one bad passage can make a long text low quality. Each document is
therefore treated as a bag of passages: every passage is encoded, a gated attention layer learns
which ones determine the label, and the score comes from the attention-weighted mean encoding::

    h = tanh(x E + e)      a = softmax((tanh(h V) * sigmoid(h U)) w)      p = sigmoid((a h) c + b)
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.passages import NUM_FEATURES, extract_passage_features
from forecourt.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from forecourt.llm.samples import SampleLimits, Sample, sample_by_table
from forecourt.llm.tasks import apply_kernel, iter_bounded_slices, sanitize_text

_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_ADAM_BETAS = (0.9, 0.99)


class ForwardPass(NamedTuple):
    """Activations for a batch of bags. The first four fields are per passage, the rest per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, keyed by their symbols in the formula, and the mean feature vector."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray

    def forward(self, features: np.ndarray, bag_offsets: np.ndarray) -> ForwardPass:
        """Run a forward pass on passage features, grouped into documents by ``bag_offsets``."""
        return self.attend(self.encode(features), bag_offsets)

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Encode each passage. Scoring needs only the encoding, so features can be discarded."""
        return np.tanh((features - self.centre) @ self.weights["E"] + self.weights["e"])

    def attend(self, encoded: np.ndarray, bag_offsets: np.ndarray) -> ForwardPass:
        """Apply attention pooling to each document's encoded passages and score the result."""
        weights = self.weights
        bag_ids = offsets_to_row_indices(bag_offsets)
        bag_starts = bag_offsets[:-1]
        content = np.tanh(encoded @ weights["V"])
        gate = _sigmoid(encoded @ weights["U"])
        attn_logits = (content * gate) @ weights["w"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
        )
        attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = _sigmoid(pooled @ weights["c"] + weights["b"])
        return ForwardPass(encoded, content, gate, attention, pooled, score)

    def gradients(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Return the gradients of the mean cross-entropy loss over the bags, by weight name."""
        weights = self.weights
        bag_ids = offsets_to_row_indices(bag_offsets)
        encoded, content, gate, attention, pooled, score = self.forward(
            features, bag_offsets
        )
        grad_logit = (score - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["c"])[bag_ids]
        grad_attn_logits = attention * ((encoded - pooled[bag_ids]) * grad_pooled).sum(
            axis=1
        )
        grad_product = np.outer(grad_attn_logits, weights["w"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = grad_content @ weights["V"].T + grad_gate @ weights["U"].T
        grad_input = (attention[:, None] * grad_pooled + grad_via_attention) * (
            1 - encoded**2
        )
        return {
            "E": (features - self.centre).T @ grad_input,
            "e": grad_input.sum(axis=0),
            "V": encoded.T @ grad_content,
            "U": encoded.T @ grad_gate,
            "w": (content * gate).T @ grad_attn_logits,
            "c": pooled.T @ grad_logit,
            "b": grad_logit.sum(keepdims=True),
        }

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and per-passage attention weights."""
        encoded, bag_offsets = extract_passage_features(texts, self.encode)
        result = self.attend(encoded, bag_offsets)
        attention = pa.ListArray.from_arrays(
            bag_offsets, result.attention.astype(np.float32)
        )
        # Round off floating-point noise, which depends on a text's position in a matrix product.
        scores = result.score.round(9)
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    limits: SampleLimits = SampleLimits(),
    steps: int = 600,
) -> QualityModel:
    """Fit a model on a sample, capped by ``limits``, of the documents labelled 0 or 1.

    Null labels are ignored. If there are no labels, the model scores every text 0.5.
    """
    return fit(sample_by_table(docs, labels, label_col, limits), steps)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the per-passage weights.

    Existing columns with these names are replaced. The score depends only on the full ``text``, so
    identical texts get identical scores. A null text is scored as empty: one passage without
    features. Duplicate rows and other columns, including nulls, are preserved. Empty input
    returns no rows.
    """
    result_type = "struct<score: double, attention: array<float>>"
    result = apply_kernel(
        docs.sparkSession, lambda: model.assess, sanitize_text(), result_type
    )
    return docs.withColumns(
        {"score": result["score"], "attention": result["attention"]}
    )


def fit(sample: Sample, steps: int) -> QualityModel:
    """Train with Adam on mini-batches of whole documents, drawn using the sample weights."""
    rng = np.random.default_rng(0)
    weights = {
        "E": rng.normal(0, 0.2, (NUM_FEATURES, _ENCODING_DIM)),
        "e": np.zeros(_ENCODING_DIM),
        "V": rng.normal(0, _ENCODING_DIM**-0.5, (_ENCODING_DIM, _ATTENTION_DIM)),
        "U": rng.normal(0, _ENCODING_DIM**-0.5, (_ENCODING_DIM, _ATTENTION_DIM)),
        "w": np.zeros(_ATTENTION_DIM),
        "c": np.zeros(_ENCODING_DIM),
        "b": np.zeros(1),
    }
    if not sample.texts:
        return QualityModel(weights, np.zeros(NUM_FEATURES))

    texts, doc_features = pa.array(sample.texts), []
    for row_slice in iter_bounded_slices(texts):
        features, bag_offsets = extract_passage_features(texts[row_slice])
        doc_features += np.split(features, bag_offsets[1:-1])
    model = QualityModel(
        weights, sample.weights @ [bag.mean(axis=0) for bag in doc_features]
    )

    beta1, beta2 = _ADAM_BETAS
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    batches = rng.choice(len(doc_features), (steps, _BAGS_PER_STEP), p=sample.weights)
    for step, indices in enumerate(batches, start=1):
        batch = [doc_features[i] for i in indices]
        bag_offsets = lengths_to_offsets([len(bag) for bag in batch])
        bias_correction = (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
        for name, grad in model.gradients(
            np.vstack(batch), bag_offsets, sample.labels[indices]
        ).items():
            grad += _WEIGHT_DECAY * weights[name]
            first_moment[name] = beta1 * first_moment[name] + (1 - beta1) * grad
            second_moment[name] = beta2 * second_moment[name] + (1 - beta2) * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
