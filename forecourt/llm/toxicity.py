"""Toxicity scoring by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a
document is compressed with both; its *gain* is the number of bytes saved by the toxic dictionary.
A window is a single word, because abuse is typically a few words in otherwise ordinary text and
longer windows lose their gain in noise. Compression also rewards partial matches, so inflections
and compounds of known words show a gain too.

Gain thresholds are calibrated on held-out ordinary windows, and a logistic regression maps the
number of windows above each threshold to the probability that the text is toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from forecourt.llm.ragged import (
    to_binary_array,
    to_python_list,
    flatten,
    lengths_to_offsets,
)
from forecourt.llm.samples import SampleLimits, Sample, sample_by_table
from forecourt.llm.tasks import (
    WHITESPACE_PATTERN,
    Kernel,
    MemoizedKernel,
    apply_kernel,
    iter_bounded_slices,
    split_into_segments,
    release_memory,
    sanitize_text,
)

_SEPARATOR = b"  "
# Padding: zstandard leaves very short input uncompressed and skips matches in the last eight bytes.
_LEAD_IN = bytes(24) + _SEPARATOR
_LEAD_OUT = _SEPARATOR + bytes(range(1, 9))
_WORD_BYTES = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)

# A term (word or stem) indicates toxicity if it is _SIGN_RATIO times more frequent in toxic text
# and receives at least _SIGN_CREDIT credit, where each toxic document distributes one unit.
_STEM_LENGTHS = (4, 6)
_SIGN_RATIO = 10
_SIGN_CREDIT = 0.3
_WORD_RATIO = 3

_NUM_FOLDS = 3
# Quantiles of the gain on ordinary windows that set the lowest and highest thresholds.
_THRESHOLD_RANGE = (0.9, 0.99997)
_MAX_THRESHOLDS = 12
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: pa.Array) -> list[int]:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one."""
        compress_ordinary = _build_compressor(self.ordinary).compress
        compress_toxic = _build_compressor(self.toxic).compress
        padded = (_LEAD_IN + window + _LEAD_OUT for window in to_python_list(windows))
        return [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in padded
        ]


@dataclass(frozen=True)
class Windows:
    """The dictionary-encoded windows of ``count`` texts.

    For each window, ``texts`` holds the index of its text and ``places`` its index in ``distinct``.
    """

    count: int
    texts: np.ndarray
    places: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Lowercase the texts and split them on non-alphanumeric ASCII characters."""
        words, counts = [], [np.zeros(0, int)]
        for row_slice in iter_bounded_slices(texts):
            data, offsets = flatten(pc.utf8_lower(texts[row_slice]))
            normalized = to_binary_array(_WORD_BYTES[data], offsets).view(pa.string())
            word_lists = pc.ascii_split_whitespace(normalized)
            non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
            words.append(word_lists.values.filter(non_empty).view(pa.binary()))
            counts.append(
                np.diff(lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()])
            )
        encoded = (
            pa.chunked_array(words, pa.binary()).dictionary_encode().combine_chunks()
        )
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.concatenate(counts)
        )
        return cls(len(texts), text_ids, encoded.indices.to_numpy(), encoded.dictionary)

    def tally(self, gains: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Count each text's windows, in total and above each threshold."""
        above_lowest = gains > thresholds[0]
        text_ids, gains = self.texts[above_lowest], gains[above_lowest]
        groups = [
            self.texts,
            *(text_ids[gains > threshold] for threshold in thresholds),
        ]
        return np.column_stack(
            [np.bincount(group, minlength=self.count) for group in groups]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, ascending gain thresholds and logistic regression weights."""

    dictionaries: CompressionDictionaries
    thresholds: np.ndarray
    weights: np.ndarray

    def kernel(self) -> Kernel:
        """Build a kernel that scores texts. A text with no window above any threshold scores 0."""
        get_gains = MemoizedKernel(self.dictionaries.gains, pa.int32())

        def count_windows(segments: pa.Array) -> np.ndarray:
            windows = Windows.of(segments)
            gains = get_gains(windows.distinct).to_numpy()[windows.places]
            return windows.tally(gains, self.thresholds)

        def score_texts(texts: pa.Array) -> pa.Array:
            slices, offsets = split_into_segments(texts, WHITESPACE_PATTERN)
            features = _build_design_matrix(
                np.add.reduceat(np.vstack([*map(count_windows, slices)]), offsets[:-1])
            )
            return pa.array(
                _sigmoid((features * self.weights).sum(axis=1)) * (features[:, 2] > 0)
            )

        return score_texts


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    limits: SampleLimits = SampleLimits(),
    dictionary_bytes: int = 32_000,
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limits``, of the documents labelled 0 or 1 in ``labels``.

    Null labels are dropped. Unless both classes are present, every text scores 0.
    """
    return fit(sample_by_table(docs, labels, label_col, limits), dictionary_bytes)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, replacing any column of that name.

    The score depends only on the full ``text``, so equal texts get equal scores. Null and empty
    texts score 0. Duplicate rows and other columns, including nulls, pass through unchanged. Empty
    input gives an empty result.
    """
    return docs.withColumn(
        "score",
        apply_kernel(docs.sparkSession, model.kernel, sanitize_text(), "double"),
    )


def fit(sample: Sample, dictionary_bytes: int) -> ToxicityModel:
    """Calibrate on out-of-fold gains, then train the final dictionaries on all folds."""
    windows = Windows.of(pa.array(sample.texts, pa.string()))
    is_toxic = sample.labels == 1
    in_toxic_text = is_toxic[windows.texts]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            CompressionDictionaries(b"", b""), np.array([np.inf]), np.zeros(3)
        )

    release_memory()
    trainer = _DictionaryTrainer(windows, is_toxic, dictionary_bytes)
    release_memory()
    folds = np.arange(windows.count) % _NUM_FOLDS
    gains = np.zeros(len(windows.places), np.int32)
    for fold in range(_NUM_FOLDS):
        held_out = (folds == fold)[windows.texts]
        word_ids = np.flatnonzero(np.bincount(windows.places[held_out]))
        fold_gains = trainer.train(folds != fold).gains(windows.distinct.take(word_ids))
        gain_by_word = np.zeros(len(windows.distinct), np.int32)
        gain_by_word[word_ids] = fold_gains
        gains[held_out] = gain_by_word[windows.places[held_out]]

    min_threshold, max_threshold = np.quantile(
        gains[~in_toxic_text], _THRESHOLD_RANGE, method="higher"
    )
    thresholds = np.unique(
        np.linspace(min_threshold, max_threshold, _MAX_THRESHOLDS).round()
    )
    features = _build_design_matrix(windows.tally(gains, thresholds))
    weights = _fit_logistic_regression(
        features, is_toxic, sample.weights * windows.count
    )
    return ToxicityModel(trainer.train(folds >= 0), thresholds, weights)


class _DictionaryTrainer:
    """Selects the content of both dictionaries from the words of the labelled texts.

    zstandard's own trainer keeps frequent content, which is ordinary language even in toxic text,
    so the toxic dictionary is built from discriminative words instead. The most frequent words go
    last, where matches are cheapest to encode.
    """

    def __init__(self, windows: Windows, is_toxic: np.ndarray, size: int):
        self._vocabulary = windows.distinct
        self._is_toxic = is_toxic
        self._size = size
        pairs = windows.texts.astype(np.int64) << 32 | windows.places
        pairs.sort()
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        self._texts = (pairs >> 32).astype(np.int32)
        self._words = pairs.astype(np.int32)
        terminated_words = pc.binary_join_element_wise(
            windows.distinct.cast(pa.string()), " ", ""
        )
        stems = [
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in _STEM_LENGTHS
        ]
        term_ids = (
            pa.concat_arrays([terminated_words, *stems])
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._signs_of = term_ids.reshape(-1, len(terminated_words)).T

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Train both dictionaries on the texts selected by ``train_mask``."""
        toxic_mask, ordinary_mask = (
            (train_mask & (self._is_toxic == label))[self._texts] for label in (1, 0)
        )
        toxic_counts, ordinary_counts = (
            np.bincount(self._words[mask], minlength=len(self._vocabulary))
            for mask in (toxic_mask, ordinary_mask)
        )
        prior_odds = toxic_counts.sum() / max(ordinary_counts.sum(), 1)
        is_indicator = self._telling_signs(
            toxic_mask, toxic_counts, ordinary_counts, prior_odds
        )[self._signs_of]
        is_toxic_word = is_indicator.any(axis=1) & (
            toxic_counts >= _WORD_RATIO * prior_odds * ordinary_counts
        )
        return CompressionDictionaries(
            self._content(toxic_counts * is_toxic_word),
            self._content(ordinary_counts * ~is_toxic_word),
        )

    def _telling_signs(
        self,
        toxic_mask: np.ndarray,
        toxic_counts: np.ndarray,
        ordinary_counts: np.ndarray,
        prior_odds: float,
    ) -> np.ndarray:
        """Return a mask of the terms (words and stems) that indicate toxicity.

        Each toxic text splits one unit of credit among its overrepresented terms, in proportion to
        their current credit. Rare words in a heavily duplicated toxic text are overrepresented too,
        but have to share that credit.
        """
        terms_per_word, term_ids = self._signs_of.shape[1], self._signs_of.ravel()
        toxic_term_counts, ordinary_term_counts = (
            np.bincount(term_ids, np.repeat(counts, terms_per_word))
            for counts in (toxic_counts, ordinary_counts)
        )
        is_candidate = (toxic_term_counts >= 2) & (
            toxic_term_counts >= _SIGN_RATIO * prior_odds * (ordinary_term_counts + 0.5)
        )
        toxic_text_terms = self._signs_of[self._words[toxic_mask]]
        rows, columns = np.nonzero(is_candidate[toxic_text_terms])
        pairs = np.unique(
            self._texts[toxic_mask][rows].astype(np.int64) << 32
            | toxic_text_terms[rows, columns]
        )
        text_ids, term_ids = np.divmod(pairs, 1 << 32)
        credit = is_candidate.astype(float)
        for _ in range(2):
            weights = credit[term_ids]
            credit = np.bincount(
                term_ids,
                weights / np.bincount(text_ids, weights)[text_ids],
                len(credit),
            )
        return credit >= _SIGN_CREDIT

    def _content(self, counts: np.ndarray) -> bytes:
        ascending_ids = np.argsort(counts, kind="stable")[-self._size :]
        words = to_python_list(
            self._vocabulary.take(ascending_ids[counts[ascending_ids] > 0])
        )
        return _SEPARATOR.join([b"", *words, b""])[-self._size :]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=6,
        hash_log=14,
        chain_log=15,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_design_matrix(window_counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(window_counts)), np.log1p(window_counts)])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, clipping each step to unit norm."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - labels))
            + _RIDGE_PENALTY * coefficients
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(coefficients)), gradient
        )
        coefficients -= step / max(np.linalg.norm(step), 1)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
