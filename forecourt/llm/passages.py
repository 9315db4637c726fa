"""Split texts into passages and extract character, word and repetition features."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.ragged import flatten, lengths_to_offsets, offsets_to_row_indices
from forecourt.llm.tasks import get_segment_size

PASSAGE_BYTES = 512

# Any ASCII byte not listed here is treated as a symbol (class 0).
_BYTE_CLASSES = (
    b" \t",
    b"\n\r",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    bytes(range(0x80, 0x100)),
)
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES, start=1):
    _BYTE_TO_CLASS[list(_members)] = _kind
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BLANK, _LINE_BREAK = _BYTE_TO_CLASS[list(b" \n")]

_MAX_WORD_LENGTH = 16
_WORD_BUCKET_BITS = 7
_PAIR_HASHES = np.random.RandomState(0).randint(1 << 32, size=1 << 16, dtype=np.uint32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2 + _MAX_WORD_LENGTH + (1 << _WORD_BUCKET_BITS) + 2**3 + 1
)


def extract_passage_features(
    texts: pa.Array, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the row offsets of each text.

    Each text is split completely into equal passages of at most ``PASSAGE_BYTES``; an empty text
    yields one all-zero row. The features are the square roots of the relative frequencies of byte
    class bigrams, word lengths, hashed words and word repetition patterns. The last feature
    measures the passage's length relative to ``PASSAGE_BYTES``.

    Passages are processed one segment at a time, which does not affect the features. ``transform``
    is applied to each segment's rows, and only its output is kept in memory and returned.
    """
    data, text_offsets = flatten(texts)
    sizes = np.diff(text_offsets)
    row_offsets = lengths_to_offsets(np.maximum(-(-sizes // PASSAGE_BYTES), 1))
    passage_to_text = offsets_to_row_indices(row_offsets)
    relative_offsets = (
        (np.arange(row_offsets[-1]) - row_offsets[passage_to_text])
        * sizes[passage_to_text]
        // np.diff(row_offsets)[passage_to_text]
    )
    passage_offsets = np.append(
        text_offsets[passage_to_text] + relative_offsets, len(data)
    )
    text_starts = text_offsets[:-1][sizes > 0]
    context = _SegmentContext()
    segment_starts = np.flatnonzero(
        np.diff(passage_offsets[:-1] // get_segment_size(), prepend=-1)
    )
    results = []
    for start, end in pairwise([*segment_starts, row_offsets[-1]]):
        buffer = data[: text_offsets[passage_to_text[end - 1] + 1]]
        bounds = passage_offsets[start : end + 1]
        text_ids = passage_to_text[start:end]
        results.append(
            transform(_features(buffer, text_starts, bounds, text_ids, context))
        )
    return (
        np.vstack(results or [transform(np.zeros((0, NUM_FEATURES), np.float32))]),
        row_offsets,
    )


class _SegmentContext:
    """State carried between segments: the last two words and the current text's word trigrams."""

    def __init__(self):
        self._words = self._texts = self._triples = np.zeros(0, np.uint64)

    def repetition(
        self, words: np.ndarray, passage_ids: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Return a 3-bit repetition mask for each word.

        From the lowest bit: the word equals the previous word, already occurred in its passage,
        or ends a trigram that already occurred in its text.
        """
        if not len(words):
            return np.zeros(0, np.int64)
        current = slice(len(self._words), None)
        words = np.append(self._words, words)
        text_ids = np.append(self._texts, text_ids.astype("u8"))
        lag1, lag2 = np.zeros((2, len(words)), np.uint64)
        lag1[1:] = words[:-1] * (text_ids[1:] == text_ids[:-1])
        lag2[2:] = words[:-2] * (text_ids[2:] == text_ids[:-2])
        trigrams = (
            ((text_ids << 32 | lag2) * _HASH_MULTIPLIER + lag1) * _HASH_MULTIPLIER
            + words
        )[current]

        trigram_seen = _is_duplicate(trigrams)
        if len(self._triples):
            same_text = text_ids[current] == self._texts[-1]
            positions = np.searchsorted(self._triples, trigrams[same_text])
            trigram_seen[same_text] |= (
                self._triples.take(positions, mode="clip") == trigrams[same_text]
            )
        prev_trigrams = (
            self._triples if text_ids[-1] in self._texts else self._triples[:0]
        )
        new_trigrams = np.sort(
            trigrams[~trigram_seen & (text_ids[current] == text_ids[-1])]
        )
        self._triples = np.insert(
            prev_trigrams, np.searchsorted(prev_trigrams, new_trigrams), new_trigrams
        )
        self._words, self._texts = words[-2:], text_ids[-2:]

        seen_in_passage = _is_duplicate(
            passage_ids.astype(np.uint64) << 32 | words[current]
        )
        return (words == lag1)[current] + 2 * seen_in_passage + 4 * trigram_seen


def _features(
    buffer: np.ndarray,
    text_starts: np.ndarray,
    passage_offsets: np.ndarray,
    passage_to_text: np.ndarray,
    context: _SegmentContext,
) -> np.ndarray:
    """Compute one segment's features. ``passage_offsets`` and ``text_starts`` index ``buffer``."""
    start = passage_offsets[0]
    end = passage_offsets[-1]
    data = buffer[start:end]
    byte_to_passage = offsets_to_row_indices(passage_offsets)

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=len(passage_to_text) * num_bins
        )
        counts = counts.reshape(-1, num_bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    if start:
        prev_bytes[:1] = buffer[start - 1]
    local_starts = (
        text_starts[slice(*np.searchsorted(text_starts, [start, end]))] - start
    )
    prev_bytes[local_starts] = next_bytes[local_starts - 1] = next_bytes[-1:] = ord(
        "\n"
    )
    classes = _BYTE_TO_CLASS[data]
    prev_classes = _BYTE_TO_CLASS[prev_bytes]
    in_word = _is_visible(classes)
    word_starts = np.flatnonzero(in_word & ~_is_visible(prev_classes))
    word_ends = np.flatnonzero(in_word & ~_is_visible(_BYTE_TO_CLASS[next_bytes]))
    # A word that spans segments is assigned entirely to the segment in which it starts.
    word_ends = word_ends[len(word_ends) - len(word_starts) :]
    prefix_sums = np.cumsum(_hash_byte_pairs(prev_bytes, data), dtype=np.uint32)
    word_hashes = (
        prefix_sums[word_ends]
        - prefix_sums[word_starts]
        + _PAIR_HASHES[data[word_starts]]
    )
    if len(word_hashes) and in_word[-1]:
        for suffix_hashes in _iter_word_suffix_hashes(buffer, end):
            word_hashes[-1:] += suffix_hashes.sum(dtype=np.uint32)
            word_ends[-1] += len(suffix_hashes)
    word_to_passage = byte_to_passage[word_starts]

    features = [
        compute_frequencies(
            byte_to_passage,
            prev_classes * _NUM_BYTE_CLASSES + classes,
            _NUM_BYTE_CLASSES**2,
        ),
        compute_frequencies(
            word_to_passage,
            np.minimum(word_ends - word_starts, _MAX_WORD_LENGTH - 1),
            _MAX_WORD_LENGTH,
        ),
        compute_frequencies(
            word_to_passage,
            word_hashes >> (32 - _WORD_BUCKET_BITS),
            1 << _WORD_BUCKET_BITS,
        ),
        compute_frequencies(
            word_to_passage,
            context.repetition(
                word_hashes, word_to_passage, passage_to_text[word_to_passage]
            ),
            2**3,
        ),
        np.diff(passage_offsets)[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32))


def _is_visible(classes: np.ndarray) -> np.ndarray:
    return (classes != _BLANK) & (classes != _LINE_BREAK)


def _hash_byte_pairs(prev_bytes: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _PAIR_HASHES[prev_bytes.astype(np.uint16) << 8 | data]


def _iter_word_suffix_hashes(data: np.ndarray, start: int) -> Iterator[np.ndarray]:
    """Yield the byte pair hashes from ``start`` up to the next whitespace, in chunks."""
    for offset in range(start, len(data), PASSAGE_BYTES):
        chunk = data[offset : offset + PASSAGE_BYTES]
        length = np.logical_and.accumulate(_is_visible(_BYTE_TO_CLASS[chunk])).sum()
        yield _hash_byte_pairs(data[offset - 1 : offset - 1 + length], chunk[:length])
        if length < len(chunk):
            return


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0
