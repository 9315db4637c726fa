"""Tokenize text with a published tokenizer file, encoding each distinct word once.

Throughout this package, a token id sequence is a binary value of little-endian unsigned 32-bit
integers, which ``numpy.frombuffer(ids, "<u4")`` reads without copying.

The byte-level pre-tokenizer never merges a visible character with following whitespace, or a letter
with following punctuation. Text can therefore be split into *chunks* at these boundaries, and the
chunks encoded independently, without changing the token ids.
"""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.ragged import (
    to_binary_array,
    to_python_list,
    flatten,
    lengths_to_offsets,
)
from forecourt.llm.tasks import (
    Kernel,
    MemoizedKernel,
    iter_bounded_slices,
    split_into_segments,
    release_memory,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNKS_PER_CALL = 256


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE = _byte_mask(string.whitespace.encode())
_PUNCTUATION = _byte_mask(b".,;:!?")
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_VISIBLE = _byte_mask(range(0x21, 0x7F))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
_IN_UNICODE_SPACE = _byte_mask(_UNICODE_SPACE_BYTES)
_WHITESPACE_AFTER_VISIBLE = re.compile(
    rb"(?<=[!-~])\s|(?<=[^%b][\x80-\xff])\s" % _UNICODE_SPACE_BYTES
)
# UTF-8 lead byte of U+00C0 to U+00FF, which are all letters except for the two math symbols below.
_LATIN_LEAD_BYTE = 0xC3
_LATIN_MATH_SYMBOLS = _byte_mask("×÷".encode()[1::2])


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, by default the 50k byte-level BPE in ``$TOKENIZER_DIR``.

    The contents are shipped with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, as chunked encoding requires."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_stays_in_one_chunk, config["added_tokens"]))
    )


class ChunkEncoder:
    """A tokenization kernel that caches recent chunks and calls ``encode`` only on cache misses.

    ``encode`` returns the ids of all its texts in one array. ``token_sizes`` holds the byte length
    of each token, indexed by id.
    """

    def __init__(self, encode, token_sizes: np.ndarray):
        self._encode = encode
        self._sizes = token_sizes
        self._memo = MemoizedKernel(self._encode_chunks, pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        slices, offsets = split_into_segments(texts, _WHITESPACE_AFTER_VISIBLE)
        encoded = pa.chunked_array(map(self._encode_stretches, slices), pa.binary())
        ids, id_offsets = flatten(encoded.combine_chunks(), TOKEN_ID_DTYPE)
        return to_binary_array(ids, id_offsets[offsets])

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten(segments)
        candidates = np.flatnonzero((_WHITESPACE | _PUNCTUATION).take(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = _is_safe_split(data, candidates)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten(
            self._memo(to_binary_array(data, boundaries)), TOKEN_ID_DTYPE
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _encode_chunks(self, chunks: pa.Array) -> list[bytes]:
        """Encode chunks, concatenating them at safe split points to reduce tokenizer calls."""
        data, offsets = flatten(chunks)
        keep_boundary = np.ones(len(offsets), bool)
        keep_boundary[1:-1] = ~_is_safe_split(data, offsets[1:-1])
        keep_boundary[::_CHUNKS_PER_CALL] = True
        ids = self._encode(
            to_python_list(
                to_binary_array(data, offsets[keep_boundary]).cast(pa.string())
            )
        )
        return to_python_list(
            to_binary_array(
                ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
            )
        )


def build_library_encoder(tokenizer_json: str) -> Kernel:
    """Build a ``tokenizers``-backed kernel that does not add special tokens, truncate or pad."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    config = json.loads(tokenizer_json)
    if not is_byte_level_bpe(config):
        return lambda texts: pa.array(
            [
                np.array(ids, TOKEN_ID_DTYPE).tobytes()
                for ids in encode_batch(to_python_list(texts))
            ],
            pa.binary(),
        )
    token_sizes = np.array([len(token) for token in get_token_bytes(config)])
    return ChunkEncoder(
        lambda texts: np.fromiter(
            chain.from_iterable(encode_batch(texts)), TOKEN_ID_DTYPE
        ),
        token_sizes,
    )


def get_token_bytes(config: dict) -> list[bytes]:
    """Return the bytes for each id of a byte-level tokenizer, or empty bytes for an unused id."""
    # Printable Latin-1 characters map to their own byte; those from U+0100 on map to the rest.
    printable = {ord(char) for char in ByteLevel.alphabet()}
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - printable), start=256))
    tokens = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]


def encode_with_end_id(
    batches: Iterable[pa.RecordBatch], encode: Kernel, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each row's ``doc_id`` and encoded ``text`` with ``end_id`` appended. Runs in a task."""
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            encoded = to_python_list(encode(batch["text"][row_slice]))
            for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                yield doc_id, ids + end_bytes
            release_memory()


def _is_safe_split(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    current, prev, second_prev = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    after_visible = _VISIBLE.take(prev) | (
        (prev >= 0x80) & ~_IN_UNICODE_SPACE.take(second_prev)
    )
    after_letter = _ALPHANUMERIC.take(prev) | (
        (second_prev == _LATIN_LEAD_BYTE) & ~_LATIN_MATH_SYMBOLS.take(prev)
    )
    return (_WHITESPACE.take(current) & after_visible) | (
        _PUNCTUATION.take(current) & after_letter
    )


def _stays_in_one_chunk(added_token: dict) -> bool:
    if any(map(added_token.get, ("single_word", "lstrip", "rstrip"))):
        return False
    return not (_WHITESPACE | _PUNCTUATION)[list(added_token["content"].encode())].any()
