"""Speculative byte-level BPE encoding with verification, and the matching decoder.

A token sequence is a word's BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's bytes returns the same pair (Berglund and van der Merwe, 2023). Greedy
longest-match proposes tokens for all words, all pairs are verified in one vectorized pass, and only
words with an incompatible pair fall back to sequential merging.
"""

import heapq
import json
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.ragged import (
    to_binary_array,
    to_python_list,
    flatten,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from forecourt.llm.tasks import Kernel, apply_kernel, sanitize_text
from forecourt.llm.tokenization import (
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    is_byte_level_bpe,
    read_tokenizer,
    get_token_bytes,
)

_NONE = -1


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    The ids match the tokenizers library: special token strings map to their ids, and no extra
    tokens are added. Null or empty text yields no ids, and word length is unlimited. Rows are
    encoded without a shuffle or deduplication. Other columns pass through, and empty input yields
    empty output.
    """
    tokenizer = _read_byte_level_tokenizer(tokenizer_path)

    def build_kernel() -> Kernel:
        encoder = SpeculativeEncoder(json.loads(tokenizer))
        return ChunkEncoder(encoder.encode, encoder.sizes)

    return docs.withColumn(
        "ids", apply_kernel(docs.sparkSession, build_kernel, sanitize_text(), "binary")
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``.

    Special tokens are kept as text, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    Null or empty ids yield an empty string. All rows and other columns pass through.
    """
    tokenizer = _read_byte_level_tokenizer(tokenizer_path)

    def build_kernel() -> Kernel:
        tokens = pa.array(
            [*get_token_bytes(json.loads(tokenizer)), b""], pa.large_binary()
        )

        def decode_batch(encoded: pa.Array) -> pa.Array:
            ids, offsets = flatten(encoded, TOKEN_ID_DTYPE)
            data, token_offsets = flatten(tokens.take(np.minimum(ids, len(tokens) - 1)))
            texts = to_python_list(to_binary_array(data, token_offsets[offsets]))
            return pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )

        return decode_batch

    return df.withColumn(
        "decoded", apply_kernel(df.sparkSession, build_kernel, df["ids"], "string")
    )


class MergeRules:
    """BPE merge rules, given as rows of (left, right, merged) ids in rank order."""

    def __init__(self, rules: np.ndarray, vocab_size: int):
        self._merged = rules[:, 2].tolist()
        self._rank_of = {
            tuple(pair): rank for rank, pair in enumerate(rules[:, :2].tolist())
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._rank_of], np.int64
        )
        self._ranks = np.array([*self._rank_of.values(), len(rules)])

        merged_ids, first_rule = np.unique(rules[:, 2], return_index=True)
        self._birth, self._left, self._right = np.full((3, vocab_size), _NONE)
        self._birth[merged_ids] = first_rule
        self._left[merged_ids], self._right[merged_ids] = rules[first_rule, :2].T

    def apply(self, ids: list[int]) -> list[int]:
        """Run exact BPE on one word's byte ids in O(n log n): lowest rank first, then leftmost.

        Each token is stored at the position of its first byte; all other positions become -1.
        """
        ranks, count = self._rank_of, len(ids)
        ids = [*ids, _NONE]
        next_pos = list(range(1, count + 2))
        prev_pos = list(range(-1, count))
        queue = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            right_pos = next_pos[pos]
            if ranks.get((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = self._merged[rank], _NONE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if (
                    left_pos >= 0
                    and (pair := (ids[left_pos], ids[next_pos[left_pos]])) in ranks
                ):
                    heapq.heappush(queue, (ranks[pair], left_pos))
        return ids[:count]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the bytes of each pair of ``stable`` tokens encode to that same pair."""
        return (self._rank(left, right) == len(self._merged)) & self._grow_apart(
            left, right
        )

    def stable(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return each token whose bytes encode back to it via the first rule that produces it."""
        merged_ids = np.flatnonzero(self._birth != _NONE)
        left = self._left[merged_ids]
        right = self._right[merged_ids]
        is_ordered = (
            np.maximum(self._birth[left], self._birth[right]) < self._birth[merged_ids]
        )
        is_valid = is_ordered & self._grow_apart(left, right)
        is_stable = np.zeros(len(self._birth), bool)
        is_stable[byte_ids] = True
        while (
            newly_stable := is_valid
            & is_stable[left]
            & is_stable[right]
            & ~is_stable[merged_ids]
        ).any():
            is_stable[merged_ids[newly_stable]] = True
        return np.flatnonzero(is_stable)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def _grow_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether adjacent tokens are both complete before any merge crosses their boundary.

        Merges are undone in reverse order. The more recently merged token is split, and the pair
        now at the boundary must have no rule that precedes the one just undone. For equal ranks,
        the leftmost merge applies first.
        """
        boundary_intact = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while (
            active := np.maximum(self._birth[left], self._birth[right]) != _NONE
        ).any():
            pending = pending[active]
            left = left[active]
            right = right[active]
            undo_left = self._birth[left] > self._birth[right]
            rank_limit = np.where(undo_left, self._birth[left], self._birth[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            boundary_intact[pending[self._rank(left, right) < rank_limit]] = False
        return boundary_intact


class SpeculativeEncoder:
    """Encodes texts using the vocabulary and merges of a parsed tokenizer file."""

    def __init__(self, config: dict):
        tokens = get_token_bytes(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in merges)
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeRules(np.array(rules, np.int64).reshape(-1, 3), len(tokens))
        self.sizes = np.array([len(token) for token in tokens])
        byte_ids = (vocab[char] for char in ByteLevel.alphabet())
        self._byte_ids = np.array(
            sorted(byte_ids, key=lambda token_id: tokens[token_id])
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        # Trie: the (node, byte) edge at position i of the index leads to node i; the root is -1.
        stable_vocab = {
            tokens[token_id]: token_id
            for token_id in self.merges.stable(self._byte_ids)
        }
        prefixes = {
            token[:end]: None
            for token in stable_vocab
            for end in range(1, len(token) + 1)
        }
        prefix_to_node = {
            prefix: node for node, prefix in enumerate([b"", *prefixes], start=-1)
        }
        self._edges = pd.Index(
            [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array(
            [stable_vocab.get(prefix, _NONE) for prefix in prefixes]
        )

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets, special_ids = self._split(texts)
        byte_to_word = offsets_to_row_indices(offsets)
        token_ids = self._speculate(data, offsets, byte_to_word, special_ids == _NONE)

        starts = np.flatnonzero(token_ids != _NONE)
        same_word = byte_to_word[starts[:-1]] == byte_to_word[starts[1:]]
        left = starts[:-1][same_word]
        right = starts[1:][same_word]
        failed_words = np.unique(
            byte_to_word[
                left[~self.merges.compatible(token_ids[left], token_ids[right])]
            ]
        )

        byte_ids = self._byte_ids[data]
        for start, end in zip(
            offsets[failed_words].tolist(), offsets[failed_words + 1].tolist()
        ):
            token_ids[start:end] = self.merges.apply(byte_ids[start:end].tolist())
        token_ids[offsets[:-1][special_ids != _NONE]] = special_ids[
            special_ids != _NONE
        ]
        return token_ids[token_ids != _NONE].astype(TOKEN_ID_DTYPE)

    def _split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's byte offset and its special token id, or -1 for ordinary words.

        Uses the library's pre-tokenizer so that both encoders treat the same characters as letters.
        """
        word_lengths, special_ids = [], {}
        for text in texts:
            for part in filter(None, self._special_pattern.split(text)):
                if part in self._special:
                    special_ids[len(word_lengths)] = self._special[part]
                    word_lengths.append(len(part.encode()))
                else:
                    word_lengths += [
                        len(word) for word, _ in self._splitter.pre_tokenize_str(part)
                    ]
        ids = np.full(len(word_lengths), _NONE)
        ids[list(special_ids)] = list(special_ids.values())
        return lengths_to_offsets(word_lengths), ids

    def _speculate(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        byte_to_word: np.ndarray,
        word_mask: np.ndarray,
    ) -> np.ndarray:
        """Tokenize selected words by greedy longest match, storing each id at its first byte."""
        word_ends = offsets[byte_to_word + 1]
        longest_match = np.empty(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(positions):
            nodes = self._edges.get_indexer(nodes * 256 + data[positions + depth])
            tokens = np.where(nodes >= 0, self._node_tokens[nodes], _NONE)
            longest_match[positions[tokens != _NONE]] = tokens[tokens != _NONE]
            depth += 1
            active = (nodes >= 0) & (positions + depth < word_ends[positions])
            positions = positions[active]
            nodes = nodes[active]

        token_ids = np.full(len(data), _NONE)
        positions = offsets[:-1][word_mask]
        while len(positions):
            token_ids[positions] = longest_match[positions]
            next_positions = positions + self.sizes[longest_match[positions]]
            positions = next_positions[next_positions < word_ends[positions]]
        return token_ids


def _read_byte_level_tokenizer(path: str | None) -> str:
    tokenizer = read_tokenizer(path)
    if not is_byte_level_bpe(json.loads(tokenizer)):
        raise ValueError(
            "Only a byte-level BPE tokenizer without normalisation is supported."
        )
    return tokenizer
