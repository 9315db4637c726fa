"""Patched frame-of-reference coding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block of 256 values stores its minimum and each value's offset from it, bit-packed at the width
needed for a chosen percentile of the block. The few larger values keep their low bits in place and
are *patched* from an exception list. All numbers are little-endian::

    values, blocks, bytes per patch       3 x u32
    minimum of each block                 blocks x u32
    index: first word of each block       (blocks + 1) x u32; the deltas also give the bit widths
    index: first exception of each block  (blocks + 1) x u32
    packed words, lowest bits first       u32 each
    in-block position of each exception   u8 each
    high bits of each exception           1, 2 or 4 bytes each
"""

import math

import numpy as np

from forecourt.llm.ragged import lengths_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 256
_WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = 32
_WORDS_PER_BIT = BLOCK_SIZE // _WORD_BITS


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode values so that at least ``percentile`` percent of each block needs no patch."""
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(_WORD_DTYPE, copy=False).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]

    cutoff_index = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    widths = np.frexp(np.partition(blocks, cutoff_index, axis=1)[:, cutoff_index])[
        1
    ].astype(np.int64)
    masks = ((1 << widths) - 1).astype(_WORD_DTYPE)[:, None]
    patch_blocks, positions = np.divmod(np.flatnonzero(blocks > masks), BLOCK_SIZE)
    high_bits = blocks[patch_blocks, positions] >> widths[patch_blocks]
    patch_dtype = np.dtype(np.min_scalar_type(high_bits.max(initial=0))).newbyteorder(
        "<"
    )
    blocks &= masks

    word_starts = lengths_to_offsets(widths * _WORDS_PER_BIT)
    words = np.empty(word_starts[-1], _WORD_DTYPE)
    for width, block_indices, word_indices in _group_blocks_by_width(word_starts):
        words[word_indices] = _pack(blocks[block_indices], width).reshape(
            word_indices.shape
        )

    patch_starts = lengths_to_offsets(np.bincount(patch_blocks, minlength=len(blocks)))
    header = [len(values), len(blocks), patch_dtype.itemsize]
    index = np.concatenate([header, minima, word_starts, patch_starts]).astype(
        _WORD_DTYPE
    )
    return b"".join(
        [index, words, positions.astype(np.uint8), high_bits.astype(patch_dtype)]
    )


def decode(
    packed: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    cursor = 0

    def read_array(count: int, dtype: np.dtype | str = _WORD_DTYPE) -> np.ndarray:
        nonlocal cursor
        section = np.frombuffer(packed, dtype, count, cursor)
        cursor += section.nbytes
        return section

    count, block_count, patch_bytes = read_array(3).tolist()
    minima = read_array(block_count)
    word_starts, patch_starts = (
        read_array(block_count + 1).astype(np.int64) for _ in range(2)
    )
    words = read_array(word_starts[-1])
    positions, high_bits = read_array(patch_starts[-1], "u1"), read_array(
        patch_starts[-1], f"<u{patch_bytes}"
    )

    start, stop, _ = slice(start, stop).indices(count)
    start_block, end_block = start // BLOCK_SIZE, math.ceil(
        max(start, stop) / BLOCK_SIZE
    )
    word_starts, patch_starts = (
        word_starts[start_block : end_block + 1],
        patch_starts[start_block : end_block + 1],
    )
    blocks = np.zeros((end_block - start_block, BLOCK_SIZE), _WORD_DTYPE)
    for width, block_indices, word_indices in _group_blocks_by_width(word_starts):
        blocks[block_indices] = _unpack(words[word_indices], width).reshape(
            -1, BLOCK_SIZE
        )

    patch_blocks, patch_slice = offsets_to_row_indices(patch_starts), slice(
        patch_starts[0], patch_starts[-1]
    )
    widths = (np.diff(word_starts) // _WORDS_PER_BIT).astype(_WORD_DTYPE)
    blocks[patch_blocks, positions[patch_slice]] |= (
        high_bits[patch_slice].astype(_WORD_DTYPE) << widths[patch_blocks]
    )
    blocks += minima[start_block:end_block, None]
    return blocks.ravel()[
        start - start_block * BLOCK_SIZE : max(start, stop) - start_block * BLOCK_SIZE
    ]


def _group_blocks_by_width(word_starts: np.ndarray):
    """Yield (width, block indices, word indices per block) for each nonzero bit width."""
    widths = np.diff(word_starts) // _WORDS_PER_BIT
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        yield width, block_indices, word_starts[block_indices, None] + np.arange(
            width * _WORDS_PER_BIT
        )


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words, vectorized across groups."""
    lanes = np.ascontiguousarray(values.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), _WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, _WORD_BITS)
        words[word] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= lane >> (_WORD_BITS - shift)
    return words.T


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), _WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, _WORD_BITS)
        lane[:] = words[word] >> shift
        if shift + width > _WORD_BITS:
            lane |= words[word + 1] << (_WORD_BITS - shift)
    lanes &= (1 << width) - 1
    return lanes.T
