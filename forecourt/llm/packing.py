"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm is online and needs only the number of open context windows (bins) at each fill level.
It places each document to minimize the sum of squares of these counts. This keeps gaps of all sizes
available, so most later documents find an exact fit.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.tasks import cache_per_worker, sanitize_text
from forecourt.llm.tokenization import (
    TOKEN_ID_DTYPE,
    build_library_encoder,
    read_tokenizer,
    encode_with_end_id,
)

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice, beginning at ``start``, of a document with ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def cut(self, start: int, end: int) -> "Piece":
        """Return the token slice ``[start, end)``, with offsets relative to this piece."""
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


class SumOfSquaresPacker:
    """Tracks open windows by fill level. The ``counts`` histogram stays 0 for empty and full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the highest fill level at which adding ``length`` minimizes the sum of squares."""
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        delta[0] = 0
        delta[:-1] += 2 * target_counts[:-1] + 1
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window at the best level, and return the window if it is now full."""
        level = self.best_level(piece.length)
        window = self._windows[level].pop() if level else []
        self.counts[level] = len(self._windows[level])
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        return None

    def close(self, min_gap: int) -> Iterator[list[Piece]]:
        """Flush all open windows, splitting the emptiest to fill gaps of at least ``min_gap``."""
        pending = [
            (level, window)
            for level, windows in enumerate(self._windows)
            for window in windows
        ]
        self.counts[:] = 0
        self._windows = [[] for _ in range(self.capacity)]
        unplaced: list[Piece] = []
        while pending or unplaced:
            level, window = pending.pop() if pending else (0, [])
            gap = self.capacity - level if self.capacity - level >= min_gap else 0
            while gap and (unplaced or pending):
                unplaced = unplaced or pending.pop(0)[1]
                piece = unplaced.pop()
                if piece.length > gap:
                    unplaced.append(piece.cut(gap, piece.length))
                window.append(piece.cut(0, gap))
                gap -= window[-1].length
            yield window


def pack_stream(
    documents: Iterable[tuple[int | None, bytes]],
    capacity: int,
    max_open: int,
    min_gap: int,
) -> Iterator[list[Piece]]:
    """Pack a stream of (doc id, token ids), yielding each window as soon as it is complete."""
    packer = SumOfSquaresPacker(capacity)
    for doc_id, ids in documents:
        document = Piece(doc_id, len(ids) // TOKEN_ID_DTYPE.itemsize, 0, ids)
        for start in range(0, document.length, capacity):
            if window := packer.place(document.cut(start, start + capacity)):
                yield window
        if packer.counts.sum() > max_open:
            yield from packer.close(min_gap)
    yield from packer.close(min_gap)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 1024,
    *,
    tokenizer_path: str | None = None,
    max_open: int = 4096,
    min_gap: int = 16,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and pack the ids into sequences.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` and the document ``pieces`` in each sequence.
    ``ids`` is padded with ``end_id`` to ``capacity``, unless ``n_tokens`` is a power of two.

    A long document is split into full sequences and a remainder, which is packed like a short
    document. Each partition is packed independently, so there is no shuffle or key skew; sequence
    ids are unique but not consecutive. At the end of a partition, and whenever more than
    ``max_open`` windows are open, the emptiest windows are split to fill the others. Gaps smaller
    than ``min_gap`` are padded instead, since such short fragments are not useful. Set
    ``min_gap=capacity`` to disable this gap filling.

    Null or empty text is encoded as just ``end_id``. Rows with a null or duplicate ``doc_id`` are
    packed like any other. Other columns are ignored. Empty input yields no sequences.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(spark, lambda: build_library_encoder(tokenizer))
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    padding = np.full(capacity, end_id, TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_with_end_id(batches, get_encoder(), end_id)
        windows = pack_stream(documents, capacity, max_open, min_gap)
        indexed_windows = enumerate(
            windows, start=TaskContext.get().partitionId() << 32
        )
        while batch := list(islice(indexed_windows, 1 + _TOKENS_PER_BATCH // capacity)):
            rows = [
                _build_sequence_row(sequence_id, window, padding)
                for sequence_id, window in batch
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, in sequence order, with its source, position and token ids."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids")
    first_byte = col("offset") * TOKEN_ID_DTYPE.itemsize + 1
    return pieces.withColumn(
        "ids", substring("ids", first_byte, col("length") * TOKEN_ID_DTYPE.itemsize)
    )


def _build_sequence_row(sequence_id: int, window: list[Piece], padding: bytes) -> dict:
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    ids = b"".join(piece.ids for piece in window)
    if n_tokens.bit_count() != 1:
        ids += padding[len(ids) :]
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids,
        "pieces": pieces,
    }
