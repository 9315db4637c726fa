"""Store a corpus as a single token id stream in seekable binary files for training jobs.

``shards/`` holds the files, whose names sort in stream order. A *part* is the sequence of files
written by one task; the Parquet table ``parts/`` records each part's start offset in the stream.
It is written last, so its presence marks the output as complete. The file layout is::

    "PFORTOK1"
    part, offset in part, token count, document count       4 x big-endian i64
    per document: id, non-null flag, token count            little-endian i64, u8, u32
    token ids, in patched frame-of-reference blocks         see ``pfor``
    a line feed
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    count,
    spark_partition_id,
    substring,
    xxhash64,
)

from forecourt.llm.pfor import decode, encode
from forecourt.llm.ragged import to_binary_array, lengths_to_offsets
from forecourt.llm.tasks import cache_per_worker, sanitize_text
from forecourt.llm.tokenization import (
    TOKEN_ID_DTYPE,
    build_library_encoder,
    read_tokenizer,
    encode_with_end_id,
)
from forecourt.sources import files

_MAGIC = b"PFORTOK1"
_HEADER_FORMAT = ">8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_HEADER_FIELDS = ("magic", "part", "first", "tokens", "documents")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])
_PARTS_SCHEMA = (
    "part bigint, start bigint, tokens bigint, documents bigint, files bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    *,
    tokenizer_path: str | None = None,
    percentile: float = 90,
    file_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    A null or empty text is stored as just the end id. Null ids sort first; rows with duplicate ids
    are all kept, ordered by text hash. Other columns are ignored, and empty input produces a
    readable folder with no documents. Files roll over once they reach ``file_tokens``, but a
    document is never split, regardless of length. ``folder`` must not already contain token files.

    The texts are shuffled once, by range partitioning. Writes use Spark's commit protocol, so task
    retries leave no extra files and any file system that Spark can write to is supported.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(spark, lambda: build_library_encoder(tokenizer))

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for documents in _group_into_files(
            encode_with_end_id(batches, get_encoder(), end_id), file_tokens
        ):
            yield pa.record_batch(
                {
                    "content": [
                        _serialize_token_file(
                            documents, partition_id, token_offset, percentile
                        )
                    ]
                }
            )
            token_offset += (
                sum(len(ids) for _, ids in documents) // TOKEN_ID_DTYPE.itemsize
            )

    # Include the source partition in the range key so that heavily duplicated rows are split up too.
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
        .withColumns({"tie": xxhash64("text"), "source": spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "source")
        .sortWithinPartitions("doc_id", "tie")
    )
    # The text writer outputs each value's bytes unchanged, followed by a line feed.
    writer = (
        sorted_docs.mapInArrow(serialize_partition, "content binary")
        .selectExpr("string(content)")
        .write
    )
    writer.options(maxRecordsPerFile=1, compression="none").text(
        files.join(folder, "shards")
    )
    _compute_part_offsets(_read_shards(spark, folder)).write.parquet(
        files.join(folder, "parts")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, part_start in zip(
                batch["content"], batch["start"].to_pylist()
            ):
                token_offset, documents, blocks = parse_token_file(content.as_buffer())
                offsets = lengths_to_offsets(documents["tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": part_start + token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(decode(blocks), offsets),
                    }
                )

    # Small enough to broadcast: one row per write task.
    parts = broadcast(
        spark.read.schema(_PARTS_SCHEMA).parquet(files.join(folder, "parts"))
    )
    shards = _read_shards(spark, folder).withColumn("part", _parse_header_field("part"))
    shards_with_offsets = shards.join(parts, "part", "left").select("content", "start")
    return shards_with_offsets.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def parse_token_file(content: bytes | pa.Buffer) -> tuple[int, np.ndarray, memoryview]:
    """Return a file's token offset within its part, its document table and its packed blocks.

    Does not require Spark. With a memory-mapped file, ``pfor.decode`` reads only the requested range.
    """
    magic, _, token_offset, _, doc_count = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("This is not a token file.")
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, doc_count, _HEADER_BYTES)
    return (
        token_offset,
        documents,
        memoryview(content)[_HEADER_BYTES + documents.nbytes :],
    )


def _group_into_files(
    documents: Iterable[tuple], file_tokens: int
) -> Iterator[list[tuple]]:
    group, token_count = [], 0
    for doc_id, ids in documents:
        group.append((doc_id, ids))
        token_count += len(ids) // TOKEN_ID_DTYPE.itemsize
        if token_count >= file_tokens:
            yield group
            group, token_count = [], 0
    if group:
        yield group


def _serialize_token_file(
    documents: list[tuple], partition_id: int, token_offset: int, percentile: float
) -> bytes:
    doc_table = [
        (doc_id or 0, doc_id is not None, len(ids) // TOKEN_ID_DTYPE.itemsize)
        for doc_id, ids in documents
    ]
    token_ids = np.frombuffer(b"".join(ids for _, ids in documents), TOKEN_ID_DTYPE)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        partition_id,
        token_offset,
        len(token_ids),
        len(documents),
    )
    return (
        header
        + np.array(doc_table, _DOCUMENT_DTYPE).tobytes()
        + encode(token_ids, percentile)
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(files.join(folder, "shards"))
        .filter("length > 0")
    )


def _parse_header_field(name: str) -> Column:
    field = substring("content", 1 + 8 * _HEADER_FIELDS.index(name), 8)
    return conv(F.hex(field), 16, 10).try_cast("long").alias(name)


def _compute_part_offsets(shards: DataFrame) -> DataFrame:
    """Compute part offsets from committed files. The global window has one row per write task."""
    headers = shards.select(*map(_parse_header_field, ("part", "tokens", "documents")))
    parts = headers.groupBy("part").agg(
        F.sum("tokens").alias("tokens"),
        F.sum("documents").alias("documents"),
        count("*").alias("files"),
    )
    return parts.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    )
