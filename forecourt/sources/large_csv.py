"""Split a large CSV file into records in parallel, even when fields contain line breaks.

Spark reads a multiline CSV in one task, because a line alone does not show whether it starts inside
quotes. Its effect on the quote state is known, though: it preserves, toggles or resets it to a fixed
value. A first pass aggregates these effects to find each block's starting state. Tasks then assemble
records within their partitions, and only fragments of records that cross a boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.parsing import has_unclosed_quote
from forecourt.sources.scratch import materialize

UNCLOSED_QUOTE_MESSAGE = "A CSV file ends inside a quoted field."

_BLOCK_KEY = ["file", "start", "length"]
_FRAGMENT_SCHEMA = """
    file long, start long, number long, record string,
    is_header boolean, continues boolean, unfinished boolean
"""


def records(text_df: DataFrame) -> DataFrame:
    """Assemble the lines of a text scan into CSV records, as ``record`` and ``is_header`` columns."""
    line = col("value")
    lines = text_df.select(
        line,
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("length"),
        line.isin("", "\r").alias("is_blank"),
        (line.contains('"') & has_unclosed_quote(line)).alias("opens"),
        (~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))).alias(
            "stays_open"
        ),
    )
    # One row per input split.
    blocks = materialize(_block_start_states(lines))
    split_error = raise_error(
        "Splits changed between passes; set spark.sql.files.minPartitionNum."
    )
    joined = lines.join(broadcast(blocks), _BLOCK_KEY, "left")
    fragments = _assemble_records(
        joined.withColumn("starts_inside", coalesce("starts_inside", split_error))
    )

    is_partial = col("continues") | col("unfinished")
    complete_records = fragments.filter(~is_partial).select("record", "is_header")
    if blocks.filter("has_breaks").isEmpty():
        return complete_records
    # Each file has at most two partial records per Arrow batch.
    file_window = Window.partitionBy("file").orderBy("start", "number")
    sorted_fragments = sort_array(collect_list(struct("start", "number", "record")))
    reassembled = (
        fragments.filter(is_partial)
        .withColumn("whole", count_if(~col("continues")).over(file_window))
        .groupBy("file", "whole")
        .agg(array_join(sorted_fragments["record"], "\n"), some("is_header"))
    )
    return complete_records.union(reassembled.drop("file", "whole"))


def _block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's starting quote state from the last reset and the toggles after it."""
    opens = col("opens")
    stays_open = col("stays_open")
    position = col("place")
    blocks = (
        lines.withColumn("place", monotonically_increasing_id())
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max(when(opens == stays_open, position)).alias("settled_at"),
            collect_list(when(opens, position)).alias("openings"),
            every("is_blank").alias("all_blank"),
        )
    )
    toggles = F.filter("openings", lambda pos: pos >= coalesce("settled_at", lit(0)))
    file_window = Window.partitionBy("file").orderBy("start")
    since_reset_window = Window.partitionBy("file", "settlements").orderBy("start")
    end_states = (
        blocks.withColumns({"flips": size(toggles), "has_breaks": size("openings") > 0})
        .withColumn("settlements", count("settled_at").over(file_window))
        .withColumn("ends_inside", F.sum("flips").over(since_reset_window) % 2 == 1)
    )
    is_truncated = col("ends_inside") & lead("start").over(file_window).isNull()
    in_quotes = lag("ends_inside", default=False).over(file_window)
    has_header = ~col("all_blank") & (
        count_if(~col("all_blank")).over(file_window) == 1
    )
    return end_states.select(
        *_BLOCK_KEY,
        "has_breaks",
        has_header.alias("has_header"),
        when(is_truncated, raise_error(UNCLOSED_QUOTE_MESSAGE))
        .otherwise(in_quotes)
        .alias("starts_inside"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge lines into record fragments. Helpers are nested so they are serialized with the tasks."""

    def compute_quote_states(chunk: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
        """Return whether each line starts inside quotes, followed by the state after the last line."""
        opens = np.append(in_quotes, chunk["opens"])
        resets = np.append(True, opens[1:] == np.asarray(chunk["stays_open"]))
        open_counts = np.cumsum(opens)
        return (
            open_counts - np.maximum.accumulate((open_counts - opens) * resets)
        ) % 2 == 1

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(batch["file"]) | np.diff(batch["start"])) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, line_offset = None, 0
        for chunk in split_by_block(batches):
            (first_row,) = chunk[:1].to_pylist()
            if current_block != (first_row["file"], first_row["start"]):
                current_block = (first_row["file"], first_row["start"])
                in_quotes = first_row["starts_inside"]
                header_pending = first_row["has_header"]
            quote_states = compute_quote_states(chunk, in_quotes)
            offsets = np.flatnonzero(
                np.concatenate([[True], ~quote_states[1:-1], [True]])
            )
            starts, ends = offsets[:-1], offsets[1:]
            keep_mask = quote_states[starts] | ~np.asarray(chunk["is_blank"])[starts]
            fragments = {
                "file": chunk["file"].take(starts),
                "start": chunk["start"].take(starts),
                "number": line_offset + starts,
                "record": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, chunk["value"]), "\n"
                ),
                "is_header": header_pending & (np.cumsum(keep_mask) == 1),
                "continues": quote_states[starts],
                "unfinished": quote_states[ends],
            }
            yield pa.record_batch(fragments).filter(pa.array(keep_mask))
            in_quotes = quote_states[-1]
            header_pending = header_pending and not keep_mask.any()
            line_offset += len(chunk)

    return lines.mapInArrow(merge_lines, _FRAGMENT_SCHEMA)
