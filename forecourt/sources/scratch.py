"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Parquet v2 pages use delta encoding for IDs and timestamps.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, kept until its scope or the application ends."""
    return files.join(
        _scope.get() or _application_folder(spark), f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data written within the context, such as by a single batch."""
    with files.temporary_folder(spark, scratch_folder(spark, "scope")) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the caller's output folder, falling back to a scratch folder."""
    return chosen or scratch_folder(spark, "output")


def materialize(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    Parquet is smaller than a checkpoint of the same data, supports column pruning and gives the
    planner accurate size statistics. ``compact`` output is smaller still, which suits full table
    copies, but not DataFrames whose size determines whether they are broadcast.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.options(**(_COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _application_folders:
            folder = files.join(root, f"forecourt-{uuid.uuid4().hex}")
            _application_folders[cache_key] = files.make_temporary_folder(spark, folder)
        return _application_folders[cache_key]


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
    )
