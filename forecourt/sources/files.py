"""File system operations missing from the DataFrame API, for any file system Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str, *, only_empty: bool = False) -> list[str]:
    """List paths matching a Hadoop glob pattern. With ``only_empty``, list only zero-byte files."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    if only_empty:
        statuses = [
            status for status in statuses if status.getLen() == 0 and status.isFile()
        ]
    return [status.getPath().toString() for status in statuses]


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted on application exit, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder and delete it on context exit. If it exists, raise and leave it intact."""
    folder_uri = make_temporary_folder(spark, path)
    try:
        yield folder_uri
    finally:
        file_system, hadoop_path = _resolve_path(spark, folder_uri)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
