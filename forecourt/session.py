"""Spark session configuration. The library works with any session; the CLI uses this one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    # Capturing the call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache holds, and streams reuse them per batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    app_name: str = "forecourt", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
