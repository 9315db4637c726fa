"""Helpers for jobs that run multiple Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit.

    Lineage is preserved, so lost blocks can be recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
