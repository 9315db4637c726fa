"""Measure a job's shuffle writes using the Spark session's stage metrics."""

from contextlib import contextmanager
from types import SimpleNamespace


def _iter_stages(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_newest_first = (
        sc.statusStore().stageList(None, False, False, quantiles, None).iterator()
    )
    while stages_newest_first.hasNext():
        yield stages_newest_first.next()


@contextmanager
def shuffled(spark):
    """Yield the block's shuffle write metrics (``rows`` and ``bytes``), populated on exit."""
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    metrics = SimpleNamespace(rows=0, bytes=0)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
