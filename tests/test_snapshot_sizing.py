"""Test that the snapshot partition count scales with data volume. Uses synthetic data."""

from pyspark.sql.functions import spark_partition_id

from forecourt.functions.times import month_start
from forecourt.rules import AS_OF
from forecourt.sources.schemas import CUSTOMERS, INTERACTIONS, TRANSACTIONS
from forecourt.warehouse.snapshots import feature_snapshots
from tests.helpers import at, create_dataframe, collect_row_counts, settings


def test_snapshot_partition_sizes_are_bounded(spark):
    customer_ids = [f"c{index}" for index in range(1000)]
    dimension = create_dataframe(spark, CUSTOMERS, [(key,) for key in customer_ids])
    interactions = create_dataframe(
        spark, INTERACTIONS, [(key, key, at("2023-01-05")) for key in customer_ids]
    )
    snapshot_times = [month_start(AS_OF, months_back) for months_back in range(12)]
    with settings(spark, {"spark.forecourt.taskRows": "500"}):
        snapshots = feature_snapshots(
            dimension,
            interactions,
            create_dataframe(spark, TRANSACTIONS, []),
            snapshot_times,
        )
        partition_sizes = collect_row_counts(snapshots, spark_partition_id())
    assert partition_sizes.total() == 12_000
    assert max(partition_sizes.values()) < 1000
