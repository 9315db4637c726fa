"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, sqrt

from forecourt.models.scaling import log_standardize

CLUSTER_FEATURES = (
    "recency_days",
    "interaction_count_90d",
    "purchase_count",
    "total_revenue",
)


def cluster_customers(
    customers: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's k-means ``cluster`` and ``distance`` to its centroid.

    ``customers`` is scanned several times, so pass a materialised DataFrame.
    """
    scaled = log_standardize(
        customers.select("customer_id", *CLUSTER_FEATURES), CLUSTER_FEATURES
    )
    if scaled.isEmpty():
        clustered = scaled.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
        )
        clustered = kmeans.fit(scaled).transform(scaled)
    # One row per cluster, so this is safe to broadcast.
    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in CLUSTER_FEATURES)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in CLUSTER_FEATURES)
    )
    return clustered.join(broadcast(centroids), "cluster").select(
        "customer_id", "cluster", distance.alias("distance")
    )
