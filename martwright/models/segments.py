"""RFM customer segmentation by recency, order count and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.analytics.customers import customer_totals, with_recency
from martwright.functions.columns import constant_map
from martwright.workspace import materialize

_RFM_FEATURES = ("recency_days", "order_count", "revenue_usd")
_MIN_PARTITIONS = 8
_CUSTOMERS_PER_PARTITION = 1_000_000


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers with purchases into at most `num_segments` segments using k-means.

    Each feature is log-transformed and standardized to mean 0 and variance 1. Segments are
    numbered from 1 in ascending order of mean revenue.
    """
    customers = with_recency(materialize(customer_totals(sales))).select(
        "customer_id", *_RFM_FEATURES
    )
    log_features = [F.log1p(name) for name in _RFM_FEATURES]
    stddev_exprs = [
        F.when(F.min(value) < F.max(value), F.stddev_pop(value))
        for value in log_features
    ]
    customer_count, means, stddevs = customers.agg(
        F.count("*"), F.array(*map(F.avg, log_features)), F.array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(1))

    def standardize(value: Column, mean: float, stddev: float | None) -> Column:
        return (value - mean) / stddev if stddev else F.lit(0.0)

    features = array_to_vector(F.array(*map(standardize, log_features, means, stddevs)))
    features_df = customers.withColumn("features", features)
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    num_partitions = _MIN_PARTITIONS + customer_count // _CUSTOMERS_PER_PARTITION
    training_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01)
        .fit(training_df)
        .transform(features_df)
    )
    clusters = (
        clustered.groupBy("prediction")
        .agg(
            F.avg("revenue_usd").alias("mean_revenue"),
            F.min("customer_id").alias("lowest_id"),
        )
        .collect()
    )
    clusters.sort(key=lambda cluster: (cluster.mean_revenue, cluster.lowest_id))
    segment_map = constant_map(
        {cluster.prediction: n for n, cluster in enumerate(clusters, 1)}
    )
    return clustered.select(
        *customers.columns, segment_map[F.col("prediction")].alias("segment")
    )
