"""Customer segmentation with k-means, as an alternative to fixed RFM quintiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.customers.rfm import MEASURES, compute_known_customer_measures
from stallbook.plans.star.dimensions import CUSTOMER
from stallbook.plans.star.sales import build_customer_sales
from stallbook.scratch import materialize
from stallbook.session import run_concurrently
from stallbook.sources.feeds import Feeds

FEATURES = ("recency_feature", "frequency_feature", "monetary_feature")

# K-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)

Centroids = list[list[float]]


def cluster_customers(measures: DataFrame, clusters: int = 5) -> DataFrame:
    """Assign a ``cluster_id`` to customers with all three RFM measures. Cluster 1 has the highest average spend."""
    customers = _with_features(measures.dropna(subset=list(MEASURES)))
    assigned = customers.withColumn(
        "centre", _nearest_centroid(_fit_centroids(customers, clusters))
    )
    mean_spend = (
        assigned.groupBy("centre")
        .agg(F.avg(F.col("monetary").cast("double")).alias("mean"))
        .collect()
    )
    ranked_clusters = [
        row.centre
        for row in sorted(mean_spend, key=lambda row: (-row.mean, row.centre))
    ]
    cluster_id = F.array_position(
        F.lit(ranked_clusters).cast("array<int>"), F.col("centre")
    ).cast("int")
    return assigned.select(CUSTOMER, *MEASURES, cluster_id.alias("cluster_id"))


def _with_features(customers: DataFrame) -> DataFrame:
    """Add standardised RFM features, log-transforming the long-tailed frequency and monetary measures first."""
    raw_features = [
        F.col("recency").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0))),
    ]
    moments = customers.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in raw_features]
    ).first()
    return customers.withColumns(
        {
            name: (value - mean) / stddev if stddev else F.lit(0.0)
            for name, value, (mean, stddev) in zip(
                FEATURES, raw_features, moments, strict=True
            )
        }
    )


def _fit_centroids(customers: DataFrame, clusters: int) -> Centroids:
    """Fit k-means on all customers, deduplicating feature vectors and weighting each by its customer count."""
    points = materialize(
        customers.groupBy(F.array(*FEATURES).alias("point")).agg(
            F.count("*").alias("weight")
        )
    )
    first_points = points.take(clusters + 1)
    if len(first_points) <= clusters:
        return sorted(row.point for row in first_points)
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=100, tol=0.002, weightCol="weight")
        for seed in SEEDS
    ]
    models = run_concurrently(
        customers.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to a customer's feature vector."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(FEATURES, centroid, strict=True)
            ).alias("distance"),
            F.lit(index).alias("centre"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(
        F.array(*candidates).cast("array<struct<distance: double, centre: int>>")
    )["centre"]


def rfm_clusters(spark: SparkSession, feed_dir: str, clusters: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value."""
    return cluster_customers(
        compute_known_customer_measures(build_customer_sales(Feeds(spark, feed_dir))),
        clusters,
    )
