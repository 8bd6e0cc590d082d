"""Cluster producers by their heartbeat patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    when,
)

from sitesync.functions.times import seconds_between
from sitesync.operators.heartbeats import usable_beats
from sitesync.operators.ordered import with_previous_row
from sitesync.parallel import run_concurrently
from sitesync.sources.store import open_store
from sitesync.sources.tables import HEARTBEAT_FEED, read_feed
from sitesync.sources.workspace import materialize

FEATURE_COLUMNS = ("beats", "longest_gap_seconds", "mean_offset_seconds")

_NUM_RESTARTS = 4


def cluster_producer_behaviour(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    clusters: int = 4,
) -> DataFrame:
    """Use k-means to separate steady producers from those that pause, stop or have clock skew.

    Features are log-transformed and standardized. The ``scaling`` and ``cluster_means`` tables
    store the statistics and centroids needed to assign new producers to a cluster.
    """
    producers = materialize(
        _compute_features(usable_beats(read_feed(spark, data_dir, HEARTBEAT_FEED)))
    )
    if producers.isEmpty():
        return producers.withColumn("cluster_no", lit(0))

    scaling_stats = materialize(_compute_scaling_stats(producers))
    _, means, stddevs = scaling_stats.first()
    scaled_features = [
        (log1p(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]
    features_df = producers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_best_kmeans(features_df, clusters)

    centroids = lit([centroid.tolist() for centroid in model.clusterCenters()])
    cluster_means = scaling_stats.select(
        posexplode(centroids).alias("cluster_no", "mean")
    )
    store = open_store(spark, output_dir, "producer-clusters")
    store.commit(replace={"scaling": scaling_stats, "cluster_means": cluster_means})
    return model.transform(features_df).drop("features")


def _compute_scaling_stats(producers: DataFrame) -> DataFrame:
    """Return one row with each log feature's mean and standard deviation (null if constant)."""
    log_features = [log1p(feature) for feature in FEATURE_COLUMNS]
    stddevs = [
        when(F.min(column) < F.max(column), stddev_pop(column))
        for column in log_features
    ]
    return producers.agg(
        lit(list(FEATURE_COLUMNS)).alias("traits"),
        array(*map(avg, log_features)).alias("means"),
        array(*stddevs).alias("spreads"),
    )


def _fit_best_kmeans(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    A single run can converge to a local optimum that splits the steady majority into two clusters.
    """

    def fit(seed: int) -> KMeansModel:
        params = {"maxIter": 100, "tol": 1e-6, "predictionCol": "cluster_no"}
        return KMeans(k=clusters, seed=seed, **params).fit(features_df)

    models = run_concurrently(features_df.sparkSession, fit, range(_NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def _compute_features(heartbeats: DataFrame) -> DataFrame:
    offset = F.abs(seconds_between("arrived_at", "sent_at"))
    deduplicated = heartbeats.groupBy("producer_id", "sent_at").agg(
        count("*").alias("copies"), F.sum(offset).alias("offsets")
    )
    gap = coalesce(seconds_between("previous.sent_at", "sent_at"), lit(0.0))
    return (
        with_previous_row(materialize(deduplicated), ["producer_id"], "sent_at")
        .groupBy("producer_id")
        .agg(
            count("*").alias("beats"),
            F.max(gap).alias("longest_gap_seconds"),
            (F.sum("offsets") / F.sum("copies")).alias("mean_offset_seconds"),
        )
    )


JOBS = (cluster_producer_behaviour,)
