"""Cluster tickers by return, volatility and liquidity with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import sample_std, stable_mean
from barwright.models.result import ModelResult, log_and_build_result
from barwright.operators.ranking import top_n
from barwright.sources.scratch import materialise

FEATURES = ("mean_return", "volatility", "log_volume")
MAX_ITERATIONS = 200
MAX_STARTS = 10


def cluster_tickers(
    returns: DataFrame, model_path: str, num_clusters: int = 5, min_returns: int = 60
) -> ModelResult:
    """Assign each ticker with at least ``min_returns`` returns a ``cluster_id``.

    Clusters are numbered from 1 by ascending mean volatility. One row per cluster is written to
    ``model_path``, which must not already exist. Each row holds the centroid and the means and
    standard deviations used to scale the features.
    """
    profiles = returns.groupBy("ticker").agg(
        F.count("daily_return").alias("return_count"),
        stable_mean("daily_return").alias("mean_return"),
        sample_std("daily_return").alias("volatility"),
        stable_mean(F.log1p(F.greatest("volume", F.lit(0)))).alias("log_volume"),
    )
    # K-means makes many passes, so rebalance the profiles into as few partitions as needed.
    eligible = profiles.filter(F.col("return_count") >= min_returns).hint("rebalance")
    tickers = materialise(eligible, "risk-profiles")

    means, stddevs, distinct_count = tickers.agg(
        F.array(*[F.avg(name) for name in FEATURES]),
        F.array(*[sample_std(name) for name in FEATURES]),
        F.count_distinct(*FEATURES),
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    features = tickers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    num_clusters = min(num_clusters, distinct_count)
    if num_clusters > 1:
        model = _fit(features, num_clusters)
        predictions = model.transform(features)
        cost = model.summary.trainingCost
        converged = model.summary.numIter < MAX_ITERATIONS
    else:
        predictions = features.withColumn("prediction", F.lit(0))
        cost = None
        converged = True

    centroids = predictions.groupBy("prediction").agg(
        *[F.avg(name).alias(name) for name in FEATURES]
    )
    ranked_centroids = top_n(
        centroids, num_clusters, ["volatility", "prediction"]
    ).withColumns(
        {
            "feature_means": F.lit(means).cast("array<double>"),
            "feature_deviations": F.lit(stddevs).cast("array<double>"),
        }
    )
    ranked_centroids.withColumnRenamed("position", "cluster_id").write.parquet(
        model_path
    )
    cluster_ids = returns.sparkSession.read.schema(
        "prediction int, cluster_id int"
    ).parquet(model_path)
    labelled = predictions.join(F.broadcast(cluster_ids), "prediction")
    result = labelled.select("ticker", *FEATURES, "cluster_id")
    return log_and_build_result(
        "risk clusters", result, converged, squared_distances=cost
    )


def _fit(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=MAX_ITERATIONS
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty groups in {MAX_STARTS} starts"
    )
