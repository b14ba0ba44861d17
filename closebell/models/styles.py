"""Cluster assets into styles by return, volatility and liquidity."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.models.series import MIN_RETURNS, clipped_return
from closebell.workspace import materialize_with_metrics

STYLE_FEATURES = ("mean_return", "volatility", "liquidity")

# With at least this many assets, every cluster must be non-empty.
_MIN_ASSETS = 50

# Convergence criteria: the fraction of assets nearest their own centroid, and the fraction of variance unexplained.
_MIN_STABLE_FRACTION = 0.97
_MAX_UNEXPLAINED_VARIANCE = 0.45


def compute_style_features(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the mean and standard deviation of clipped returns and the mean log volume for each ticker."""
    features = returns.groupBy("ticker").agg(
        F.count("*").alias("n_returns"),
        F.avg(clipped_return()).alias("mean_return"),
        F.stddev_samp(clipped_return()).alias("volatility"),
        F.avg(F.log1p(F.greatest("volume", F.lit(0)))).alias("liquidity"),
    )
    return features.filter(F.col("n_returns") >= min_returns).drop("n_returns")


def cluster_styles(features: DataFrame, n_styles: int = 8) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised `STYLE_FEATURES`.

    With 50 or more assets every cluster is non-empty, even if that separates identical assets.
    """
    moments = {
        name: F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation"))
        for name in STYLE_FEATURES
    }
    has_variation = F.min(F.struct(*STYLE_FEATURES)) != F.max(F.struct(*STYLE_FEATURES))
    features, metrics = materialize_with_metrics(
        features, n_assets=F.count("*"), differ=has_variation, **moments
    )
    if not metrics["n_assets"]:
        return features.withColumn("cluster_id", F.lit(0).cast("long"))

    standardised = [
        (F.col(name) - metrics[name]["mean"]) / (metrics[name]["deviation"] or 1.0)
        for name in STYLE_FEATURES
    ]
    points = features.withColumn("point", F.array(*standardised)).withColumn(
        "features", array_to_vector("point")
    )
    centroids = [[0.0] * len(STYLE_FEATURES)]
    if metrics["differ"]:
        model = KMeans(k=n_styles, seed=1, initSteps=3, tol=0.02).fit(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    n_required = (
        min(n_styles, metrics["n_assets"]) if metrics["n_assets"] >= _MIN_ASSETS else 0
    )
    assigned = _run_kmeans(points, dict(enumerate(centroids)), n_required)
    return assigned.select(*features.columns, F.col("cluster_id").cast("long"))


def _run_kmeans(
    points: DataFrame, centroids: Mapping[int, Sequence[float]], n_required: int
) -> DataFrame:
    """Iterate k-means until the first ``n_required`` clusters are non-empty and the assignments have converged.

    An empty cluster is reseeded with the farthest asset of the cluster with the largest sum of squared distances.
    That asset stays pinned to it until other assets are assigned there.
    """
    pinned = {}
    while True:
        overrides = (
            F.when(F.col("ticker") == ticker, cluster_id)
            for ticker, cluster_id in pinned.items()
        )
        assigned = points.withColumn(
            "cluster_id",
            F.coalesce(*overrides, _nearest_centroid(centroids)["cluster_id"]),
        )
        distance = _nearest_centroid(centroids)["distance"]
        clusters = assigned.groupBy("cluster_id").agg(
            F.count("*").alias("size"),
            F.array(
                *(F.avg(F.col("point")[axis]) for axis in range(len(STYLE_FEATURES)))
            ).alias("mean"),
            F.sum(distance).alias("scatter"),
            F.max_by("ticker", F.struct(distance, F.xxhash64("ticker"))).alias(
                "farthest"
            ),
        )
        clusters = {cluster.cluster_id: cluster for cluster in clusters.collect()}
        centroids = {
            cluster_id: cluster.mean for cluster_id, cluster in clusters.items()
        }
        pinned = {
            ticker: cluster_id
            for ticker, cluster_id in pinned.items()
            if clusters[cluster_id].size == 1
        }
        if empty_cluster_ids := set(range(n_required)) - clusters.keys():
            cluster_to_split = max(
                clusters.values(),
                key=lambda cluster: (cluster.size > 1, cluster.scatter, cluster.size),
            )
            pinned[cluster_to_split.farthest] = min(empty_cluster_ids)
        elif _has_converged(assigned, centroids):
            return assigned


def _has_converged(
    assigned: DataFrame, centroids: Mapping[int, Sequence[float]]
) -> bool:
    squared_error = F.coalesce(
        *(
            F.when(F.col("cluster_id") == cluster_id, _squared_distance(centroid))
            for cluster_id, centroid in centroids.items()
        )
    )
    is_stable = (F.col("cluster_id") == _nearest_centroid(centroids)["cluster_id"]) | (
        squared_error == 0
    )
    stable_fraction = F.avg(is_stable.cast("double"))
    is_compact = F.sum(squared_error) <= _MAX_UNEXPLAINED_VARIANCE * F.sum(
        _squared_distance([0.0] * len(STYLE_FEATURES))
    )
    return assigned.agg(
        (stable_fraction == 1) | (stable_fraction >= _MIN_STABLE_FRACTION) & is_compact
    ).first()[0]


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _squared_distance(centroid: Sequence[float]) -> Column:
    """Return the squared Euclidean distance, rounded so that centroids of identical assets compare as equal."""
    return (
        F.rint(
            1e12
            * sum(
                (F.col("point")[axis] - value) ** 2
                for axis, value in enumerate(centroid)
            )
        )
        / 1e12
    )
