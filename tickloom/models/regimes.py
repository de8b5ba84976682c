"""Market regimes: k-means clusters of RSI, volatility and momentum."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    max_by,
    stddev_samp,
    struct,
)

from tickloom.operators.candles import compute_candle_indicators
from tickloom.operators.indicators import Indicators
from tickloom.session import materialize

REGIME_FEATURES = ("rsi_14", "volatility_pct_6", "momentum_6")
# Clustering has converged when at most this fraction of rows is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.005

Centroid = Sequence[float]


def cluster_regimes(
    candles: DataFrame, num_regimes: int = 4, seed: int = 1
) -> DataFrame:
    """Assign a `regime` to each candle with all `REGIME_FEATURES`, numbered by ascending momentum.

    Each feature is scaled by its standard deviation across all symbols.
    """
    indicators_df = compute_candle_indicators(
        candles, Indicators(rsi=14, volatility=6, momentum=(6,))
    )
    complete_df = indicators_df.dropna(subset=REGIME_FEATURES)
    features_df = materialize(
        complete_df.select("symbol", "timestamp", *REGIME_FEATURES), "regime-features"
    )
    row_count, *stddevs = features_df.agg(
        count("*"), *map(stddev_samp, REGIME_FEATURES)
    ).first()
    if not row_count:
        return features_df.withColumn("regime", lit(0))

    scaled_features = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(REGIME_FEATURES, stddevs)
    ]
    vectors_df = features_df.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_regimes, seed=seed, maxIter=100, tol=0.005).fit(vectors_df)
    centroids, clusters = _refine_centroids(
        features_df,
        scaled_features,
        [c.tolist() for c in model.clusterCenters()],
        num_regimes,
    )

    clusters_by_momentum = sorted(clusters, key=lambda cluster: cluster.mean[-1])
    sorted_ids = lit([cluster.number for cluster in clusters_by_momentum])
    regime = (
        array_position(
            sorted_ids, _find_nearest_centroid(scaled_features, centroids)["number"]
        )
        - 1
    )
    return features_df.withColumn("regime", regime.cast("int"))


def _find_nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and index (`number`)."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        distance = sum(
            F.pow(feature - value, 2) for feature, value in zip(features, centroid)
        )
        return struct(distance.alias("distance"), lit(index).alias("number"))

    return array_min(
        array(*(build_candidate(*entry) for entry in enumerate(centroids)))
    )


def _refine_centroids(
    df: DataFrame,
    features: Sequence[Column],
    centroids: list[Centroid],
    num_regimes: int,
) -> tuple[list[Centroid], list[Row]]:
    """Refine the fitted centroids until no cluster is empty and the assignments converge.

    Spark's k-means stops based on centroid movement and may return fewer clusters than requested.
    Each iteration here lowers the sum of squared distances, so the loop terminates, usually on the
    first check.
    """
    while True:
        assignment = _find_nearest_centroid(features, centroids)
        feature_array = array(*features)
        clusters = (
            df.groupBy(assignment["number"].alias("number"))
            .agg(
                array(*map(avg, features)).alias("mean"),
                array(*map(F.min, features)).alias("least"),
                array(*map(F.max, features)).alias("greatest"),
            )
            .collect()
        )
        # If a cluster's points are identical, use that point to avoid rounding error in the mean.
        means = [
            cluster.least if cluster.least == cluster.greatest else cluster.mean
            for cluster in clusters
        ]
        if len(clusters) < num_regimes and any(
            cluster.least != cluster.greatest for cluster in clusters
        ):
            farthest_point = max_by(
                feature_array, _find_nearest_centroid(features, means)["distance"]
            )
            centroids = [*means, df.agg(farthest_point).first()[0]]
            continue
        cluster_ids = lit([cluster.number for cluster in clusters])
        is_reassigned = (
            cluster_ids[_find_nearest_centroid(features, means)["number"]]
            != assignment["number"]
        )
        if df.agg(avg(is_reassigned.cast("int"))).first()[0] <= _CONVERGENCE_TOLERANCE:
            return centroids, clusters
        centroids = means
