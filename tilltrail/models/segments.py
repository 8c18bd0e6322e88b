"""Clusters clients into behavioural segments with k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT
from tilltrail.plans.lineage import checkpoint, get_size

_FEATURES = {
    "log_requests": "ln(count(*))",
    "error_share": f"{ERROR_COUNT} / count(*)",
    "variety": "count(DISTINCT resource) / count(*)",
    "post_share": "count_if(method = 'POST') / count(*)",
}

# K-means can converge to a poor local optimum. Restart while the unexplained variance ratio exceeds this threshold.
_GOOD_ENOUGH = 0.45
_MAX_STARTS = 5
_MAX_ITERATIONS = 100

logger = logging.getLogger(__name__)


def segment_clients(requests: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each client's volume, error share, variety and POST share, and its ``segment`` from 0 to ``k - 1``.

    Features are scaled to unit variance. Segments are numbered in ascending order of traffic.
    """
    clients = checkpoint(requests.groupBy("ip").agg(*aliased_columns(**_FEATURES)))
    stddevs = clients.selectExpr(
        *(
            f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in _FEATURES
        )
    )
    scaled_exprs = [
        f"{name} / {stddev}D"
        for name, stddev in zip(_FEATURES, stddevs.first())
        if stddev
    ]
    if not scaled_exprs:
        return clients.selectExpr("*", "0 AS segment")

    distance_exprs = [
        " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(scaled_exprs, centroid)
        )
        for centroid in sorted(_fit_centroids(clients, scaled_exprs, k, seed))
    ]
    candidates = [
        f"struct({distance} AS distance, {segment_id} AS segment)"
        for segment_id, distance in enumerate(distance_exprs)
    ]
    return clients.select(
        "*",
        *aliased_columns(segment=f"array_min(array({', '.join(candidates)})).segment"),
    )


def _fit_centroids(
    clients: DataFrame, scaled_exprs: list[str], k: int, seed: int
) -> list[list[float]]:
    """Run k-means with restarts and return the centroids of the run with fewest empty clusters, then lowest cost."""
    vectors = clients.select(
        array_to_vector(array(*map(expr, scaled_exprs))).alias("features")
    )
    total_variance = len(scaled_exprs) * get_size(clients).rows
    runs = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed + attempt, maxIter=_MAX_ITERATIONS, tol=5e-3).fit(
            vectors
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            logger.warning(
                "K-means was stopped after %d iterations, before its centres came to rest",
                _MAX_ITERATIONS,
            )
        empty_cluster_count = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_variance
        runs.append(
            (
                empty_cluster_count,
                unexplained_ratio,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if not empty_cluster_count and unexplained_ratio <= _GOOD_ENOUGH:
            break
    else:
        logger.warning(
            "None of %d k-means runs gave %d clear segments; the best one is used",
            _MAX_STARTS,
            k,
        )
    return min(runs)[-1]
