"""Unsupervised detection of each day's most anomalous clients.

The baseline is the mean and covariance of the behaviour features across all clients and days. A client's score is
its Mahalanobis distance from that baseline, which also detects rare combinations of individually normal values.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.times import to_date
from tilltrail.models.behaviour import (
    FEATURES,
    RATIO_FEATURES,
    build_behaviour_features,
)
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ranking import get_top_k

# Pseudo-count for smoothing ratios towards their mean. Without it, a single failed hit gives a 100% error rate.
_PRIOR_HITS = 10
# Added to each variance so that a near-constant feature cannot dominate the score.
_MIN_VARIANCE = 1e-3


def detect_client_anomalies(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most anomalous clients, each with its most deviant ``feature`` and its ``value``."""
    vectors = _with_feature_vectors(
        checkpoint(
            build_behaviour_features(
                hits, [*aliased_columns(log_date=to_date("ts")), "ip"]
            )
        )
    )
    means, covariance = _compute_mean_and_covariance(vectors)
    centred_exprs = [f"(point[{index}] - {mean}D)" for index, mean in enumerate(means)]

    scored = vectors.select(
        "*",
        *aliased_columns(
            anomaly_score=_mahalanobis_distance(centred_exprs, covariance)
        ),
    )
    return (
        get_top_k(scored, [desc("anomaly_score"), "ip"], k, per=["log_date"])
        .select(
            "*", *aliased_columns(main=_most_deviant_feature(centred_exprs, covariance))
        )
        .select(
            "log_date",
            "position",
            "ip",
            "requests",
            "anomaly_score",
            "main.feature",
            "main.value",
        )
    )


def _with_feature_vectors(daily_features: DataFrame) -> DataFrame:
    """Add ``point``, an array of the ``FEATURES`` with low-traffic clients' ratios smoothed towards the mean."""
    prior_means = daily_features.agg(
        *aliased_columns(
            **{name: f"coalesce(avg({name}), 0)" for name in RATIO_FEATURES}
        )
    ).first()
    smoothed_exprs = {
        name: f"({name} * requests + {prior_means[name] * _PRIOR_HITS}D) / (requests + {_PRIOR_HITS})"
        for name in RATIO_FEATURES
    }
    return daily_features.select(
        "*",
        *aliased_columns(
            point=f"array({', '.join(smoothed_exprs.get(name, name) for name in FEATURES)})"
        ),
    )


def _compute_mean_and_covariance(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and regularised covariance matrix of the ``point`` column."""
    num_features = len(FEATURES)
    covariance_exprs = {
        f"with_{index}": f"covar_pop(value, point[{index}])"
        for index in range(num_features)
    }
    by_feature = vectors.selectExpr(
        "point", "posexplode(point) AS (place, value)"
    ).groupBy("place")
    moments = np.zeros((num_features, num_features + 1))
    for index, *values in by_feature.agg(
        *aliased_columns(mean="avg(value)", **covariance_exprs)
    ).collect():
        moments[index] = values
    return moments[:, 0], moments[:, 1:] + _MIN_VARIANCE * np.eye(num_features)


def _mahalanobis_distance(centred_exprs: list[str], covariance: np.ndarray) -> str:
    """Build SQL for the Mahalanobis distance: the Euclidean norm of the centred features after whitening."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    whitened_exprs = [
        " + ".join(
            f"{weight}D * {expr}"
            for weight, expr in zip(row[: index + 1], centred_exprs)
        )
        for index, row in enumerate(whitening)
    ]
    return f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)})"


def _most_deviant_feature(centred_exprs: list[str], covariance: np.ndarray) -> str:
    """Build SQL for the name and raw value of the feature with the largest absolute z-score."""
    z_score_structs = (
        f"struct(abs({expr}) / {stddev}D AS deviation, '{name}' AS feature, {name} AS value)"
        for name, expr, stddev in zip(
            FEATURES, centred_exprs, np.sqrt(np.diag(covariance))
        )
    )
    return f"greatest({', '.join(z_score_structs)})"
