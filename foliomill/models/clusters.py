"""K-means clustering of pages by OCR quality.

MLlib's k-means initialises from random rows of each partition, so its result depends on how the
input is partitioned. Here, initialisation depends only on the feature values. Each iteration is a
single aggregation over all pages, shared by several restarts with different initial centroids.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.metrics import latest_pages_with_accuracy
from foliomill.sources.scratch import materialize

_FEATURES = ("accuracy", "suspicious_share", "log_words")
_N_RESTARTS = 4
# A restart has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01

CentroidsByRestart = dict[int, np.ndarray]


def cluster_pages_by_quality(metrics: DataFrame, k: int = 4) -> DataFrame:
    """Return ``(file_name, cluster)``, with clusters numbered from 1 by ascending accuracy.

    The features are accuracy, suspicious-word share and log word count, all standardised.
    """
    pages = materialize(
        latest_pages_with_accuracy(metrics)
        .filter("suspicious_word_count BETWEEN 0 AND word_count")
        .selectExpr(
            "file_name",
            "accuracy",
            "suspicious_word_count / word_count AS suspicious_share",
            "ln(word_count) AS log_words",
        )
    )
    if pages.isEmpty():
        return pages.select("file_name", F.lit(1).alias("cluster"))
    points = _standardise_features(pages)
    centroids = _fit_centroids(points, _init_centroids(points, k))
    return _assign_nearest_centroid(points, {0: centroids}).select(
        "file_name", "cluster"
    )


def _standardise_features(pages: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    # Casting to float drops the low-order digits, which depend on summation order.
    moments = [
        F.array(F.avg(name), F.stddev_pop(name)).cast("array<float>")
        for name in _FEATURES
    ]
    return pages.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(_FEATURES, pages.agg(*moments).first())
        }
    )


def _assign_nearest_centroid(
    points: DataFrame, restarts: CentroidsByRestart
) -> DataFrame:
    """Return each point's nearest ``cluster`` and squared ``distance`` per restart (``attempt``)."""

    def squared_distance_sql(centroid: list[float]) -> str:
        diffs = (f"({name} - {value!r}D)" for name, value in zip(_FEATURES, centroid))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    stack_args = ", ".join(
        f"{restart}, array({', '.join(map(squared_distance_sql, centroids.tolist()))})"
        for restart, centroids in restarts.items()
    )
    stacked = points.selectExpr(
        "*", f"stack({len(restarts)}, {stack_args}) AS (attempt, distances)"
    )
    return stacked.selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) AS cluster",
    )


def _init_centroids(points: DataFrame, k: int) -> CentroidsByRestart:
    """Initialise with k-means++, weighting points by squared distance to the nearest centroid.

    Each point derives an exponential sampling key from its hash, and the smallest key is selected.
    This gives a weighted sample that is independent of row order (Efraimidis and Spirakis, 2006).
    """
    restarts = dict.fromkeys(range(_N_RESTARTS), np.zeros((1, len(_FEATURES))))
    for step in range(k):
        uniform = (F.xxhash64(F.lit(step), "attempt", *_FEATURES) / 2.0**63 + 1) / 2
        key = F.try_divide(-F.log(uniform), F.col("distance") if step else F.lit(1))
        grouped = _assign_nearest_centroid(points, restarts).groupBy("attempt")
        for restart, *centroid in grouped.agg(
            *[F.min_by(col, key) for col in _FEATURES]
        ).collect():
            if None not in centroid:
                restarts[restart] = np.vstack([restarts[restart][:step], centroid])
    return restarts


def _fit_centroids(points: DataFrame, restarts: CentroidsByRestart) -> np.ndarray:
    """Run Lloyd's algorithm on all restarts; return the lowest-cost centroids in accuracy order."""
    converged = []
    while restarts:
        clusters = _assign_nearest_centroid(points, restarts).groupBy(
            "attempt", "cluster"
        )
        means = {restart: centroids.copy() for restart, centroids in restarts.items()}
        costs = dict.fromkeys(restarts, 0.0)
        for restart, cluster, cluster_cost, *mean in sorted(
            clusters.agg(F.sum("distance"), *map(F.avg, _FEATURES)).collect()
        ):
            means[restart][cluster - 1] = np.round(mean, 6)
            costs[restart] += cluster_cost
        for restart, centroids in restarts.items():
            if np.abs(means[restart] - centroids).max() <= _CONVERGENCE_TOLERANCE:
                accuracy_order = np.argsort(means.pop(restart)[:, 0], kind="stable")
                converged.append(
                    (np.float32(costs[restart]), restart, centroids[accuracy_order])
                )
        restarts = means
    return min(converged)[2]
