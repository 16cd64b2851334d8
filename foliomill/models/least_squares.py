"""Linear least squares, solved in NumPy from covariances computed in one Spark aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Singular values of the feature correlation matrix below this tolerance are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``coefficients`` and ``std_errors`` include an ``intercept`` entry.

    ``std_errors`` is None if the fit is not unique or has no residual degrees of freedom.
    """

    n_rows: int
    coefficients: dict[str, float]
    std_errors: dict[str, float] | None


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearFit | None:
    """Regress ``label`` on ``features``, all of which must be non-null.

    Returns None for empty input, and the minimum-norm solution for constant or collinear features.
    """
    n, means, covariances = _compute_moments(df, [*features.values(), label])
    if n == 0:
        return None
    xx = covariances[:-1, :-1]
    xy = covariances[:-1, -1]
    yy = covariances[-1, -1]
    stddevs = np.sqrt(np.diag(xx))
    has_variance = stddevs > _RANK_TOLERANCE * np.abs(means[:-1])
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)
    scales = np.outer(scale, scale)
    inverse = np.linalg.pinv(xx * scales, _RANK_TOLERANCE, hermitian=True) * scales
    slopes = inverse @ xy
    terms = ["intercept", *features]
    coefficients = dict(
        zip(terms, map(float, [means[-1] - slopes @ means[:-1], *slopes]))
    )

    residual_dof = n - len(terms)
    if residual_dof < 1 or np.linalg.matrix_rank(xx * scales, _RANK_TOLERANCE) < len(
        features
    ):
        return LinearFit(n, coefficients, None)
    mse_over_n = max(yy - slopes @ xy, 0.0) / residual_dof
    variances = mse_over_n * np.array(
        [1 + means[:-1] @ inverse @ means[:-1], *np.diag(inverse)]
    )
    return LinearFit(n, coefficients, dict(zip(terms, np.sqrt(variances).tolist())))


def _compute_moments(
    df: DataFrame, columns: list[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and population covariance matrix of ``columns``."""
    names = [f"x{index}" for index in range(len(columns))]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    n, means, pair_covariances = (
        df.select(*[column.cast("double") for column in columns])
        .toDF(*names)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, names)),
            F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]),
        )
        .first()
    )
    covariances = np.empty((len(names), len(names)))
    for (i, j), covariance in zip(pairs, pair_covariances):
        covariances[i, j] = covariances[j, i] = covariance
    return n, np.array(means, dtype=float), covariances
