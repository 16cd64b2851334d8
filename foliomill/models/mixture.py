"""Two-component Gaussian mixture model of page accuracy, fitted by expectation-maximisation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.frames import create_literal_df
from foliomill.operators.summaries import summarise, value_counts
from foliomill.schemas import ACCURACY_COLUMN
from foliomill.sources.scratch import materialize

MIN_VARIANCE = 0.01

_RESULT_SCHEMA = "component int, weight double, mean double, stddev double"


def fit_accuracy_mixture(metrics: DataFrame, iterations: int = 50) -> DataFrame:
    """Return the weight, mean and stddev of the low (1) and high (2) accuracy components.

    Only pages with words are used. The means are initialised at the quartiles, so the result is
    deterministic. Returns no rows if there are fewer than two distinct values. The pages are
    scanned once; each iteration aggregates over the accuracy value counts.
    """
    spark = metrics.sparkSession
    counts = materialize(
        value_counts(metrics.filter(F.col("word_count") > 0), ACCURACY_COLUMN)
    )
    summary = summarise(counts).first()
    if summary is None or summary.n_rows < 2:
        return create_literal_df(spark, [], _RESULT_SCHEMA)

    n = summary.n_values
    weights = np.array([0.5, 0.5])
    means = np.array([summary.q1, summary.q3])
    variances = np.full(2, max(summary.stddev**2 * (n - 1) / n, MIN_VARIANCE))
    for _ in range(iterations):
        mass, sum_dev, sum_sq = _compute_sufficient_statistics(
            counts, weights, means, variances
        )
        shift = sum_dev / mass
        weights, means = mass / n, means + shift
        variances = np.maximum(sum_sq / mass - shift**2, MIN_VARIANCE)
    rows = zip((1, 2), weights.tolist(), means.tolist(), np.sqrt(variances).tolist())
    return create_literal_df(spark, rows, _RESULT_SCHEMA)


def _compute_sufficient_statistics(
    counts: DataFrame, weights: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return each component's soft count and weighted sums of deviations and squared deviations."""
    deviations = [f"(value - {mean!r}D)" for mean in means.tolist()]
    log_coeffs = (np.log(weights) - np.log(variances) / 2).tolist()
    log_densities = [
        f"({log_coeff!r}D - pow({deviation}, 2) / {2 * variance!r}D)"
        for log_coeff, deviation, variance in zip(
            log_coeffs, deviations, variances.tolist()
        )
    ]
    masses = [
        f"n / (1 + exp({b} - {a}))" for a, b in (log_densities, log_densities[::-1])
    ]
    sum_exprs = [
        f"sum({mass} * pow({deviation}, {power}))"
        for power in range(3)
        for mass, deviation in zip(masses, deviations)
    ]
    return np.reshape(counts.selectExpr(*sum_exprs).first(), (3, 2))
