"""Tests comparing summary statistics, ranks, histograms and kernel density estimates with NumPy."""

import math

import numpy as np
import pytest

from foliomill.operators.distributions import PLOTTING_TERMS, histogram, kernel_density
from foliomill.operators.frames import create_literal_df
from foliomill.operators.ranking import with_ranks, with_row_index
from foliomill.operators.summaries import single_values, summarise, value_counts
from tests.building import settings_applied
from tests.comparing import assert_same_rows

rng = np.random.default_rng(3)
SERIES = {
    "two peaks": np.concatenate([rng.normal(60, 9, 400), rng.normal(90, 3, 900)]),
    "around zero": np.append(rng.normal(0, 1e-3, 501), [0.0, -0.0]),
    "mostly one value": np.append(np.full(900, 7.0), rng.uniform(0, 10, 100)),
    "large and close": 1e6 + rng.uniform(0, 1, 402),
    "far outlier": np.append(rng.uniform(0, 100, 3000), 1e6),
    "pair": np.array([1.0, 2.0]),
    None: np.array([5.0, 1.0, 3.0]),
}


@pytest.fixture
def series(spark):
    rows = [
        (name, value) for name, values in SERIES.items() for value in values.tolist()
    ]
    invalid_rows = [("pair", value) for value in (None, math.nan, math.inf, -math.inf)]
    return create_literal_df(spark, rows + invalid_rows, "name string, x double")


def make_values_df(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "x double")


def compute_exact_kde(values):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 100)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return grid, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


@pytest.mark.parametrize("as_series", [single_values, value_counts])
def test_summary_statistics_match_numpy(as_if_large, series, as_series):
    summary_df = summarise(as_series(series, "x", ["name"]), ["name"]).drop("n_rows")
    expected = [
        (
            name,
            len(v),
            *map(
                float, [v.mean(), v.std(ddof=1), *np.percentile(v, range(0, 101, 25))]
            ),
        )
        for name, v in SERIES.items()
    ]
    assert_same_rows(summary_df, expected)


def test_ranks_count_strictly_smaller_values(series):
    expected = [
        (name, value, int((v == value).sum()), len(v), int((v < value).sum()))
        for name, v in SERIES.items()
        for value in (np.unique(v) + 0.0).tolist()
    ]
    ranked_df = with_ranks(value_counts(series, "x", ["name"]), ["name"])
    assert_same_rows(
        ranked_df.select("name", "value", "n", "total", "before"), expected
    )


def test_row_index_is_consecutive_across_partitions_and_ties(spark):
    keys = [5] * 600 + list(range(400))
    df = create_literal_df(spark, [(key,) for key in keys], "key int").repartition(5)
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(with_row_index(df, ["key"]), list(enumerate(sorted(keys))))


@pytest.mark.parametrize("bins", [None, 7])
def test_histograms_match_numpy(series, bins):
    histogram_rows = histogram(series, "x", bins, by=["name"]).orderBy("bin").collect()
    for name, values in SERIES.items():
        iqr = np.subtract(*np.percentile(values, [75, 25]))
        n = len(values)
        auto_bins = np.ptp(values) / (2 * iqr / np.cbrt(n)) if iqr else math.isqrt(n)
        counts, edges = np.histogram(values, bins or min(50, math.ceil(auto_bins)))
        group_rows = [row for row in histogram_rows if row.name == name]
        assert [row.n for row in group_rows] == counts.tolist()
        assert [row.lo for row in group_rows] == pytest.approx(edges[:-1])
        assert sum(
            row.density * (row.hi - row.lo) for row in group_rows
        ) == pytest.approx(1)


def test_kde_matches_exact_density_including_tails(series):
    points = kernel_density(series, "x", by=["name"]).orderBy("i").collect()
    for name, values in SERIES.items():
        grid, densities = compute_exact_kde(values)
        group_points = [point for point in points if point.name == name]
        assert [point.x for point in group_points] == pytest.approx(grid, rel=1e-9)
        expected = np.where(densities < 1e-12, 0, densities)
        assert [point.density for point in group_points] == pytest.approx(
            expected, rel=1e-7, abs=0
        )


def test_kde_with_fewer_expansion_terms_is_within_plotting_tolerance(series):
    points = (
        kernel_density(series, "x", by=["name"], terms=PLOTTING_TERMS)
        .orderBy("i")
        .collect()
    )
    for name, values in SERIES.items():
        _, expected = compute_exact_kde(values)
        actual = np.array([point.density for point in points if point.name == name])
        assert (
            actual.min() >= 0
            and np.abs(actual - expected).max() < 0.001 * expected.max()
        )


def test_distributions_handle_empty_and_constant_series(spark):
    assert_same_rows(histogram(make_values_df(spark), "x"), [])
    assert_same_rows(
        histogram(make_values_df(spark, 3.0), "x"), [(0, 2.5, 3.5, 1, 1.0)]
    )
    constant_df = make_values_df(spark, *[0.1] * 5)
    assert_same_rows(
        histogram(constant_df, "x"), [(0, -0.4, 0.1, 0, 0.0), (1, 0.1, 0.6, 5, 2.0)]
    )
    assert_same_rows(kernel_density(constant_df, "x"), [])
    assert_same_rows(kernel_density(make_values_df(spark, 3.0), "x"), [])
