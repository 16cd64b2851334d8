"""Test that models and estimates meet their stated quality thresholds on the sample tables."""

import math

import numpy as np
import pytest

from foliomill.plans import books, books_sql, metrics, metrics_sql, newspapers
from tests.comparing import run_sql, get_sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


def split_train_test(df):
    pdf = df.toPandas()
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def test_missing_accuracy_estimate_beats_mean_baseline(spark, data_dir):
    train, test = split_train_test(
        newspapers.missing_accuracy_estimate(spark, data_dir)
    )
    baseline = np.linalg.norm(test.header_accuracy - train.header_accuracy.mean())
    assert np.linalg.norm(test.header_accuracy - test.estimate) < 0.4 * baseline


def test_book_year_estimate_beats_median_baseline(spark, data_dir):
    train, test = split_train_test(books.book_year_estimate(spark, data_dir))
    baseline = (test.year - train.year.median()).abs().mean()
    assert (test.year - test.estimate).abs().mean() < 0.6 * baseline


def test_illustrated_page_detection_meets_auc_threshold(spark, data_dir):
    _, test = split_train_test(books.illustrated_page_detection(spark, data_dir))
    has_image = test.has_image.astype(bool)
    score_diffs = (
        test.score[has_image].to_numpy()[:, None] - test.score[~has_image].to_numpy()
    )
    assert (np.sign(score_diffs).mean() + 1) / 2 > 0.85


def test_clusters_are_converged_compact_and_ordered_by_accuracy(spark, data_dir):
    sql = f"""{metrics_sql.CURRENT}
        SELECT file_name, accuracy, suspicious_word_count / word_count, ln(word_count)
        FROM rated WHERE suspicious_word_count BETWEEN 0 AND word_count ORDER BY file_name"""
    features = run_sql(sql, data_dir).to_pandas().set_index("file_name")
    result = (
        metrics.page_quality_clusters(spark, data_dir).orderBy("file_name").toPandas()
    )
    assert result.file_name.tolist() == features.index.tolist()

    features = ((features - features.mean()) / features.std()).to_numpy()
    labels = result.cluster.to_numpy() - 1
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (np.diff(centroids[:, 0]) > 0).all() and (
        nearest_labels == labels
    ).mean() > 0.99
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()


def test_proofreading_sample_is_unbiased_within_strata(spark, data_dir):
    sql = f"""{metrics_sql.CURRENT}
        SELECT file_name, (rank() OVER (stratum ORDER BY file_name) - 0.5) / count(*) OVER stratum
        FROM rated WHERE decade IS NOT NULL AND accuracy BETWEEN 0 AND 100
        WINDOW stratum AS (PARTITION BY decade, least(floor(accuracy / 10), 9))"""
    relative_ranks = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    sampled_ranks = [
        relative_ranks[row.file_name]
        for row in metrics.proofreading_sample(spark, data_dir).collect()
    ]
    assert np.mean(sampled_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(sampled_ranks))
    )


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""{books_sql.LOADED}
        SELECT year // 10 * 10, count(*), count(DISTINCT word),
               count(DISTINCT word) FILTER (NOT known)
        FROM words WHERE year IS NOT NULL GROUP BY 1 ORDER BY 1"""
    result = (
        books.approx_vocabulary_by_decade(spark, data_dir).orderBy("decade").toPandas()
    )
    exact = run_sql(sql, data_dir).to_pandas().to_numpy()
    assert (result.to_numpy()[:, :2] == exact[:, :2]).all()
    assert result.to_numpy() == pytest.approx(exact, rel=0.03)
