"""Validate fitted models against NumPy references or on held-out rows. All data is synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from foliomill.models.accuracy import fit_accuracy_regression, estimate_missing_accuracy
from foliomill.models.clusters import cluster_pages_by_quality
from foliomill.models.dating import estimate_years
from foliomill.models.illustrations import score_illustrated_pages
from foliomill.models.mixture import fit_accuracy_mixture
from foliomill.models.topics import extract_book_topics
from foliomill.operators.frames import create_literal_df
from tests.building import (
    make_alto_xml,
    make_audit_row,
    make_files_df,
    lexicon,
    make_page,
    number_to_word,
    make_ocr_step,
    table,
    make_volume_json,
)
from tests.comparing import assert_same_rows

UNUSABLE_PAGES = [
    make_audit_row("T/1850/1/none", None),
    make_audit_row("T/1850/1/nan", math.nan),
    make_audit_row("T/1850/1/blank", 0, word_count=0),
]


def metrics(spark, rows):
    return table(spark, "page_metrics", rows + UNUSABLE_PAGES)


def pages(spark, rows):
    return create_literal_df(spark, rows, "identifier string, year int, text string")


def fit_reference_mixture(values, iterations):
    weights = np.full(2, 0.5)
    means = np.percentile(values, [25, 75])
    variances = np.full(2, max(values.var(), 0.01))
    values = values[:, None]
    for _ in range(iterations):
        density = (
            weights
            * np.exp(-((values - means) ** 2) / (2 * variances))
            / np.sqrt(variances)
        )
        posteriors = density / density.sum(axis=1, keepdims=True)
        weights = posteriors.mean(axis=0)
        means = (posteriors * values).sum(axis=0) / posteriors.sum(axis=0)
        variances = np.maximum(
            (posteriors * (values - means) ** 2).sum(0) / posteriors.sum(0), 0.01
        )
    return list(
        zip((1, 2), weights.tolist(), means.tolist(), np.sqrt(variances).tolist())
    )


def generate_bimodal_sample():
    rng = np.random.default_rng(6)
    return np.round(4 * np.append(rng.normal(60, 10, 300), rng.normal(90, 3, 700))) / 4


@pytest.mark.parametrize(
    "values", [generate_bimodal_sample(), np.array([10.0] * 5 + [90.0] * 6)]
)
def test_mixture_matches_numpy_reference(spark, values):
    metrics_df = metrics(
        spark, [make_audit_row("p", value) for value in values.tolist()]
    )
    assert_same_rows(
        fit_accuracy_mixture(metrics_df), fit_reference_mixture(values, 50)
    )


def test_mixture_is_empty_for_single_distinct_value(spark):
    assert_same_rows(
        fit_accuracy_mixture(metrics(spark, [make_audit_row("p")] * 3)), []
    )


def test_regression_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    year = rng.integers(1780, 1930, 200)
    width = rng.integers(2000, 9000, 200)
    xdpi = rng.choice([200, 300, 600], 200)
    design_matrix = np.column_stack([np.ones(200), year - 1850, xdpi, width / xdpi])
    accuracy = np.round(design_matrix @ [70, 0.1, 0.02, -0.3] + rng.normal(0, 4, 200))

    def make_rows(resolutions):
        records = zip(
            *(column.tolist() for column in (year, accuracy, width, resolutions))
        )
        return [
            make_audit_row(f"T/{y}/{n}", a, width=w, xdpi=x)
            for n, (y, a, w, x) in enumerate(records)
        ]

    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, accuracy)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix)) * rss / 196
    )
    terms = ["intercept", "year", "xdpi", "width_inches"]
    excluded_rows = [make_audit_row("T/undated/a"), make_audit_row("T/1850/b", xdpi=0)]
    assert_same_rows(
        fit_accuracy_regression(metrics(spark, make_rows(xdpi) * 2 + excluded_rows)),
        list(zip(terms, coefficients.tolist(), std_errors.tolist(), [200] * 4)),
    )
    for degenerate_rows in (
        make_rows(xdpi)[:4],
        make_rows(np.full(200, 300)),
        make_rows(3 * year),
    ):
        assert_same_rows(fit_accuracy_regression(metrics(spark, degenerate_rows)), [])


def test_clustering_recovers_true_clusters_regardless_of_row_order(spark):
    rng = random.Random(8)
    profiles = {
        1: (40, 0.6, 3000),
        2: (65, 0.3, 50),
        3: (75, 0.3, 8000),
        4: (95, 0.05, 2000),
    }
    rows, expected = [], []
    for index in range(800):
        cluster = rng.choice([1, 2, 3, 4, 4, 4])
        accuracy, suspicious_share, n_words = profiles[cluster]
        n_words = round(n_words * rng.uniform(0.8, 1.2))
        counts = {
            "word_count": n_words,
            "suspicious_word_count": round(n_words * suspicious_share),
        }
        rows.append(make_audit_row(str(index), rng.gauss(accuracy, 1), **counts))
        expected.append((str(index), cluster))
    rows.append(make_audit_row("impossible", word_count=5, suspicious_word_count=6))
    assert_same_rows(cluster_pages_by_quality(metrics(spark, rows)), expected)
    assert_same_rows(
        cluster_pages_by_quality(metrics(spark, rows[::-1]).repartition(3)), expected
    )


def test_identical_pages_form_one_cluster(spark):
    metrics_df = metrics(spark, [make_audit_row(name, 70.1) for name in "abc"])
    assert_same_rows(
        cluster_pages_by_quality(metrics_df), [(name, 1) for name in "abc"]
    )


def make_words_with_confidence(*confidences):
    return "".join(f'<String CONTENT="w" WC="{value:.2f}"/>' for value in confidences)


def test_missing_accuracy_is_estimated_from_word_confidences(spark):
    rng = random.Random(9)
    archive = {
        "T/1851/1/unrated.xml": make_page(),
        "T/1851/1/bare.xml": make_alto_xml(
            make_ocr_step(None), make_words_with_confidence(1)
        ),
    }
    for index in range(400):
        accuracy, n_words = rng.randrange(30, 100), rng.randrange(5, 40)
        confidences = [rng.uniform(0.7, 1) * accuracy / 100 for _ in range(n_words)]
        content = make_page(
            make_words_with_confidence(*confidences), predicted_word_accuracy=accuracy
        )
        archive[f"T/{1850 + index % 10}/1/{index}.xml"] = content
    result = estimate_missing_accuracy(make_files_df(spark, archive)).toPandas()

    assert Counter(result.split) == {"train": 320, "test": 80, "unlabelled": 1}
    assert result.estimate.between(0, 100).all()
    test = result[result.split == "test"]
    assert math.dist(test.estimate, test.header_accuracy) < 0.3 * math.dist(
        [result.header_accuracy[result.split == "train"].mean()] * 80,
        test.header_accuracy,
    )


def test_held_out_pages_are_excluded_from_training(spark):
    test_only_df = make_files_df(
        spark, {"T/1850/1/a.xml": make_page(make_words_with_confidence(0.9))}
    )
    assert_same_rows(
        estimate_missing_accuracy(test_only_df),
        [("T/1850/1/a.xml", "test", 91.5, 50.0)],
    )


def test_book_years_are_estimated_from_vocabulary(spark, either_size):
    rng = random.Random(10)
    rows = [
        ("undated", None, number_to_word(1800)),
        ("strange", None, "Ωμέγα"),
        ("wordless", 1850, "12"),
    ]
    for index in range(300):
        year = rng.randrange(1750, 1920)
        period_words = [number_to_word(round(rng.gauss(year, 8))) for _ in range(10)]
        noise_words = [number_to_word(rng.randrange(200)) for _ in range(40)]
        rows.append((str(index), year, " ".join(period_words + noise_words)))
    result = (
        estimate_years(pages(spark, rows))
        .toPandas()
        .set_index("identifier")
        .sort_index()
    )

    assert Counter(result.split) == {"train": 240, "test": 60, "unlabelled": 2}
    test = result[result.split == "test"]
    train = result[result.split == "train"]
    mae = (test.estimate - test.year).abs().mean()
    assert mae < 0.25 * (train.year.median() - test.year).abs().mean()
    assert result.estimate["undated"] == pytest.approx(1800, abs=10)
    assert result.estimate["strange"] == pytest.approx(train.year.mean())

    relabelled_rows = [
        (book_id, 1000 if book_id[-1] in "05" else year, text)
        for book_id, year, text in rows
    ]
    relabelled_result = (
        estimate_years(pages(spark, relabelled_rows[::-1]))
        .toPandas()
        .set_index("identifier")
    )
    assert relabelled_result.estimate.sort_index().equals(result.estimate)


def test_year_estimate_is_null_without_training_data(spark):
    estimates_df = estimate_years(pages(spark, [("5", 1850, "word")]))
    assert_same_rows(estimates_df, [("5", "test", 1850, None)])


def test_illustrated_pages_score_higher_than_unillustrated_pages(spark, either_size):
    rng = random.Random(11)
    records, texts = [], {}
    for index in range(60):
        identifier, illustrated_pages = f"0001{index:05}", rng.sample(range(2, 13), 3)
        word_counts = [
            (
                rng.randrange(1, 12)
                if n in illustrated_pages
                else rng.choice([0, rng.randrange(8, 80)])
            )
            for n in range(1, 13)
        ]
        texts[f"0001/{identifier}_text.json"] = make_volume_json(
            *("word " * count for count in word_counts)
        )
        images = (
            {"0": {f"{n:06}": ["id"] for n in illustrated_pages}}
            if index < 50
            else None
        )
        records.append({"identifier": identifier, "imgs": images})
    catalogue_df = table(spark, "book_catalogue", records)
    result = score_illustrated_pages(
        catalogue_df, make_files_df(spark, texts)
    ).collect()

    assert Counter(row.split for row in result) == {
        "train": 480,
        "test": 120,
        "unlabelled": 120,
    }
    assert all(0 <= row.score <= 1 for row in result)
    assert all((row.has_image is None) == (row.split == "unlabelled") for row in result)
    positive_scores, negative_scores = (
        np.array(
            [
                row.score
                for row in result
                if row.split == "test" and row.has_image is label
            ]
        )
        for label in (True, False)
    )
    assert (
        len(positive_scores) == 30
        and (positive_scores[:, None] > negative_scores).mean() > 0.9
    )


@pytest.mark.parametrize(
    "sizes", [(60, 60), (96, 24), (40, 40, 40), (30, 30, 30, 30)], ids=str
)
def test_topic_model_recovers_true_topics(spark, sizes):
    rng = random.Random(12)
    topic_words = [
        [number_to_word(100 * t + n) for n in range(30)]
        for t in range(1, len(sizes) + 1)
    ]
    rows = [
        (
            f"{topic}-{n}",
            None,
            " ".join(["the xqz", *rng.choices(topic_words[topic], k=25)]),
        )
        for topic, size in enumerate(sizes)
        for n in range(size)
    ]
    rows += [
        ("mixed", None, " ".join(topic_words[0] + topic_words[1])),
        ("blank", None, ""),
    ]
    lexicon_df = lexicon(
        spark, ["the", *(word for words in topic_words for word in words)]
    )
    result = extract_book_topics(
        pages(spark, rows), lexicon_df, n_topics=len(sizes)
    ).toPandas()

    assert result.groupby("identifier").share.sum().tolist() == pytest.approx([1] * 122)
    assert result.topic[result.identifier == "blank"].isna().all()
    # Words with a higher document frequency get less weight, so imbalanced topics need a lower bar.
    min_share = 0.4 if sizes[0] == sizes[1] else 0.2
    assert (result.share[result.identifier == "mixed"] > min_share).sum() == 2
    dominant_topics = result[(result.share > 0.9) & result.topic.notna()]
    assert len(dominant_topics) == 120
    for identifier, top_words in zip(
        dominant_topics.identifier, dominant_topics.top_words
    ):
        assert set(top_words.split()) <= set(topic_words[int(identifier[0])])
