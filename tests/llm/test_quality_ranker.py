"""Test the pairwise ranker's held-out accuracy on synthetic clean and corrupted texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from foliomill.llm import queries
from foliomill.llm.optimize import minimise
from foliomill.llm.quality_ranker import Preferences, Ranker
from foliomill.operators.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_corrupted_text,
    generate_clean_text,
    with_conflicting_columns,
    write_corpus,
)


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, quality int")


def corpus(seed, n_clean, n_corrupted):
    rng = random.Random(seed)
    clean_rows = [
        (generate_clean_text(rng, rng.randrange(30, 300)), 1) for _ in range(n_clean)
    ]
    return clean_rows + [
        (generate_corrupted_text(rng, n, rng.randrange(30, 300)), 0)
        for n in range(n_corrupted)
    ]


@pytest.fixture(scope="module")
def preferences(spark):
    return Preferences.from_labels(
        make_labelled_df(spark, [*corpus(15, 150, 30), ("x", None)]), "quality"
    )


@pytest.fixture(scope="module")
def ranker(preferences):
    return Ranker.fit(preferences)


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1e-3, 1, 50])
    centre = np.array([4.0, -2, 1])
    solution = minimise(
        lambda x: (scales @ (x - centre) ** 2, 2 * scales * (x - centre)), 3, 1e-9
    )
    assert solution == pytest.approx(centre, abs=1e-5)


@pytest.mark.parametrize("n_junk", [0, 100])
def test_threshold_adapts_to_corpus_quality(spark, preferences, ranker, n_junk):
    rows = corpus(16, 100, n_junk)
    docs_df = with_conflicting_columns(make_labelled_df(spark, rows))
    threshold = ranker.cut_between(docs_df, preferences)
    assert threshold.quantile == n_junk / len(rows)
    filtered_df = ranker.keep_strong(docs_df, threshold)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("text", "quality"), rows[:100])
    assert (
        ranker.score(docs_df, threshold, at_cut=0.3)
        .filter("(score >= 0.3) != (quality = 1)")
        .isEmpty()
    )


def test_learns_quality_order_from_graded_preferences(spark):
    rng = random.Random(17)

    def generate_text(grade):
        return f"{generate_clean_text(rng, 40 * grade + 1)} {generate_corrupted_text(rng, 2, 40 * (5 - grade))}"

    pairs = [
        (generate_text(high), generate_text(low))
        for low, high in list(combinations(range(6), 2)) * 20
    ]
    pairs_df = create_literal_df(spark, pairs, "better string, worse string")
    ranker = Ranker.fit(Preferences.from_pairs(pairs_df))
    test_df = make_documents_df(
        spark, [(grade, generate_text(grade)) for grade in range(6)]
    )
    ranked_df = test_df.withColumn("strength", ranker.strength(spark)).orderBy(
        "strength"
    )
    assert [row.doc_id for row in ranked_df.collect()] == list(range(6))


def test_quantile_threshold_filters_without_splitting_ties(spark, ranker):
    docs_df = make_labelled_df(spark, corpus(18, 150, 50))
    for quantile, min_count, max_count in ((0, 200, 200), (0.1, 180, 184), (1, 0, 0)):
        assert (
            min_count
            <= ranker.keep_strong(docs_df, ranker.cut_at(docs_df, quantile)).count()
            <= max_count
        )
    duplicates_df = make_labelled_df(spark, [("same", 1)] * 10)
    assert (
        ranker.keep_strong(duplicates_df, ranker.cut_at(duplicates_df, 0.5)).count()
        == 10
    )


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    rows = corpus(19, 40, 40) * 30
    first, second = (
        Preferences.from_labels(
            make_labelled_df(spark, ordered_rows).repartition(3),
            "quality",
            max_per_label=25,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert (len(np.unique(first.better, axis=0)), len(first.worse)) == (25, 25)
    assert Ranker.fit(first) == Ranker.fit(second)


def test_edge_case_scores_depend_only_on_full_text(spark, preferences, ranker):
    rng = random.Random(20)
    clean_prefix = generate_clean_text(rng, 2000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_prefix),
        (21, f"{clean_prefix} {generate_corrupted_text(rng, 0, 400_000)}"),
    ]
    docs_df = make_documents_df(spark, rows)
    threshold = ranker.cut_between(docs_df, preferences)
    scores = dict(ranker.score(docs_df, threshold).select("doc_id", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[1]
        and scores[3] == scores[7]
        and scores[21] < 0.5 < scores[20]
    )


def test_keeps_all_documents_when_a_label_class_is_missing(spark, preferences, ranker):
    docs_df = make_labelled_df(spark, corpus(21, 3, 3))
    empty_df = make_labelled_df(spark, [])
    for train_df in (docs_df.filter("quality = 1"), empty_df):
        incomplete_preferences = Preferences.from_labels(train_df, "quality")
        untrained_ranker = Ranker.fit(incomplete_preferences)
        assert (
            untrained_ranker.keep_strong(
                docs_df, untrained_ranker.cut_between(docs_df, incomplete_preferences)
            ).count()
            == 6
        )
    for threshold in (
        ranker.cut_between(empty_df, preferences),
        ranker.cut_at(empty_df, 0.5),
    ):
        assert ranker.score(empty_df, threshold).count() == 0


def test_threshold_uses_labels_outside_training_sample(
    spark, preferences, tmp_path, monkeypatch
):
    # The training sample contains only clean and fully corrupted texts, no partially corrupted ones.
    monkeypatch.setattr(Preferences, "from_labels", lambda *_: preferences)
    rng = random.Random(24)
    texts = [generate_clean_text(rng, 2000) for _ in range(30)]
    texts += [
        f"{generate_clean_text(rng, 1900)} {generate_corrupted_text(rng, 2, 100)}"
        for _ in range(30)
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    data_dir = write_corpus(
        spark, tmp_path, {"documents": list(enumerate(texts)), "labels": labels}
    )
    assert_same_rows(
        queries.quality_scores(spark, data_dir).select("doc_id", "predicted"), labels
    )


def test_label_threshold_ignores_duplicates_and_requires_both_classes(spark, ranker):
    rows = corpus(25, 20, 20)
    docs_df = make_labelled_df(spark, rows)
    noisy_df = make_labelled_df(
        spark, [*rows, *[(rows[0][0], 0)] * 100, ("x", None), ("y", 2)]
    )
    assert_same_rows(
        ranker.keep_strong(docs_df, ranker.cut_by_labels(noisy_df, "quality")),
        rows[:20],
    )
    for missing_class_df in (
        docs_df.filter("quality = 0"),
        make_labelled_df(spark, []),
    ):
        assert (
            ranker.keep_strong(
                docs_df, ranker.cut_by_labels(missing_class_df, "quality")
            ).count()
            == 40
        )
