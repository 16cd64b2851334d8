"""Test the Jaccard similarity join against an all-pairs reference, using synthetic texts."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import jaccard
from foliomill.llm.jaccard import JaccardJoin
from foliomill.llm.kernels import words
from foliomill.llm.kernels.jaccard import choose_prefix_match_counts
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def corpus():
    """Build near-threshold clusters, some with shared boilerplate, plus edge-case and unique texts."""
    rng = random.Random(7)
    boilerplate = generate_words(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one  two",
        "One\ttwo",
        "É",
        "é",
        " ".join(boilerplate),
    ]
    for _ in range(25):
        variants = [
            boilerplate * rng.randrange(2) + generate_words(rng, rng.randrange(8, 90))
        ]
        for _ in range(rng.choice([0, 2, 25])):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += map(" ".join, variants)
    long_doc_words = generate_words(rng, 40_000)
    texts += [
        " ".join(long_doc_words),
        " ".join(apply_random_edits(rng, long_doc_words, 900)),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@given(st.lists(st.none() | st.text("aAbéÉ \n\x0b\x1c\x00", max_size=40), max_size=6))
@settings(deadline=None, max_examples=300)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts):
    values, offsets = words.distinct(
        words.hash_shingles(words.hash_whitespace_tokens(pa.array(texts, "str")), 3)
    )
    hash_sets = [set(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    shingle_sets = [plain.get_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_extends_prefix_while_cheaper_than_verification():
    def get_match_count(candidate_counts):
        set_args = np.array([0, len(candidate_counts)]), np.array([2]), np.array([100])
        return choose_prefix_match_counts(
            np.array(candidate_counts, float), *set_args
        ).item()

    assert get_match_count([1, 1, 1, 10**6, 10**6]) == 1
    assert get_match_count([5, 5, 5, 5, 5, 10**6]) == 3
    assert get_match_count([5, 5, 5, 5]) == 2


def test_components_match_all_pairs_reference(spark, corpus):
    components_df = JaccardJoin().components(
        with_conflicting_columns(make_documents_df(spark, corpus.items()))
    )
    assert_same_rows(components_df, plain.components(corpus))


def test_hot_tokens_tiling_and_salted_joins_preserve_results(
    spark, corpus, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 3)
    join = JaccardJoin(threshold=0.8, width=3, task_entries=10_000)
    expected = plain.components(corpus, Fraction(4, 5), width=3)
    assert_same_rows(
        join.components(make_documents_df(spark, corpus.items())), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 10)])
def test_links_returns_each_similar_pair_once(spark, corpus, threshold):
    members_df, links_df = JaccardJoin(float(threshold)).links(
        make_documents_df(spark, corpus.items())
    )
    shingle_sets = {
        row.set_id: plain.get_shingles(corpus[row.doc_id])
        for row in members_df.collect()
    }
    actual = [
        (shingle_sets[a], shingle_sets[b], similarity)
        for a, b, similarity in links_df.collect()
    ]
    expected = plain.find_similar_pairs(set(shingle_sets.values()), threshold)
    assert len(actual) == len(expected) > 100
    assert {frozenset((a, b)) for a, b, _ in actual} == expected
    assert all(similarity == len(a & b) / len(a | b) for a, b, similarity in actual)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    rows = [
        (5, make_numbered_words(0, 7), 3, 1),
        (1, make_numbered_words(0, 8), 4, 1),
        (9, make_numbered_words(0, 9), 5, 1),
        (2, make_numbered_words(100, 204), 100, 2),
        (3, make_numbered_words(100, 178), 74, 3),
    ]
    components_df = JaccardJoin().components(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    assert_same_rows(
        components_df,
        [
            (doc_id, n_shingles, component_id)
            for doc_id, _, n_shingles, component_id in rows
        ],
    )


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark, monkeypatch):
    rng = random.Random(8)
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs_df, *args, **kwargs):
        pair_counts.append(pairs_df.select("set_id", "other_set_id").distinct().count())
        return original_verify(join, pairs_df, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_words = generate_words(rng, 150)
    rows = [
        (n, " ".join(apply_random_edits(rng, base_words, 1 + n % 2)))
        for n in range(3000)
    ]
    components_df = JaccardJoin().components(make_documents_df(spark, rows))
    assert_same_rows(components_df.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = make_numbered_words(0, 60)
    other_text = make_numbered_words(100, 160)
    retained_rows = [
        (1, text),
        (7, other_text),
        (8, None),
        (8, None),
        (9, ""),
        (None, "alone"),
        (3, "also 3"),
    ]
    duplicate_rows = [
        (1, text),
        (3, text + " more"),
        (None, text),
        (8, other_text),
        (8, other_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, retained_rows + duplicate_rows)
    )
    deduplicated_df = JaccardJoin().drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "extra") for row in retained_rows],
    )


def test_handles_empty_input(spark):
    assert_same_rows(JaccardJoin().components(make_documents_df(spark, [])), [])
