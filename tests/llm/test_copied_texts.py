"""Tests for a corpus with a heavily duplicated document. All texts, clean or corrupted, are synthetic."""

import random

import pytest

import corpus_pipeline
from foliomill.llm import queries
from foliomill.llm.quality_rules import LikelihoodRatio
from tests.comparing import assert_same_rows
from tests.llm.building import (
    make_documents_df,
    apply_random_edits,
    generate_corrupted_text,
    generate_clean_text,
    write_corpus,
)

RNG = random.Random(23)
CLEAN_DOCS = [(n, generate_clean_text(RNG, 150)) for n in range(500)]
CORRUPTED_DOCS = [(1000 + n, generate_corrupted_text(RNG, n)) for n in range(100)]
# A quarter are exact duplicates. The rest have up to three edits.
NEAR_DUPLICATE_DOCS = [
    (2000 + n, " ".join(apply_random_edits(RNG, CLEAN_DOCS[0][1].split(), n % 4)))
    for n in range(300)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "documents": CLEAN_DOCS + CORRUPTED_DOCS + NEAR_DUPLICATE_DOCS,
        "labels": [
            (doc_id, int(doc_id < 1000))
            for doc_id, _ in CLEAN_DOCS[:300] + CORRUPTED_DOCS
        ],
        "benchmark": [],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("copied"), tables)


def test_quality_rules_keep_heavily_duplicated_clean_text(spark, folder):
    accepted_rows = (
        queries.quality_rule_verdicts(spark, folder)
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    assert len(accepted_rows) == len(CLEAN_DOCS + NEAR_DUPLICATE_DOCS)
    assert sorted(accepted_rows) == [
        (doc_id,) for doc_id, _ in CLEAN_DOCS + NEAR_DUPLICATE_DOCS
    ]


def test_pipeline_deduplicates_copies_to_one_row(spark, folder):
    result_df = corpus_pipeline.run(spark, folder).select("doc_id")
    assert_same_rows(result_df, [(doc_id,) for doc_id, _ in CLEAN_DOCS])


def test_exact_duplicates_do_not_affect_likelihood_ratios(spark, either_size):
    trusted_docs = CLEAN_DOCS[:10]
    raw_docs = CLEAN_DOCS[:20] + CORRUPTED_DOCS[:5]
    baseline_model, model_with_duplicates = (
        LikelihoodRatio.fit(
            make_documents_df(spark, trusted_docs + duplicates),
            make_documents_df(spark, raw_docs + 3 * duplicates),
        )
        for duplicates in ([], CLEAN_DOCS[:1] * 20)
    )
    assert (
        max(
            abs(a - b)
            for a, b in zip(baseline_model.log_ratios, model_with_duplicates.log_ratios)
        )
        < 2e-4
    )
