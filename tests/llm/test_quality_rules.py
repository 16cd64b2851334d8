"""Test the quality rules against reference counts on synthetic clean and corrupted texts."""

import math
import random
import re

import pytest

from foliomill.llm.quality_rules import LikelihoodRatio, QualityRules
from tests.building import get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_corrupted_text,
    generate_clean_text,
    with_conflicting_columns,
)
from tests.llm.plain import compute_base_counts

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL_RULES = QualityRules(LikelihoodRatio((0.0,)))


def make_distinct_words(count):
    return " ".join(f"w{n}" for n in range(count))


def test_base_counts_match_reference(spark):
    rng = random.Random(13)
    fragments = ["a", "b", "A", "ab", "#", "|𝔄", *" " * 6, *"\n\n\r\t\x0b\x1c\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_clean_text(rng, 100_000),
        "same " * 100_000,
    ]
    result_df = NEUTRAL_MODEL_RULES.judge(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    )
    expected = [
        (doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)


def test_thresholds_are_inclusive(spark):
    passing_rows = [
        *[(1, make_distinct_words(50))] * 2,
        (None, "x " * 25 + make_distinct_words(25)),
    ]
    failing_rows = [
        (2, make_distinct_words(49)),
        (3, "x " * 26 + make_distinct_words(25)),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, passing_rows + failing_rows)
    )
    filtered_df = NEUTRAL_MODEL_RULES.keep_passing(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in passing_rows],
    )
    plan = get_physical_plan(filtered_df)
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("[#*$%&|<>]") == 1


def test_log_likelihood_ratio_matches_hand_computed_values(spark):
    trusted_df = make_documents_df(spark, [(0, "good")] * 10)
    raw_df = make_documents_df(spark, [(0, "good")] * 10 + [(0, "poor")] * 30)
    rules = QualityRules(LikelihoodRatio.fit(trusted_df, raw_df, smoothing=1))
    result_df = rules.judge(
        make_documents_df(spark, enumerate(["good", "poor", "unseen", None]))
    )
    # Each duplicate group has weight 1; the two raw groups are scaled to match the one trusted group.
    expected = {0: math.log(2 / 1.5), 1: math.log(1 / 1.5), 2: 0, 3: 0}
    assert dict(result_df.select("doc_id", "log_ratio").collect()) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("n_corrupted", [0, 60])
def test_drops_corrupted_texts_and_keeps_clean_texts_of_any_length(spark, n_corrupted):
    rng = random.Random(14)
    trusted_df = make_documents_df(
        spark, [(0, generate_clean_text(rng)) for _ in range(100)]
    )
    clean_rows = [
        (n, generate_clean_text(rng, rng.choice([60, 200, 3000]))) for n in range(100)
    ]
    raw_df = make_documents_df(
        spark,
        clean_rows
        + [(-1, generate_corrupted_text(rng, n, 300)) for n in range(n_corrupted)],
    )
    assert_same_rows(
        QualityRules(LikelihoodRatio.fit(trusted_df, raw_df)).keep_passing(raw_df),
        clean_rows,
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    nonempty_df = make_documents_df(spark, [(1, "a b")])
    for trusted_df, raw_df in (
        (empty_df, nonempty_df),
        (nonempty_df, empty_df),
        (empty_df, empty_df),
    ):
        assert set(LikelihoodRatio.fit(trusted_df, raw_df, hash_bits=4).log_ratios) == {
            0.0
        }
    assert_same_rows(NEUTRAL_MODEL_RULES.judge(empty_df), [])
