"""Test benchmark decontamination against reference edit distances, using synthetic items and texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from foliomill.llm.decontamination import Decontaminator
from foliomill.llm.kernels import cgk
from foliomill.operators.frames import create_literal_df
from tests.building import get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.plain import min_passage_edit_distance

QUESTION = "Which river runs through the old town, and who built its first bridge?"


def search(items, texts, recall=0.95):
    arrays = [
        pa.array([" ".join(words) for words in column]) for column in (items, texts)
    ]
    index = cgk.ItemIndex(pa.array(range(len(items))), arrays[0], 0.2, recall)
    return index.search(arrays[1]).to_pylist()


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_target_recall_at_max_edit_distance(recall):
    rng = random.Random(9)
    items = [
        generate_words(rng, rng.choice([10, 14, 25, 40, 60, 150])) for _ in range(100)
    ]
    texts = [
        generate_words(rng, rng.randrange(20))
        + apply_random_edits(rng, item, len(item) // 5)
        + ["end"]
        for item in items * 4
    ]
    leaks_per_doc = search(items, texts, recall)
    detected = [
        any(leak["item"] == n % 100 for leak in leaks)
        for n, leaks in enumerate(leaks_per_doc)
    ]
    assert np.mean(detected) >= recall


def test_reports_correct_distances_and_finds_all_exact_matches():
    rng = random.Random(10)
    items = [
        generate_words(rng, length) for length in (1, 2, 3, 5, 9, 17, 33, 64, 65, 130)
    ]
    texts = [
        generate_words(rng, rng.choice([0, 15]))
        + apply_random_edits(rng, item, round(len(item) * edit_rate))
        + generate_words(rng, rng.choice([0, 15]))
        for item in items
        for edit_rate in (0, 0.1, 0.25, 0.5)
    ]
    for text, leaks in zip(texts, search(items, texts)):
        distances = [min_passage_edit_distance(item, text) for item in items]
        assert {n for n, d in enumerate(distances) if d == 0} <= {
            leak["item"] for leak in leaks
        }
        for item_id, distance, start, n_words in (leak.values() for leak in leaks):
            assert distance == distances[item_id] <= len(items[item_id]) / 5
            assert distance == min_passage_edit_distance(
                items[item_id], text[start : start + n_words]
            )


def test_higher_recall_requires_more_lsh_tables():
    n_tables_low, n_tables_high = (
        cgk.build_lsh_tables(30, 35, 0.2, recall).coins.shape[1]
        for recall in (0.5, 0.99)
    )
    assert n_tables_low < n_tables_high


def test_matches_do_not_cross_document_boundaries():
    item = generate_words(random.Random(11), 20)
    assert search([item], [item[:10], item[10:]]) == [[], []]


@pytest.mark.parametrize(
    "block_bytes", [2**23, 60], ids=["one block", "several blocks"]
)
def test_detects_and_drops_contaminated_edge_case_rows(spark, block_bytes):
    other_question = "Name three birds that cannot fly"
    items_df = benchmark(
        spark, [(4, QUESTION), (4, QUESTION), (2, other_question), (5, None), (6, "?!")]
    )
    edited_question = (
        "So: “WHICH river runs through the\u00a0old town” and who built its last bridge"
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Which river runs through the old town?"),
    ]
    long_text = f"{'word ' * 500_000}{QUESTION} {other_question} {other_question}"
    contaminated_rows = [
        (20, edited_question, [(4, 1, 1, 13)]),
        (20, edited_question, [(4, 1, 1, 13)]),
        (21, long_text, [(2, 0, 500_013, 6), (4, 0, 500_000, 13)]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + [row[:2] for row in contaminated_rows])
    )
    decontaminator = Decontaminator(items_df, block_bytes=block_bytes)

    actual = (
        decontaminator.with_leaks(docs_df)
        .filter("size(leaks) > 0")
        .select("doc_id", "leaks")
        .collect()
    )
    assert sorted(actual) == [(doc_id, leaks) for doc_id, _, leaks in contaminated_rows]
    clean_df = decontaminator.drop_contaminated(docs_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text", "leaks"),
        [(*row, "extra") for row in clean_rows],
    )


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, QUESTION)])
    items_df = benchmark(spark, [(1, QUESTION)])
    assert Decontaminator(benchmark(spark, [])).drop_contaminated(docs_df).count() == 1
    assert (
        Decontaminator(items_df).with_leaks(make_documents_df(spark, [])).count() == 0
    )


def test_searches_corpus_once_without_shuffle(spark):
    docs_df = spark.range(3).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        Decontaminator(benchmark(spark, [(1, QUESTION)])).drop_contaminated(docs_df)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
