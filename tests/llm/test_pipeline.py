"""Test the pipeline on a synthetic corpus containing rows for each filter stage to drop."""

import random

import pytest

import corpus_pipeline
from foliomill.llm.tables import read_corpus_table
from foliomill.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.building import (
    generate_corrupted_text,
    generate_clean_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import token_ids

RNG = random.Random(22)
BENCHMARK_ITEM = generate_clean_text(RNG, 30)
CLEAN_DOCS = [
    (n, generate_clean_text(RNG, 30_000 if n == 9 else 150)) for n in range(100)
]
# Labeled low quality, but the symbol noise barely affects the n-grams used by the quality rules.
SYMBOL_NOISE_DOCS = [
    (200 + n, generate_clean_text(RNG, 150).replace(" ", "@" * 30 + " ", 3))
    for n in range(20)
]
DROPPED_DOCS_BY_STAGE = {
    "quality_rules": [(100 + n, generate_corrupted_text(RNG, n)) for n in range(30)]
    + [(130, None), (None, "")],
    "quality_classifier": SYMBOL_NOISE_DOCS,
    "near_duplicates": [
        CLEAN_DOCS[0],
        (300, CLEAN_DOCS[1][1]),
        (301, CLEAN_DOCS[2][1] + " a k e"),
    ],
    "decontamination": [
        (400, f"{generate_clean_text(RNG)} {BENCHMARK_ITEM} {generate_clean_text(RNG)}")
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    low_quality_docs = DROPPED_DOCS_BY_STAGE["quality_rules"][:30] + SYMBOL_NOISE_DOCS
    tables = {
        "documents": CLEAN_DOCS
        + [row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows],
        "labels": [
            (doc_id, int(doc_id < 100))
            for doc_id, _ in CLEAN_DOCS[:70] + low_quality_docs
        ]
        + [(99, None), (None, 1)],
        "benchmark": [(0, BENCHMARK_ITEM), (1, None)],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), tables)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    docs_df = with_conflicting_columns(read_corpus_table(spark, folder, "documents"))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(DROPPED_DOCS_BY_STAGE)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(
            docs_df.exceptAll(filtered_df).toArrow().select([0, 1]),
            DROPPED_DOCS_BY_STAGE[name],
        )
        docs_df = filtered_df
    encoded_df = encode(spark, docs_df, folder).select("doc_id", "ids")
    assert_same_rows(
        encoded_df, [(doc_id, token_ids(text)) for doc_id, text in CLEAN_DOCS]
    )


def test_handles_empty_inputs(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, {"documents": [], "labels": [], "benchmark": []}
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), [])
